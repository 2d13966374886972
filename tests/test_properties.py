"""Properties of the extraction and the merge on generated inputs."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import changes, merge
from tidemark.operators.windows import ExtractWindow
from tidemark.sources.schemas import POLICY_FACT, QUEUE
from tidemark.sources.spec import Source

START = dt.datetime(2026, 1, 1)
NOW = dt.datetime(2026, 1, 31)
SOURCE = "policy_id long, premium decimal(18,2), contract_date timestamp_ntz, agent_id long, product_code string, status string, changed_at timestamp_ntz"
COLS = ("policy_id", "premium", "contract_date", "agent_id", "product_code", "status")

keys = st.integers(min_value=1, max_value=40)
minutes = st.one_of(st.none(), st.integers(min_value=-600, max_value=31 * 24 * 60))


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(keys, minutes), min_size=1, max_size=40),
    requested=st.lists(st.tuples(keys, st.sampled_from(["PENDING", "COMPLETED"])), max_size=10),
)
def test_staged_keys_are_unique_and_complete(spark, rows, requested):
    src = spark.createDataFrame(
        [(k, None if m is None else START + dt.timedelta(minutes=m)) for k, m in rows], "policy_id long, changed_at timestamp_ntz"
    )
    queue = spark.createDataFrame(
        [("B", "POLICIES", k, s, "u", START) for k, s in requested], QUEUE
    )
    w = ExtractWindow(START, NOW)
    got = [r["record_id"] for r in changes.delta_keys(Source("POLICIES", src, "policy_id", "changed_at", batch="B"), w, queue).collect()]
    assert len(got) == len(set(got))
    present = {k for k, _ in rows}
    expected = {k for k, m in rows if m is not None and START <= START + dt.timedelta(minutes=m) < NOW}
    expected |= {k for k, s in requested if s == "PENDING" and k in present}
    assert set(got) == expected


@settings(max_examples=8, deadline=None)
@given(
    source=st.dictionaries(keys, st.tuples(st.integers(0, 999), st.integers(0, 31 * 24 * 60 - 1)), min_size=1, max_size=30),
    fact_keys=st.sets(keys, max_size=20),
    chunk_days=st.sampled_from([3, 7, 10]),
)
def test_chunked_runs_equal_one_run_apart_from_update_stamps(spark, source, fact_keys, chunk_days):
    src_rows = [
        (k, decimal.Decimal(p) / 100, START, k % 3, "P", "A", START + dt.timedelta(minutes=m)) for k, (p, m) in source.items()
    ]
    src = spark.createDataFrame(src_rows, SOURCE)
    fact = spark.createDataFrame(
        [(k, decimal.Decimal("1.00"), START, 0, "OLD", "X", START, None) for k in fact_keys], POLICY_FACT
    )
    overlap = dt.timedelta(minutes=15)

    def run(target, window):
        keys_df = changes.changed_keys(src, "policy_id", "changed_at", window, unique_key=True, as_name="record_id")
        incoming = merge.changed_rows(src, keys_df, "policy_id").select(*COLS)
        merged = merge.upsert(target, incoming, "policy_id", ("premium", "status", "agent_id"), NOW)
        return spark.createDataFrame(merged.drop(merge.ACTION).collect(), POLICY_FACT)

    chunked = fact
    mark = START
    while mark < NOW:
        hi = min(mark + dt.timedelta(days=chunk_days), NOW)
        chunked = run(chunked, ExtractWindow(mark - overlap, hi))
        mark = hi
    whole = run(fact, ExtractWindow(START - overlap, NOW))
    a = sorted(tuple(r) for r in chunked.drop("updated_at").collect())
    b = sorted(tuple(r) for r in whole.drop("updated_at").collect())
    assert a == b


@settings(max_examples=4, deadline=None)
@given(steps=st.lists(st.integers(min_value=-48, max_value=72), min_size=2, max_size=3))
def test_mark_never_decreases(spark, tmp_path_factory, steps):
    from pyspark.sql import functions as F

    from tidemark import errors
    from tidemark.operators.control import control_state
    from tidemark.plans.incremental import FactLoad, IncrementalLoad
    from tidemark.plans.stored import StoredTable
    from tidemark.plans.warehouse import Warehouse
    from tidemark.sources.schemas import CONTROL

    root = str(tmp_path_factory.mktemp("mark"))
    wh = Warehouse(spark, root)
    wh.append_control(spark.createDataFrame([("P", 1, 1, START, "COMPLETED", 0, None, START, "u")], CONTROL))
    src = spark.createDataFrame(
        [(k, decimal.Decimal(k), START, 1, "P", "A", START + dt.timedelta(hours=k)) for k in range(1, 60)], SOURCE
    )
    StoredTable(wh, "FACT").create(spark.createDataFrame([], POLICY_FACT), ["policy_id"])
    load = FactLoad("S", "policy_id", {c: c for c in COLS}, ("premium", "status", "agent_id"))
    job = IncrementalLoad(wh, "P", [Source("S", src, "policy_id", "changed_at", batch="B", unique_key=True)], facts=[load])
    clock = START
    marks = [START]
    for hours in steps:
        clock = clock + dt.timedelta(hours=hours)
        try:
            job.run(clock)
        except errors.LoadError as e:
            assert e.code == errors.WINDOW_NOT_FORWARD
        state = control_state(wh.control_history()).filter(F.col("process_name") == "P").first()
        marks.append(state["last_success_run"])
    assert marks == sorted(marks)


@settings(max_examples=5, deadline=None)
@given(
    source=st.dictionaries(keys, st.integers(0, 999), min_size=1, max_size=25),
    fact_keys=st.sets(keys, max_size=20),
)
def test_replaying_a_merge_with_the_same_clock_only_stamps_the_delta(spark, source, fact_keys):
    """A replay matches every delta key, so each gets updated_at = the same clock;
    nothing else changes (a key the first merge inserted keeps its inserted_at)."""
    incoming = spark.createDataFrame(
        [(k, decimal.Decimal(p) / 100, START, k % 4, "P", "A") for k, p in source.items()], ", ".join(SOURCE.split(", ")[:-1])
    )
    fact = spark.createDataFrame(
        [(k, decimal.Decimal("1.00"), START, 0, "OLD", "X", START, None) for k in fact_keys], POLICY_FACT
    )

    def apply(target):
        merged = merge.upsert(target, incoming, "policy_id", ("premium", "status", "agent_id"), NOW)
        return spark.createDataFrame(merged.drop(merge.ACTION).collect(), POLICY_FACT)

    once = apply(fact)
    twice = apply(once)
    assert sorted(tuple(r) for r in once.drop("updated_at").collect()) == sorted(
        tuple(r) for r in twice.drop("updated_at").collect()
    )
    stamps = {r["policy_id"]: r["updated_at"] for r in twice.collect()}
    assert all(stamps[k] == NOW for k in source)
    before = {r["policy_id"]: r["updated_at"] for r in once.collect()}
    assert all(stamps[k] == before[k] for k in before if k not in source)
