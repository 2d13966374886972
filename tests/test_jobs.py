import datetime as dt

import pytest
from pyspark.sql import functions as F

from expected_sql import assert_same_rows, sql_file
from tidemark import errors
from tidemark.operators.control import control_state
from tidemark.operators.staging import current_staging
from tidemark.plans import nightly
from tidemark.plans.incremental import REFRESH_QUEUE
from tidemark.plans.policy import AS_OF, PolicyTables, nightly_job, policy_fact, warehouse_from
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import Warehouse


def _state(wh, process):
    return control_state(wh.control_history()).filter(F.col("process_name") == process).first()


def test_replay_with_same_clock_leaves_fact_unchanged(spark, sf001):
    wh, t = warehouse_from(spark, sf001, "test_replay")
    job = nightly_job(wh, t)
    job.run(AS_OF)
    once = policy_fact(wh)
    with pytest.raises(errors.LoadError) as e:
        job.run(AS_OF)
    assert e.value.code == errors.WINDOW_NOT_FORWARD
    later = AS_OF + dt.timedelta(seconds=1)
    job.run(later)
    a = once.drop("updated_at")
    b = policy_fact(wh).drop("updated_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert _state(wh, "POLICY_DELTA")["last_success_run"] == later


def test_seeded_run_moves_mark_one_second_and_returns_to_nightly(spark, sf001):
    wh, t = warehouse_from(spark, sf001, "test_seeded")
    mark = _state(wh, "SEEDED_RELOAD")["last_success_run"]
    job = nightly_job(wh, t, process="SEEDED_RELOAD", manual=False)
    seeds = spark.createDataFrame([(1,), (1,), (5,)], "policy_id long")
    res = job.run(AS_OF, seeds=seeds)
    st = _state(wh, "SEEDED_RELOAD")
    assert st["last_success_run"] == mark + dt.timedelta(seconds=1)
    assert st["chunk_days"] == 0 and st["process_status"] == "COMPLETED"
    staged = spark.read.parquet(res.staging_paths["POLICIES"]).collect()
    assert sorted(r["record_id"] for r in staged) == [1, 5]
    steps = [a["step_name"] for a in wh.audit().filter(F.col("run_id") == res.run_id).collect()]
    assert any("skipped" in s for s in steps)
    queue = StoredTable(wh, REFRESH_QUEUE).read()
    assert queue.exceptAll(t.refresh_queue).count() == 0 and queue.count() == t.refresh_queue.count()


def test_chunked_backfill_marks_increase_to_now(spark, sf001):
    wh, fact, results = nightly.chunked_backfill(spark, sf001, "test_chunked")
    marks = [r.window.hi for r in results]
    assert marks == sorted(set(marks)) and marks[-1] == AS_OF
    assert len(results) == 8
    hist = wh.control_history().filter((F.col("process_name") == "POLICY_HISTORY_LOAD") & (F.col("process_status") == "COMPLETED"))
    assert hist.count() == len(results) + 1
    assert_same_rows(fact, sf001, sql_file("tidemark.plans", "policy_fact_after_chunked_backfill.sql"))


def test_cold_start_needs_opt_in(spark, sf001):
    wh, t = warehouse_from(spark, sf001, "test_cold")
    before = wh.control_history().count()
    job = nightly_job(wh, t, process="POLICY_FULL", manual=False)
    with pytest.raises(errors.LoadError) as e:
        job.run(AS_OF)
    assert e.value.code == errors.NO_CONTROL_ROW
    assert wh.control_history().count() == before
    nightly_job(wh, t, process="POLICY_FULL", manual=False, cold_start=True).run(AS_OF)
    st = _state(wh, "POLICY_FULL")
    assert (st["last_success_run"], st["process_status"], st["chunk_days"]) == (AS_OF, "COMPLETED", 0)


def test_requests_are_written_down_before_any_source_is_read(spark, sf001):
    """Staging works from the copy that closing uses, so a later request can be in neither."""
    wh, t = warehouse_from(spark, sf001, "late_request")
    job = nightly_job(wh, t)
    staged, read = job._delta, []

    def delta(source, window, requests):
        read.extend(requests.inputFiles())
        return staged(source, window, requests)

    job._delta = delta
    result = job.run(AS_OF)
    copy = current_staging(spark, wh.run_path(job.process, result.run_id, "seen_requests"), "BATCH_POL")
    assert read and all(copy in file for file in read)
    requested = {tuple(r) for r in spark.read.parquet(copy).select("table_source", "record_id").collect()}
    still = StoredTable(wh, REFRESH_QUEUE).read().where("status = 'PENDING'").select("table_source", "record_id")
    assert requested and not requested & {tuple(r) for r in still.collect()}


def test_run_ids_are_claimed_once(spark, sf001):
    wh, _ = warehouse_from(spark, sf001, "claims")
    assert [wh.claim_run_id(3000) for _ in range(3)] == [3000, 3001, 3002]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_next_night_goes_on_from_what_any_process_left(spark, sf001):
    """Nothing but the warehouse's location is handed on; a seeded run between two nights survives."""
    root = warehouse_from(spark, sf001, "test_nights")[0].root

    def run(now, process="POLICY_DELTA", seeds=None, **kw):
        wh = Warehouse(spark, root)
        return nightly_job(wh, PolicyTables(spark, sf001), process, manual=seeds is None).run(now, seeds=seeds, **kw)

    def current():
        return rows(policy_fact(Warehouse(spark, root)))

    first = run(AS_OF)
    seeds = PolicyTables(spark, sf001).policies.where("policy_id % 7 = 3").select("policy_id")
    noon = AS_OF + dt.timedelta(hours=11)
    assert run(noon, "SEEDED_RELOAD", seeds).counts["POLICY_FACT"].affected == seeds.count() > 0
    before = current()
    with pytest.raises(nightly.StepFailure):
        run(nightly.NEXT_NIGHT, hook=nightly.fail_at("move mark"))  # the rows are written, the run not closed
    assert current() == before
    second = run(nightly.NEXT_NIGHT)
    assert second.window.lo < first.window.hi < second.window.hi
    stamps = {r["policy_id"]: r["updated_at"] or r["inserted_at"] for r in policy_fact(Warehouse(spark, root)).collect()}
    seeded = {r[0] for r in seeds.collect()}
    assert all(stamps[k] in (noon, nightly.NEXT_NIGHT) for k in seeded) and noon in stamps.values()


def test_runs_write_only_what_they_change_and_compaction_changes_no_row(spark, sf001):
    wh, t = warehouse_from(spark, sf001, "test_compaction")
    fact = StoredTable(wh, "POLICY_FACT")
    job = nightly_job(wh, t)
    res = job.run(AS_OF)
    assert fact.changes_of(res.run_id).count() == res.counts["POLICY_FACT"].affected < t.policy_fact.count()
    job.run(nightly.NEXT_NIGHT)
    before, control, queue = rows(fact.read()), wh.control_history().count(), rows(StoredTable(wh, REFRESH_QUEUE).read())
    assert fact.compact() == 2 and rows(fact.read()) == before
    assert fact.compact() == 0
    assert wh.control_history().count() == control and rows(StoredTable(wh, REFRESH_QUEUE).read()) == queue
    job.run(nightly.NEXT_NIGHT + dt.timedelta(days=1))
    again = rows(fact.read())
    assert fact.compact() == 1 and rows(fact.read()) == again


def test_compaction_leaves_what_follows_an_open_run(spark, tmp_path):
    """Keys made up: 1 is stored by a run that closes late, then again by one that closed before."""
    wh = Warehouse(spark, str(tmp_path))
    table = StoredTable(wh, "T")
    schema = "id long, v string"
    table.create(spark.createDataFrame([(1, "old"), (2, "old")], schema), ["id"])

    def control(run_id, process, status):
        wh.append_control_row(
            process_name=process, run_id=run_id, seq=1 if status == "IN_PROGRESS" else 2, last_success_run=AS_OF,
            process_status=status, chunk_days=0, target_run=AS_OF, updated_at=AS_OF, updated_by="u",
        )

    def store(run_id, *data):
        table.store(spark.createDataFrame([(*d, "UPDATE") for d in data], schema + ", merge_action string"), run_id)

    control(1, "A", "IN_PROGRESS")
    control(2, "B", "IN_PROGRESS")
    store(1, (1, "first"), (3, None))
    store(2, (1, "second"))
    control(2, "B", "COMPLETED")
    assert rows(table.read()) == [(1, "second"), (2, "old")]
    assert table.compact() == 0
    control(1, "A", "COMPLETED")
    assert rows(table.read()) == [(1, "second"), (2, "old"), (3, None)]
    assert table.compact() == 2
    assert rows(table.read()) == [(1, "second"), (2, "old"), (3, None)]


def test_both_facts_and_the_queue_change_together_or_not_at_all(spark, sf001):
    from tidemark.plans.policy import COVER_FACT_LOAD, POLICY_FACT_LOAD
    from tidemark.plans.runs import two_fact_job

    wh, t = warehouse_from(spark, sf001, "test_two_facts")
    calls = []

    def fail_on_second_fact(step):
        calls.append(step)
        if calls.count("write fact") == 2:
            raise nightly.StepFailure(step)

    tables = [StoredTable(wh, n) for n in ("POLICY_FACT", "COVER_FACT", REFRESH_QUEUE)]
    job = two_fact_job(wh, t)
    before = [rows(table.read()) for table in tables]
    with pytest.raises(nightly.StepFailure):
        job.run(AS_OF, hook=fail_on_second_fact)
    assert [rows(table.read()) for table in tables] == before
    assert _state(wh, "POLICY_DELTA")["last_success_run"] < AS_OF
    turned = two_fact_job(wh, t, facts=[COVER_FACT_LOAD, POLICY_FACT_LOAD]).run(AS_OF)
    other, t2 = warehouse_from(spark, sf001, "test_two_facts_in_order")
    assert two_fact_job(other, t2).run(AS_OF).counts == turned.counts
    for name in ("POLICY_FACT", "COVER_FACT"):
        assert rows(StoredTable(other, name).read()) == rows(StoredTable(wh, name).read())
    assert StoredTable(wh, REFRESH_QUEUE).read().where(
        "status = 'PENDING' AND (batch_name, table_source) IN (('BATCH_POL', 'POLICIES'), ('BATCH_COV', 'POLICY_COVERS'))"
    ).isEmpty()


def test_steps_called_one_by_one(spark, sf001):
    from tidemark.operators.staging import staging_location
    from tidemark.plans.runs import two_fact_job
    from tidemark.sources.tables import child_dirs

    wh, t = warehouse_from(spark, sf001, "test_steps")
    job = two_fact_job(wh, t)
    for step, code in ((job.extract, errors.NO_OPEN_RUN), (job.load, errors.NO_OPEN_RUN), (job.close, errors.NOT_IN_PROGRESS)):
        with pytest.raises(errors.LoadError) as e:
            step(AS_OF)
        assert e.value.code == code
    window = job.open(AS_OF).window
    later = AS_OF + dt.timedelta(minutes=20)
    assert two_fact_job(wh, t).extract(later).window == window
    first = rows(spark.read.parquet(current_staging(spark, wh.staging_root("POLICY_DELTA"), "POLICIES")))
    two_fact_job(wh, t).extract(later, "BATCH_POL")
    again = rows(spark.read.parquet(current_staging(spark, wh.staging_root("POLICY_DELTA"), "POLICIES")))
    assert again == first
    versions = {s: child_dirs(spark, staging_location(wh.staging_root("POLICY_DELTA"), s)) for s in ("POLICIES", "POLICY_COVERS")}
    assert {s: len(v) for s, v in versions.items()} == {"POLICIES": 2, "POLICY_COVERS": 1}
    run = two_fact_job(wh, t).load(later)
    two_fact_job(wh, t).close(later)
    audit = wh.audit().where(F.col("run_id") == run.run_id).orderBy("seq").collect()
    assert [a["seq"] for a in audit] == list(range(1, len(audit) + 1))
    assert [a["step_name"] for a in audit].count("extract POLICIES") == 2
    state = _state(wh, "POLICY_DELTA")
    assert (state["last_success_run"], state["process_status"], state["updated_at"]) == (AS_OF, "COMPLETED", later)


def test_different_rows_for_one_control_state_are_refused(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for mark in (AS_OF, AS_OF - dt.timedelta(days=1)):
        wh.append_control_row(
            process_name="P", run_id=1, seq=1, last_success_run=mark, process_status="COMPLETED", chunk_days=0,
            updated_at=AS_OF, updated_by="u",
        )
    from tidemark.plans.incremental import IncrementalLoad

    with pytest.raises(errors.LoadError) as e:
        IncrementalLoad(wh, "P", []).open(AS_OF + dt.timedelta(days=1))
    assert e.value.code == errors.SEVERAL_ROWS_ON_OPEN
