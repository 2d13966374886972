import datetime as dt

from tidemark.operators import changes
from tidemark.operators.windows import ExtractWindow
from tidemark.sources.schemas import QUEUE
from tidemark.sources.spec import Source

WINDOW = ExtractWindow(dt.datetime(2026, 4, 15, 21, 45), dt.datetime(2026, 4, 16, 1, 0))
T = dt.datetime


def policy_source(spark):
    rows = [
        (1, T(2026, 4, 15, 21, 44, 59)),
        (2, T(2026, 4, 15, 21, 45)),
        (3, T(2026, 4, 15, 23)),
        (4, T(2026, 4, 16, 1)),
        (5, T(2025, 1, 1)),
        (6, T(2025, 1, 1)),
        (7, T(2025, 1, 1)),
        (8, None),
        (None, T(2026, 4, 15, 23)),
    ]
    return spark.createDataFrame(rows, "policy_id long, changed_at timestamp_ntz")


def queue(spark):
    rows = [
        ("BATCH_1", "POLICIES", 3, "PENDING", "u", T(2026, 1, 1)),
        ("BATCH_1", "POLICIES", 5, "PENDING", "u", T(2026, 1, 1)),
        ("BATCH_1", "POLICIES", 6, "COMPLETED", "u", T(2026, 1, 1)),
        ("BATCH_2", "POLICIES", 7, "PENDING", "u", T(2026, 1, 1)),
        ("BATCH_1", "POLICIES", 99, "PENDING", "u", T(2026, 1, 1)),
    ]
    return spark.createDataFrame(rows, QUEUE)


def test_delta_keys_cases(spark):
    src = Source("POLICIES", policy_source(spark), "policy_id", "changed_at", batch="BATCH_1")
    got = changes.delta_keys(src, WINDOW, queue(spark)).collect()
    assert sorted(r["record_id"] for r in got) == [2, 3, 5]
    assert {r["extracted_at"] for r in got} == {WINDOW.hi}


def test_changed_keys_half_open_window(spark):
    got = changes.changed_keys(policy_source(spark), "policy_id", "changed_at", WINDOW)
    assert sorted(r["policy_id"] for r in got.collect()) == [2, 3]


def test_manual_keys_only_pending_existing_of_batch(spark):
    got = changes.manual_keys(policy_source(spark), "policy_id", queue(spark), "POLICIES", "BATCH_1")
    assert sorted(r["policy_id"] for r in got.collect()) == [3, 5]


def test_multi_source_text_keys_stay_apart(spark):
    a = spark.createDataFrame([(7, T(2026, 4, 15, 23))], "k long, ts timestamp_ntz")
    b = spark.createDataFrame([("7", T(2026, 4, 15, 23)), (" x ", T(2026, 4, 15, 23))], "k string, ts timestamp_ntz")
    c = spark.createDataFrame([(T(2026, 4, 15), T(2026, 4, 15, 23))], "k timestamp_ntz, ts timestamp_ntz")
    sources = [Source("A", a, "k", "ts"), Source("B", b, "k", "ts"), Source("C", c, "k", "ts")]
    got = sorted((r["table_source"], r["record_id"]) for r in changes.changed_keys_multi(sources, WINDOW).collect())
    assert got == [("A", "7"), ("B", " x "), ("B", "7"), ("C", "2026-04-15 00:00:00")]
    typed = changes.changed_keys_typed(sources, WINDOW).collect()
    by_source = {r["table_source"]: r for r in typed if r["text_key"] != " x "}
    assert by_source["A"]["number_key"] == 7 and by_source["A"]["text_key"] is None
    assert by_source["B"]["text_key"] == "7" and by_source["B"]["number_key"] is None
    assert by_source["C"]["date_key"] == T(2026, 4, 15)


def test_parent_keys_and_joined_keys(spark):
    parent = spark.createDataFrame(
        [("A", T(2026, 4, 15, 23)), ("B", T(2025, 1, 1)), ("C", T(2025, 1, 1))], "k string, ts timestamp_ntz"
    )
    child = spark.createDataFrame(
        [("B", T(2026, 4, 15, 22)), ("B", T(2026, 4, 15, 23)), ("Z", T(2026, 4, 15, 23)), (None, T(2026, 4, 15, 23))],
        "fk string, ts timestamp_ntz",
    )
    fk_read = changes.parent_keys(parent, "k", "ts", [(child, "fk", "ts")], WINDOW)
    assert sorted(r["k"] for r in fk_read.collect()) == ["A", "B", "Z"]
    joined = changes.parent_keys_joined(parent, "k", child, "fk", "ts", WINDOW)
    assert [r["k"] for r in joined.collect()] == ["B"]


def test_key_text_of_numbers_and_times(spark):
    from pyspark.sql import functions as F

    from tidemark.functions.keys import key_as_text

    df = spark.createDataFrame(
        [(7, __import__("decimal").Decimal("7.00"), T(2026, 4, 15, 1, 2, 3, 456789))],
        "a long, b decimal(10,2), c timestamp_ntz",
    )
    row = df.select(*[key_as_text(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("7", "7", "2026-04-15 01:02:03")


def test_key_text_keeps_fractions_and_midnights(spark):
    from pyspark.sql import functions as F

    from tidemark.functions.keys import key_as_text

    rows = spark.sql(
        "select * from values (7.40BD, timestamp_ntz'2023-04-28 00:00:00'), (7.00BD, timestamp_ntz'2023-04-28 10:00:00.5'),"
        " (0.00BD, null), (100.00BD, null) as t(n, at)"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")  # skips the midnight of that day
    got = rows.select(*(key_as_text(F.col(c), rows.schema[c].dataType) for c in ("n", "at"))).collect()
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == ["7.4", "7", "0", "100"]
    assert [r[1] for r in got] == ["2023-04-28 00:00:00", "2023-04-28 10:00:00", None, None]
