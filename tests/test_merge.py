import datetime as dt
import decimal

import pytest

from tidemark import errors
from tidemark.operators import merge
from tidemark.sources.schemas import POLICY_FACT

D = decimal.Decimal
T = dt.datetime
EARLIER = T(2025, 6, 1)
NOW = T(2026, 4, 16, 1)
UPDATE_COLS = ("premium", "status", "agent_id")
INCOMING = "policy_id long, premium decimal(18,2), contract_date timestamp_ntz, agent_id long, product_code string, status string"


def target(spark):
    return spark.createDataFrame(
        [
            (1, D("10.00"), T(2025, 1, 1), 7, "A", "OPEN", EARLIER, None),
            (2, D("20.00"), T(2025, 1, 2), 7, "A", "OPEN", EARLIER, None),
            (3, D("30.00"), T(2025, 1, 3), 7, "A", "OPEN", EARLIER, None),
        ],
        POLICY_FACT,
    )


def incoming(spark, extra=()):
    rows = [
        (2, D("25.00"), T(2025, 9, 9), None, "B", "CLOSED"),
        (3, D("30.00"), T(2025, 1, 3), 7, "A", "OPEN"),
        (5, D("50.00"), T(2025, 1, 5), 8, "C", "OPEN"),
        *extra,
    ]
    return spark.createDataFrame(rows, INCOMING)


EXPECTED = [
    (1, D("10.00"), T(2025, 1, 1), 7, "A", "OPEN", EARLIER, None),
    (2, D("25.00"), T(2025, 1, 2), None, "A", "CLOSED", EARLIER, NOW),
    (3, D("30.00"), T(2025, 1, 3), 7, "A", "OPEN", EARLIER, NOW),
    (5, D("50.00"), T(2025, 1, 5), 8, "C", "OPEN", NOW, None),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_case_with_broadcast_and_sorted_joins(spark, threshold, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    inc = incoming(spark)
    merge.require_unique(inc, "policy_id")
    merged = merge.upsert(target(spark), inc, "policy_id", UPDATE_COLS, NOW)
    counts = merge.write_merged(merged, str(tmp_path / "fact"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counts.affected == 3 and counts.inserted == 1 and counts.updated == 2 and counts.result_rows == 4
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "fact")).collect())
    assert got == EXPECTED


def test_duplicate_incoming_key_fails(spark):
    inc = incoming(spark, extra=[(2, D("26.00"), T(2025, 9, 9), 1, "B", "OPEN")])
    with pytest.raises(errors.LoadError) as e:
        merge.require_unique(inc, "policy_id")
    assert e.value.code == errors.DUPLICATE_MERGE_KEY


def test_changed_rows_reads_current_values_once_per_key(spark):
    src = spark.createDataFrame(
        [(1, D("1.00"), None, None, " a ", None), (2, D("2.00"), None, None, "b", "X")], INCOMING
    )
    staged = spark.createDataFrame([(1,), (1,), (9,)], "record_id long")
    got = merge.changed_rows(src, staged, "policy_id").collect()
    assert [(r["policy_id"], r["product_code"]) for r in got] == [(1, " a ")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_delta_does_not_shuffle_the_target(spark, tmp_path):
    tables = []
    for name, rows in (("target", target(spark)), ("incoming", incoming(spark))):
        rows.write.parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)))
    plan = _plan(merge.upsert(*tables, "policy_id", UPDATE_COLS, NOW))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
