import math
import os

from pyspark.sql import functions as F

from tidemark.plans import feed
from tidemark.plans.policy import PolicyTables


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["day"]: r for r in feed.commit_lag_quantiles(spark, sf001).collect()}
    rows = (
        PolicyTables(spark, sf001)
        .policy_changes.dropDuplicates(["change_id"])
        .filter("changed_at IS NOT NULL")
        .selectExpr("to_date(changed_at) AS day", "timestampdiff(MICROSECOND, changed_at, ingested_at) / 1e6 AS lag")
        .collect()
    )
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], []).append(r["lag"])
    assert set(by_day) == set(got)
    for day, lags in by_day.items():
        lags.sort()
        n = len(lags)
        g = got[day]
        assert g["changes"] == n and g["max_lag"] == lags[-1]
        for q, value in ((0.5, g["p50_lag"]), (0.99, g["p99_lag"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lags) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_change_volume_approx_close_to_exact(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r["day"]: r for r in feed.change_volume_approx(spark, base).collect()}
    exact = (
        PolicyTables(spark, base)
        .policy_changes.filter("changed_at IS NOT NULL")
        .selectExpr("to_date(changed_at) AS day", "change_id", "policy_id")
        .groupBy("day")
        .agg(F.count_distinct("change_id").alias("v"), F.count_distinct("policy_id").alias("p"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["day"]]
        assert g["versions"] == r["v"]
        assert abs(g["policies"] - r["p"]) <= 0.02 * r["p"]
