"""Plan checks: filters reach the scan, only needed columns are read, no Python UDFs."""

import datetime as dt

from tidemark.operators import changes, feed
from tidemark.operators.windows import ExtractWindow
from tidemark.plans import keys, quality, requests
from tidemark.plans.policy import PolicyTables


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_into_the_scan(spark, sf001):
    t = PolicyTables(spark, sf001)
    w = ExtractWindow(dt.datetime(2026, 4, 15, 21, 45), dt.datetime(2026, 4, 16, 1))
    plan = _executed(changes.changed_keys(t.policies, "policy_id", "changed_at", w, unique_key=True))
    assert "PushedFilters: [IsNotNull(changed_at), GreaterThanOrEqual(changed_at" in plan
    assert "LessThan(changed_at" in plan
    assert "ReadSchema: struct<policy_id:bigint,changed_at:timestamp_ntz>" in plan
    assert "Exchange" not in plan


def test_as_of_rebuild_prunes_and_pushes(spark, sf001):
    t = PolicyTables(spark, sf001)
    plan = _executed(feed.latest_versions_asof(t.policy_changes, dt.datetime(2026, 1, 1)))
    assert "LessThan(ingested_at" in plan
    assert "partial_max" in plan


def test_no_python_udf_in_plans(spark, sf001):
    for q in (keys.delta_keys, keys.parent_keys, requests.request_outcomes, quality.profile_columns_approx):
        plan = _executed(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
