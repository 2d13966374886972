"""Reports over the policy change feed and the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import feed
from tidemark.plans.policy import FACT_UPDATE_COLUMNS, NIGHTLY_PROCESS, OVERLAP, PolicyTables
from tidemark.plans.warehouse import new_workspace

# The moment of the point-in-time rebuild.
ASOF_MOMENT = dt.datetime(2026, 1, 1, 0, 0, 0)


def latest_policy_versions_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policy as the change feed knew it at the start of 2026."""
    return feed.latest_versions_asof(PolicyTables(spark, base_dir).policy_changes, ASOF_MOMENT)


def late_commit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: how many changes arrived later than the extraction overlap."""
    return feed.late_commit_report(PolicyTables(spark, base_dir).policy_changes, OVERLAP)


def commit_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: approximate median and 99th percentile of the arrival lag."""
    return feed.commit_lag_quantiles(PolicyTables(spark, base_dir).policy_changes)


def fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policy key classified as missing, deleted, stale or current."""
    t = PolicyTables(spark, base_dir)
    return feed.fact_reconciliation(
        t.policies, t.policy_fact, "policy_id", FACT_UPDATE_COLUMNS, "changed_at", "updated_at"
    )


def change_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changed keys per source and day."""
    t = PolicyTables(spark, base_dir)
    return feed.change_volume_by_day([t.policies_source(), t.covers_source()])


def change_volume_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact changes and approximate distinct policies per day of the change feed."""
    return feed.change_volume_approx(PolicyTables(spark, base_dir).policy_changes)


def missed_late_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated change classified by whether POLICY_DELTA's nightly windows picked it
    up, missed it (it arrived after its windows were read), or leave it to the next run."""
    t = PolicyTables(spark, base_dir)
    runs = feed.run_windows(t.hwm_control, NIGHTLY_PROCESS, OVERLAP)
    return feed.missed_commits(t.policy_changes, runs, OVERLAP)


def policy_validity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every policy with the period in which its values held."""
    changes = PolicyTables(spark, base_dir).policy_changes
    values = ["premium", "contract_date", "agent_id", "product_code", "status"]
    return feed.validity_periods(changes, "policy_id", values, f"{new_workspace(spark, 'policy_validity')}/versions")


# The months that the change feed covers, by their first days.
FIRST_MONTH = dt.date(2020, 1, 1)
LAST_MONTH = dt.date(2026, 4, 1)


def portfolio_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies and premium per product and status at the end of every month."""
    changes = PolicyTables(spark, base_dir).policy_changes
    return feed.month_end_totals(changes, "policy_id", ["product_code", "status"], FIRST_MONTH, LAST_MONTH)
