"""Constraint checks, column profiles and the column report of the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality, statistics
from tidemark.operators.merge import ACTION, UPDATE
from tidemark.operators.quality import Rule
from tidemark.plans.policy import PolicyTables
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import Warehouse, new_workspace
from tidemark.sources.schemas import AUDIT_STATUSES, CONTROL_STATUSES, QUEUE_STATUSES

# Constraints declared for the control history.
CONTROL_RULES = (
    Rule.key("process_name", "run_id", "seq"),
    Rule.not_null("process_name"),
    Rule.not_null("last_success_run"),
    Rule.not_null("process_status"),
    Rule.not_null("chunk_days"),
    Rule.not_null("updated_at"),
    Rule.not_null("updated_by"),
    Rule.values("process_status", CONTROL_STATUSES),
    Rule.range("chunk_days", low=-1),
    Rule.length("process_name", 30),
    Rule.length("process_status", 20),
    Rule.length("updated_by", 50),
)

# Constraints declared for the refresh queue.
QUEUE_RULES = (
    Rule.key("table_source", "record_id"),
    Rule.not_null("batch_name"),
    Rule.not_null("table_source"),
    Rule.not_null("record_id"),
    Rule.not_null("status"),
    Rule.not_null("requested_by"),
    Rule.not_null("requested_at"),
    Rule.values("status", QUEUE_STATUSES),
    Rule.length("batch_name", 50),
    Rule.length("table_source", 50),
    Rule.length("requested_by", 50),
    Rule.length("status", 20),
)

# Constraints declared for the audit log the incremental run writes.
AUDIT_RULES = (
    Rule.key("run_id", "seq"),
    Rule.not_null("run_timestamp"),
    Rule.not_null("process_name"),
    Rule.not_null("step_name"),
    Rule.not_null("status"),
    Rule.values("status", AUDIT_STATUSES),
    Rule.length("process_name", 30),
    Rule.length("step_name", 200),
    Rule.length("status", 20),
    Rule.length("error_message", 4000),
)

# Declarations of the policy fact for its column report.
FACT_PRIMARY_KEY = ("policy_id",)
FACT_INDEXES = {
    "IDX_FACT_AGENT": ("agent_id", "status"),
    "IDX_FACT_PRODUCT": ("product_code", "agent_id"),
}
FACT_NOT_NULL = ("policy_id", "inserted_at")


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per declared rule of the control history and the refresh queue."""
    t = PolicyTables(spark, base_dir)
    return quality.constraint_violations(t.hwm_control, "hwm_control", CONTROL_RULES).unionByName(
        quality.constraint_violations(t.refresh_queue, "refresh_queue", QUEUE_RULES)
    )


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact column statistics of the policy source and its covers."""
    t = PolicyTables(spark, base_dir)
    return quality.profile_columns(t.policies, "policies").unionByName(
        quality.profile_columns(t.policy_covers, "policy_covers")
    )


def profile_columns_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column statistics with sketched distinct counts, including the change feed."""
    t = PolicyTables(spark, base_dir)
    out = None
    for name in ("policies", "policy_covers", "policy_changes"):
        part = quality.profile_columns(getattr(t, name), name, exact=False)
        out = part if out is None else out.unionByName(part)
    return out


def column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column report of the policy fact: type, keys, indexes, nullability, statistics."""
    fact = PolicyTables(spark, base_dir).policy_fact
    catalog = quality.catalog_of(spark, fact, "policy_fact", FACT_PRIMARY_KEY, FACT_INDEXES, FACT_NOT_NULL)
    stats = quality.profile_columns(fact, "policy_fact")
    return quality.column_report(catalog, stats).drop("owner", "table_name")


def product_code_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy, whether its product code names a product: EXACT, only after trimming
    and upper-casing (FOLDED), UNKNOWN, or NULL."""
    t = PolicyTables(spark, base_dir)
    return quality.foreign_key_conformance(t.policies, "policy_id", "product_code", t.products, "sku")


CHANGE_STATISTICS = "POLICY_CHANGES_STATISTICS"
# The history up to this day is one load; the nights from here on are loads of their own.
FIRST_SINGLE_NIGHT = dt.date(2026, 4, 14)


def add_change_statistics(wh: Warehouse, rows: DataFrame) -> None:
    """Continue the stored statistics of the change feed with newly arrived rows, of one night or more."""
    stored = StoredTable(wh, CHANGE_STATISTICS)
    if stored.exists:
        found = statistics.statistics_by_night(rows, "ingested_at", rows.columns, stored.read())
        stored.store(found.withColumn(ACTION, F.lit(UPDATE)))
    else:
        stored.create(statistics.statistics_by_night(rows, "ingested_at", rows.columns), statistics.NIGHT_KEY)


def column_statistics_across_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every column of the change feed as they stood after each night's load."""
    changes = PolicyTables(spark, base_dir).policy_changes
    wh = Warehouse(spark, new_workspace(spark, "column_statistics_across_nights"))
    night = F.to_date("ingested_at")
    add_change_statistics(wh, changes.where(night < F.lit(FIRST_SINGLE_NIGHT)))
    late = changes.where(night >= F.lit(FIRST_SINGLE_NIGHT)).select(night.alias("night")).distinct()
    for (day,) in sorted(late.collect()):
        add_change_statistics(wh, changes.where(night == F.lit(day)))
    return statistics.estimates(StoredTable(wh, CHANGE_STATISTICS).read())
