"""Nightly policy loads over a warehouse snapshot, as callable jobs.

Each function takes a Spark session and the folder holding the snapshot's
tables, runs a complete job in a new workspace under the checkpoint folder,
and returns what the job produced, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge
from tidemark.operators.refresh import normalized_requests
from tidemark.plans.incremental import REFRESH_QUEUE
from tidemark.plans.policy import (
    AS_OF,
    COLD_START_PROCESS,
    FACT_COLUMNS,
    FACT_UPDATE_COLUMNS,
    HISTORY_PROCESS,
    POLICY_FACT,
    POLICY_TABLE,
    SEEDED_PROCESS,
    PolicyTables,
    nightly_job,
    policy_fact,
    warehouse_from,
)
from tidemark.plans.publish import publish_by_month, publish_changed_months
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import new_workspace


def incremental_policy_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after one nightly run of POLICY_DELTA at the snapshot time.

    Policies changed since the mark (less the overlap) or requested on the
    BATCH_POL queue are staged and upserted; the requests read are closed and
    the mark moves to the run's upper bound.
    """
    wh, t = warehouse_from(spark, base_dir, "incremental_policy_load")
    nightly_job(wh, t).run(AS_OF)
    return policy_fact(wh)


def nightly_run(spark: SparkSession, base_dir: str, label: str, now: dt.datetime = AS_OF):
    """Run the nightly job once; return (warehouse, tables, result)."""
    wh, t = warehouse_from(spark, base_dir, label)
    res = nightly_job(wh, t).run(now)
    return wh, t, res


def audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit rows a clean nightly run writes, one per step."""
    wh, _t, res = nightly_run(spark, base_dir, "audit_trail")
    return wh.audit().filter(F.col("run_id") == res.run_id).drop("run_id")


class StepFailure(RuntimeError):
    """Raised by a step hook to stop a run at a chosen step."""


def fail_at(step_name: str):
    """A step hook that stops the run when it reaches `step_name`."""

    def hook(step: str) -> None:
        if step == step_name:
            raise StepFailure(f"run stopped at step {step}")

    return hook


RETRY_AT = dt.datetime(2026, 4, 16, 1, 40, 0)


def incremental_load_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after a nightly run that failed before writing the fact, then was retried.

    The first attempt opens and stages its keys at the snapshot time and fails
    in its load step; the retry at 01:40 keeps the lower bound, takes its own
    clock as the upper bound and runs to the end.
    """
    wh, t = warehouse_from(spark, base_dir, "incremental_load_retry")
    job = nightly_job(wh, t)
    try:
        job.run(AS_OF, hook=fail_at("write fact"))
    except StepFailure:
        pass
    job.run(RETRY_AT)
    return policy_fact(wh)


def seed_keys(requests: DataFrame) -> DataFrame:
    """Policy keys of the raw refresh requests: table POLICIES after trimming and upper-casing."""
    return (
        normalized_requests(requests)
        .filter((F.col("table_source") == POLICY_TABLE) & F.col("record_id").isNotNull())
        .select(F.col("record_id").alias("policy_id"))
    )


def seeded_policy_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after a seeded run of SEEDED_RELOAD loading the requested policy keys.

    Nothing is extracted by time and no queue request is closed; the mark
    moves one second and the process returns to nightly mode.
    """
    wh, t = warehouse_from(spark, base_dir, "seeded_policy_load")
    job = nightly_job(wh, t, process=SEEDED_PROCESS, manual=False)
    job.run(AS_OF, seeds=seed_keys(t.refresh_requests))
    return policy_fact(wh)


def chunked_backfill(spark: SparkSession, base_dir: str, label: str = "chunked_backfill_load"):
    """Run POLICY_HISTORY_LOAD chunk by chunk until its mark reaches the clock."""
    wh, t = warehouse_from(spark, base_dir, label)
    job = nightly_job(wh, t, process=HISTORY_PROCESS, manual=False)
    results = [job.run(AS_OF)]
    while results[-1].window.hi < AS_OF:
        results.append(job.run(AS_OF))
    return wh, policy_fact(wh), results


def chunked_backfill_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after the initial history load ran in 180-day chunks up to the clock."""
    _wh, fact, _results = chunked_backfill(spark, base_dir)
    return fact


def parent_child_policy_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after a nightly run where a changed cover marks its policy as changed."""
    wh, t = warehouse_from(spark, base_dir, "parent_child_policy_load")
    job = nightly_job(wh, t, manual=False, with_covers=True)
    job.run(AS_OF)
    return policy_fact(wh)


def cold_start_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after the first run of POLICY_FULL, with the opt-in cold start."""
    wh, t = warehouse_from(spark, base_dir, "cold_start_load")
    job = nightly_job(wh, t, process=COLD_START_PROCESS, manual=False, cold_start=True)
    job.run(AS_OF)
    return policy_fact(wh)


NEXT_NIGHT = dt.datetime(2026, 4, 17, 1, 0, 0)


def consecutive_nightly_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact after two nightly runs in a row, the second a day later on the first's output."""
    wh, t = warehouse_from(spark, base_dir, "consecutive_nightly_runs")
    job = nightly_job(wh, t)
    for now in (AS_OF, NEXT_NIGHT):
        job.run(now)
    return policy_fact(wh)


def run_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one nightly run changed: old and new values of every policy it touched."""
    wh, t, res = nightly_run(spark, base_dir, "run_change_report")
    staged = spark.read.parquet(res.staging_paths[POLICY_TABLE]).select(F.col("record_id").alias("policy_id"))
    touched = staged.join(t.policies.select("policy_id"), "policy_id", "left_semi")
    old = t.policy_fact.select(
        "policy_id",
        F.lit(True).alias("_was"),
        F.col("premium").alias("old_premium"),
        F.col("status").alias("old_status"),
        F.col("agent_id").alias("old_agent_id"),
    )
    new = StoredTable(wh, POLICY_FACT).changes_of(res.run_id).select(
        "policy_id",
        F.col("premium").alias("new_premium"),
        F.col("status").alias("new_status"),
        F.col("agent_id").alias("new_agent_id"),
    )
    joined = touched.join(old, "policy_id", "left").join(new, "policy_id", "left")
    same = (
        F.col("old_premium").eqNullSafe(F.col("new_premium"))
        & F.col("old_status").eqNullSafe(F.col("new_status"))
        & F.col("old_agent_id").eqNullSafe(F.col("new_agent_id"))
    )
    inserted = F.col("_was").isNull()
    return joined.select(
        "policy_id",
        F.when(inserted, F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action"),
        "old_premium",
        "new_premium",
        "old_status",
        "new_status",
        "old_agent_id",
        "new_agent_id",
        (inserted | ~same).alias("changed"),
    )


def upsert_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the nightly merge as its audit reports them."""
    wh, _t, res = nightly_run(spark, base_dir, "upsert_row_counts")
    c = res.counts[POLICY_FACT]
    rows = policy_fact(wh).count()
    row = (res.staged[POLICY_TABLE], c.inserted, c.updated, rows - c.affected, c.affected, rows)
    return spark.createDataFrame(
        [row],
        "delta_keys bigint, inserted bigint, updated bigint, untouched bigint, affected bigint, result_rows bigint",
    )


def policy_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full backfill merge: every current policy upserted into the fact.

    The incoming rows must hold each policy once, or the merge fails before
    writing anything.
    """
    t = PolicyTables(spark, base_dir)
    incoming = t.policies.select(*FACT_COLUMNS)
    merge.require_unique(incoming, "policy_id")
    merged = merge.upsert(
        t.policy_fact, incoming, "policy_id", FACT_UPDATE_COLUMNS, AS_OF
    )
    path = f"{new_workspace(spark, 'policy_upsert')}/fact"
    merge.write_merged(merged, path)
    return spark.read.parquet(path)


def partitioned_fact_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact published for readers by contract month, after a night that renewed only the months it touched."""
    wh, t = warehouse_from(spark, base_dir, "partitioned_fact_publish")
    published = f"{wh.root}/published/policy_fact"
    publish_by_month(policy_fact(wh), "contract_date", published)
    res = nightly_job(wh, t).run(AS_OF)
    publish_changed_months(StoredTable(wh, POLICY_FACT), [res.run_id], "contract_date", published)
    return spark.read.parquet(published)


def control_rows_of_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The control rows one nightly run appends: IN_PROGRESS at open, COMPLETED at close."""
    wh, _t, res = nightly_run(spark, base_dir, "control_rows_of_nightly_run")
    return wh.control_history().filter(F.col("run_id") == res.run_id)


def queue_after_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refresh queue as the nightly run leaves it: only the requests it read are closed."""
    wh, _t, _res = nightly_run(spark, base_dir, "queue_after_nightly_run")
    return StoredTable(wh, REFRESH_QUEUE).read()


def audit_of_failed_and_retried_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows of a nightly run that failed before writing the fact and of its retry."""
    wh, t = warehouse_from(spark, base_dir, "audit_of_failed_and_retried_run")
    job = nightly_job(wh, t)
    try:
        job.run(AS_OF, hook=fail_at("write fact"))
    except StepFailure:
        pass
    job.run(RETRY_AT)
    return wh.audit()
