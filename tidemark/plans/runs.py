"""Runs beyond a single nightly one: several nights and processes over one warehouse, two
facts at once, steps called one by one, and repairs.

Each job takes (spark, folder of tables), starts a warehouse from those tables and returns
what the runs left in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import feed, resync, staging, summary
from tidemark.plans.extract import stage_seed
from tidemark.plans.incremental import IncrementalLoad, request_reload
from tidemark.plans.nightly import NEXT_NIGHT, seed_keys
from tidemark.plans.policy import (
    AS_OF,
    COVER_BATCH,
    COVER_COLUMNS,
    COVER_FACT,
    COVER_FACT_LOAD,
    FACT_COLUMNS,
    FACT_UPDATE_COLUMNS,
    LOADER_USER,
    NIGHTLY_PROCESS,
    OVERLAP,
    POLICY_BATCH,
    POLICY_FACT,
    POLICY_FACT_LOAD,
    POLICY_TABLE,
    REFRESH_USER,
    SEEDED_PROCESS,
    PolicyTables,
    nightly_job,
    policy_fact,
    warehouse_from,
)
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import Warehouse

NOON = dt.datetime(2026, 4, 16, 12, 0, 0)


def warehouse_across_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after two nights, each started anew from the warehouse's location alone,
    with all raw refresh requests queued in between."""
    wh, tables = warehouse_from(spark, base_dir, "warehouse_across_nights")
    nightly_job(wh, tables).run(AS_OF)
    request_reload(Warehouse(spark, wh.root), tables.refresh_requests, AS_OF, REFRESH_USER)
    nightly_job(Warehouse(spark, wh.root), PolicyTables(spark, base_dir)).run(NEXT_NIGHT)
    return policy_fact(Warehouse(spark, wh.root))


def fact_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact made whole again after two nights and a seeded run stored their changes beside it."""
    wh, t = warehouse_from(spark, base_dir, "fact_compaction")
    nightly_job(wh, t).run(AS_OF)
    nightly_job(wh, t, process=SEEDED_PROCESS, manual=False).run(NOON, seeds=seed_keys(t.refresh_requests))
    nightly_job(wh, t).run(NEXT_NIGHT)
    StoredTable(wh, POLICY_FACT).compact()
    return policy_fact(wh)


def two_fact_job(wh: Warehouse, tables: PolicyTables, **kw) -> IncrementalLoad:
    """The nightly load of policies and covers into a fact each, under one window and one mark."""
    covers = StoredTable(wh, COVER_FACT)
    if not covers.exists:
        empty = tables.policy_covers.select(*COVER_COLUMNS).withColumns(
            {"inserted_at": F.lit(None).cast("timestamp_ntz"), "updated_at": F.lit(None).cast("timestamp_ntz")}
        )
        covers.create(empty.limit(0), ["cover_id"])
    sources = [tables.policies_source(), tables.covers_source()]
    facts = kw.pop("facts", [POLICY_FACT_LOAD, COVER_FACT_LOAD])
    return IncrementalLoad(wh, NIGHTLY_PROCESS, sources, facts=facts, overlap=OVERLAP, user=LOADER_USER, **kw)


def multi_fact_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy and the cover fact after one nightly run that loads both, as rows of one table."""
    wh, t = warehouse_from(spark, base_dir, "multi_fact_nightly_run")
    two_fact_job(wh, t).run(AS_OF)
    policies = policy_fact(wh).select(
        F.lit(POLICY_FACT).alias("fact_name"), F.col("policy_id").alias("record_id"), "*"
    )
    covers = StoredTable(wh, COVER_FACT).read().select(
        F.lit(COVER_FACT).alias("fact_name"), F.col("cover_id").alias("record_id"), "*"
    )
    both = policies.unionByName(covers.drop("cover_id"), allowMissingColumns=True)
    return both.select(
        "fact_name", "record_id", *FACT_COLUMNS, "cover_code", "sum_insured", "inserted_at", "updated_at"
    )


# When an orchestrator calls each step of its run, the policy batch twice.
OPEN_AT = AS_OF
EXTRACT_AT = dt.datetime(2026, 4, 16, 1, 5, 0)
REPEAT_AT = dt.datetime(2026, 4, 16, 1, 20, 0)
LOAD_AT = dt.datetime(2026, 4, 16, 1, 30, 0)
CLOSE_AT = dt.datetime(2026, 4, 16, 1, 40, 0)


def stepwise_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after a nightly run whose steps were called one by one, each by a job of its own,
    with the policy batch extracted twice."""
    root = warehouse_from(spark, base_dir, "stepwise_nightly_run")[0].root

    def job() -> IncrementalLoad:
        t = PolicyTables(spark, base_dir)
        sources = [t.policies_source(), t.covers_source()]
        return IncrementalLoad(
            Warehouse(spark, root), NIGHTLY_PROCESS, sources, facts=[POLICY_FACT_LOAD], overlap=OVERLAP, user=LOADER_USER
        )

    job().open(OPEN_AT)
    job().extract(EXTRACT_AT, POLICY_BATCH)
    job().extract(EXTRACT_AT, COVER_BATCH)
    job().extract(REPEAT_AT, POLICY_BATCH)
    job().load(LOAD_AT)
    job().close(CLOSE_AT)
    return policy_fact(Warehouse(spark, root))


SEEDED_AT = dt.datetime(2026, 4, 16, 2, 0, 0)


def seeded_load_of_staged_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after a seeded run that was given no list and loads the keys already staged."""
    wh, t = warehouse_from(spark, base_dir, "seeded_load_of_staged_keys")
    staged = stage_seed(spark, base_dir).withColumnRenamed("policy_id", "record_id")
    staging.write_staging(staged, wh.staging_root(SEEDED_PROCESS), POLICY_TABLE)
    nightly_job(wh, t, process=SEEDED_PROCESS, manual=False).run(SEEDED_AT)
    return policy_fact(wh)


def missed_commit_repair_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after a night that also loads the policies whose changes came too late for every
    window so far: they are found in the change feed and requested by hand."""
    wh, t = warehouse_from(spark, base_dir, "missed_commit_repair_run")
    runs = feed.run_windows(t.hwm_control, NIGHTLY_PROCESS, OVERLAP)
    missed = feed.missed_keys(t.policy_changes, "policy_id", runs, OVERLAP)
    requests = missed.select(
        F.col("policy_id").alias("request_id"),
        F.lit(POLICY_BATCH).alias("batch_name"),
        F.lit(POLICY_TABLE).alias("table_source"),
        F.col("policy_id").alias("record_id"),
        F.lit(None).cast("string").alias("requested_by"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
    )
    request_reload(wh, requests, AS_OF, REFRESH_USER)
    nightly_job(wh, t).run(AS_OF)
    return policy_fact(wh)


SUMMARY = "SALES_SUMMARY"


def refresh_sales_summary(wh: Warehouse, run_id: int) -> None:
    """Bring the stored sales summary up to date with what a completed run changed in the policy fact.

    A refresh repeated for the same run changes nothing.
    """
    sales, fact = StoredTable(wh, SUMMARY), StoredTable(wh, POLICY_FACT)
    if not sales.stored_by(run_id):
        lines = summary.refreshed_lines(sales.read(), fact.before(run_id), fact.changes_of(run_id), "policy_id")
        sales.store(lines, run_id)


def sales_summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales summary per contract month and product after the night, with the lines that changed flagged."""
    wh, t = warehouse_from(spark, base_dir, "sales_summary_refresh")
    sales = StoredTable(wh, SUMMARY)
    sales.create(summary.sales_summary(policy_fact(wh)), summary.GROUP_ID)
    earlier = sales.read()
    refresh_sales_summary(wh, nightly_job(wh, t).run(AS_OF).run_id)
    return summary.compared_summaries(sales.read(), earlier)


RESYNC_AT = dt.datetime(2026, 4, 16, 3, 0, 0)


def fact_resync_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy fact after comparing it with its whole source: missing policies inserted, stale ones
    corrected, those deleted at the source flagged."""
    wh, t = warehouse_from(spark, base_dir, "fact_resync_with_deletes")
    fact = StoredTable(wh, "POLICY_FACT_WITH_DELETES")
    fact.create(t.policy_fact.withColumn(resync.DELETED, F.lit(None).cast("timestamp_ntz")), ["policy_id"])
    source = t.policies.select(*FACT_COLUMNS)
    fact.store(resync.differing_rows(fact.read(), source, "policy_id", FACT_UPDATE_COLUMNS, RESYNC_AT))
    return fact.read()
