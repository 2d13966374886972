"""Lay the policy change table out as a feed of files, one folder per arrival day,
and run the library's streaming jobs over it.

The change table is a snapshot; a real feed arrives as files over time. These
steps only write that table's rows into day folders (split by ingested_at) so
that the streaming jobs have files to discover, optionally in two parts to
stop and restart a stream part way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators.merge import ACTION
from tidemark.plans.policy import FACT_COLUMNS, FACT_UPDATE_COLUMNS, PolicyTables
from tidemark.plans.warehouse import new_workspace
from tidemark.sources.tables import child_dirs, move_dir
from tidemark.streaming.changes import LatestVersions, start_dedup
from tidemark.streaming.upsert import APPLIED_AT, APPLIED_ID, StreamUpsert, run_available, stream_upsert

ARRIVAL_COLUMN = "arrival"
# Arrival folders: one per ingested_at day for the restart case, which stops
# after a given day; one per ingested_at month elsewhere (fewer, larger files).
DAY = "yyyy-MM-dd"
MONTH = "yyyy-MM"
FILES_PER_TRIGGER = {DAY: 1500, MONTH: 20}
# Deliveries after which the fact is made whole again, so that few folders of changes have to be read.
COMPACT_EVERY = 12
RESTART_AFTER = dt.date(2026, 2, 1)


def write_feed(changes: DataFrame, path: str, grain: str = MONTH, days=None) -> None:
    """Append change rows to the feed, one folder per arrival day or month."""
    rows = changes.withColumn(ARRIVAL_COLUMN, F.date_format("ingested_at", grain))
    if days is not None:
        rows = rows.filter(days(F.col("ingested_at")))
    # Rebalancing splits the folder of a busy month between tasks.
    rows.hint("rebalance", ARRIVAL_COLUMN).write.mode("append").partitionBy(ARRIVAL_COLUMN).parquet(path)


def feed_stream(spark: SparkSession, changes: DataFrame, path: str, grain: str = MONTH) -> DataFrame:
    schema = StructType([*changes.schema.fields, StructField(ARRIVAL_COLUMN, StringType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER[grain]).parquet(path)


def _policy_upsert_job(spark, root):
    return StreamUpsert(spark, f"{root}/fact", "policy_id", FACT_COLUMNS, FACT_UPDATE_COLUMNS)


def stream_policy_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the newest policy versions from the whole feed into the policy fact."""
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stream_policy_upsert")
    changes = t.policy_changes
    write_feed(changes, f"{root}/feed")
    job = stream_upsert(
        feed_stream(spark, changes, f"{root}/feed"),
        t.policy_fact,
        f"{root}/fact",
        "policy_id",
        FACT_COLUMNS,
        FACT_UPDATE_COLUMNS,
        f"{root}/checkpoint",
    )
    return job.current().drop(APPLIED_ID)


def stream_upsert_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming upsert stopped after the files up to 2026-02-01, restarted from its
    checkpoint for the rest, then run once more with no new files."""
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stream_upsert_restart")
    changes = t.policy_changes
    cut = F.lit(RESTART_AFTER + dt.timedelta(days=1)).cast("timestamp_ntz")
    job = _policy_upsert_job(spark, root)
    job.initialize(t.policy_fact)
    checkpoint = f"{root}/checkpoint"
    feed = f"{root}/feed"
    write_feed(changes, feed, DAY, days=lambda ts: ts < cut)
    run_available(job, feed_stream(spark, changes, feed, DAY), checkpoint)
    write_feed(changes, feed, DAY, days=lambda ts: ts >= cut)
    run_available(job, feed_stream(spark, changes, feed, DAY), checkpoint)
    idle = run_available(job, feed_stream(spark, changes, feed, DAY), checkpoint)
    if idle:
        raise RuntimeError(f"a run with no new files processed {idle} micro-batches")
    return job.current().drop(APPLIED_ID)


def stream_upsert_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policies that each micro-batch of the streaming upsert inserted or updated, and the change it applied.

    The feed is delivered month by month while the stream runs. A month's folder appears
    whole, so it makes one micro-batch however many files it holds.
    """
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stream_upsert_changed_rows")
    write_feed(t.policy_changes, f"{root}/waiting")
    write_feed(t.policy_changes.limit(0), f"{root}/feed")
    job = _policy_upsert_job(spark, root)
    job.initialize(t.policy_fact)
    schema = StructType([*t.policy_changes.schema.fields, StructField(ARRIVAL_COLUMN, StringType())])
    query = job.start(spark.readStream.schema(schema).parquet(f"{root}/feed"), f"{root}/checkpoint", every="0 seconds")
    try:
        for n, month in enumerate(sorted(child_dirs(spark, f"{root}/waiting", completed_only=False)), 1):
            move_dir(spark, f"{root}/waiting/{month}", f"{root}/feed/{month}")
            query.processAllAvailable()
            if n % COMPACT_EVERY == 0:
                job.fact.compact()
    finally:
        query.stop()
    stamp = F.coalesce("updated_at", "inserted_at")
    return job.change_log().select(
        F.trunc(stamp, "month").alias("batch_month"),
        "policy_id",
        F.col(ACTION).alias("action"),
        F.col(APPLIED_ID).alias("change_id"),
        F.col(APPLIED_AT).alias("changed_at"),
        "premium",
        "status",
        "agent_id",
    )


def stream_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest version of every policy, kept by a streaming aggregate over the feed."""
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stream_latest_versions")
    changes = t.policy_changes
    write_feed(changes, f"{root}/feed")
    job = LatestVersions(spark, f"{root}/latest")
    q = job.start(feed_stream(spark, changes, f"{root}/feed"), f"{root}/checkpoint")
    q.awaitTermination()
    return job.current()


def stream_dedup_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with repeated deliveries removed, written by a streaming dedup."""
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stream_dedup_changes")
    changes = t.policy_changes
    write_feed(changes, f"{root}/feed")
    q = start_dedup(feed_stream(spark, changes, f"{root}/feed"), f"{root}/dedup", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/dedup")
