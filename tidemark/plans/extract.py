"""Extraction and staging jobs: multi-source runs, per-batch marks, and the
staging operations (replace, accumulate, seed, reset) on their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.operators import changes, control, staging
from tidemark.operators.windows import ExtractWindow
from tidemark.plans.incremental import IncrementalLoad, key_schema
from tidemark.plans.keys import process_window
from tidemark.plans.nightly import seed_keys
from tidemark.plans.policy import (
    AS_OF,
    COVER_BATCH,
    LOADER_USER,
    NIGHTLY_PROCESS,
    OVERLAP,
    POLICY_BATCH,
    PolicyTables,
    warehouse_from,
)
from tidemark.plans.warehouse import new_workspace

SEED_STAMP = dt.datetime(2026, 4, 16, 1, 30, 0)

# The earlier run of the accumulating staging example, and its stamp.
EARLIER_WINDOW = ExtractWindow(dt.datetime(2026, 4, 14, 1, 25, 0), dt.datetime(2026, 4, 15, 1, 40, 0))


def multi_source_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run's extraction of all four sources in three batches, as shared text staging.

    Every source is staged in its own location with its key in its own type,
    then all are combined into one text-keyed staging table.
    """
    wh, t = warehouse_from(spark, base_dir, "multi_source_extract")
    sources = [
        t.policies_source(manual=False),
        t.covers_source(manual=False),
        t.products_source(),
        t.fx_source(),
    ]
    job = IncrementalLoad(wh, NIGHTLY_PROCESS, sources, overlap=OVERLAP, user=LOADER_USER, shared_staging=True)
    res = job.run(AS_OF)
    return spark.read.parquet(res.shared_staging_path)


def per_batch_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch extracts its own source with its own mark and pending requests."""
    wh, t = warehouse_from(spark, base_dir, "per_batch_extract")
    out = None
    for batch, source in ((POLICY_BATCH, t.policies_source()), (COVER_BATCH, t.covers_source())):
        job = IncrementalLoad(wh, batch, [source], overlap=OVERLAP, user=LOADER_USER)
        res = job.run(AS_OF)
        staged = spark.read.parquet(res.staging_paths[source.name]).select(
            F.lit(batch).alias("batch_name"), "record_id", "extracted_at"
        )
        out = staged if out is None else out.unionByName(staged)
    return out


def stage_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source's staging replaced by this run's delta, read back."""
    t = PolicyTables(spark, base_dir)
    w = process_window(t)
    root = f"{new_workspace(spark, 'stage_replace')}/staging"
    keys = {
        s.name: changes.delta_keys(s, w, t.refresh_queue) for s in (t.policies_source(), t.covers_source())
    }
    staged = staging.stage_replace(spark, keys, root)
    parts = [df.select(F.lit(name).alias("table_source"), "record_id", "extracted_at") for name, df in staged.items()]
    return parts[0].unionByName(parts[1])


def stage_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged policy keys accumulated over an earlier run and the nightly run."""
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "stage_upsert")
    schema = key_schema(LongType())
    empty = spark.createDataFrame([], schema).withColumnRenamed("record_id", "policy_id")
    first = changes.changed_keys(t.policies, "policy_id", "changed_at", EARLIER_WINDOW, unique_key=True)
    after_first = staging.stage_upsert(empty, first, ["policy_id"])
    after_first.write.parquet(f"{root}/run1")
    second = changes.changed_keys(t.policies, "policy_id", "changed_at", process_window(t), unique_key=True)
    after_second = staging.stage_upsert(spark.read.parquet(f"{root}/run1"), second, ["policy_id"])
    after_second.write.parquet(f"{root}/run2")
    return spark.read.parquet(f"{root}/run2")


def stage_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly staging with the requested seed keys added, each key once."""
    t = PolicyTables(spark, base_dir)
    staged = changes.changed_keys(t.policies, "policy_id", "changed_at", process_window(t), unique_key=True)
    return staging.stage_seed(staged, seed_keys(t.refresh_requests), "policy_id", SEED_STAMP)


def reset_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standalone reset of every process's staging, refused while its run is open."""
    wh, _ = warehouse_from(spark, base_dir, "reset_staging")
    state = control.control_state(wh.control_history())
    return staging.reset_staging(spark, state, wh.staging_root)
