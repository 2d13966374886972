"""Staging: the keys a run will load, written down before the merge.

Writing the staged keys first fixes the run's delta: the merge and the closing
of requests read what was staged, not a lazily re-evaluated plan over sources
that may have changed meanwhile.

Each source has one staging location holding numbered versions (`v=1`,
`v=2`, ...). Replacing, seeding or resetting staging writes the next version
and readers take the newest completed one, so nothing is ever deleted or
overwritten, a replaced source with an empty delta reads as empty, and a
version whose write failed is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import errors
from tidemark.functions.time import ntz
from tidemark.sources.tables import child_dirs, few_rows


def stage_replace(
    spark: SparkSession, keys_by_source: Mapping[str, DataFrame], staging_root: str
) -> dict[str, DataFrame]:
    """Replace each source's staging with this run's keys and read it back.

    Every source gets a new version holding exactly these keys, so no key of
    an earlier run survives, even when the new delta is empty (which a dynamic
    partition overwrite would not guarantee).
    """
    out = {}
    for name, keys in keys_by_source.items():
        path = write_staging(keys, staging_root, name)
        out[name] = spark.read.schema(keys.schema).parquet(path)
    return out


def staging_location(staging_root: str, source: str) -> str:
    """The folder holding the versions of one source's staging."""
    return f"{staging_root.rstrip('/')}/{source.lower()}"


def _versions(spark: SparkSession, location: str, completed_only: bool) -> list[int]:
    return sorted(
        int(name.split("=", 1)[1])
        for name in child_dirs(spark, location, completed_only=completed_only)
        if name.startswith("v=")
    )


def write_staging(keys: DataFrame, staging_root: str, source: str) -> str:
    """Write `keys` as the next staging version of `source`; return its folder.

    The number follows every version folder present, completed or not, so a
    failed write is never reused.
    """
    location = staging_location(staging_root, source)
    taken = _versions(keys.sparkSession, location, completed_only=False)
    path = f"{location}/v={(taken[-1] + 1) if taken else 1}"
    keys.write.parquet(path)
    return path


def current_staging(spark: SparkSession, staging_root: str, source: str) -> str | None:
    """Folder of the newest completed staging version of `source`, if any."""
    location = staging_location(staging_root, source)
    done = _versions(spark, location, completed_only=True)
    return f"{location}/v={done[-1]}" if done else None


def reset_staging(spark: SparkSession, state: DataFrame, staging_root: Callable[[str], str]) -> DataFrame:
    """Standalone reset of every process's staging, refused during an open run.

    `staging_root` gives the staging folder of a process. A process whose latest
    status is IN_PROGRESS is REFUSED with -20010 and its staging is left alone. Any
    other process is RESET: every source found in its folder gets an empty version.
    The decision is computed in Spark; only the process names, one per process,
    reach the driver to drive the writes.
    """
    refused = F.coalesce(F.col("process_status") == "IN_PROGRESS", F.lit(False))
    decided = state.select(
        "process_name",
        F.when(refused, F.lit("REFUSED")).otherwise(F.lit("RESET")).alias("outcome"),
        F.when(refused, F.lit(errors.RESET_DURING_RUN)).cast("int").alias("error_code"),
    )
    for row in decided.filter(F.col("outcome") == "RESET").select("process_name").collect():
        root = staging_root(row["process_name"])
        for source in child_dirs(spark, root, completed_only=False):
            staged = current_staging(spark, root, source)
            if staged is not None:
                write_staging(few_rows(spark, [], spark.read.parquet(staged).schema), root, source)
    return decided


def stage_upsert(staged: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Accumulate keys across runs: known keys re-stamped, new ones added, others kept.

    The new keys are the build side of the anti-join, so earlier staging is
    streamed once and never shuffled when the new delta is small.
    """
    kept = staged.join(keys.select(*on), list(on), "left_anti")
    return kept.unionByName(keys.select(*staged.columns))


def stage_seed(
    staged: DataFrame, seeds: DataFrame, key: str, now: dt.datetime
) -> DataFrame:
    """Add a supplied key list to staging without resetting it.

    A repeated seed counts once; a key already staged keeps its first stamp;
    NULL seeds are dropped.
    """
    fresh = (
        seeds.select(F.col(key))
        .filter(F.col(key).isNotNull())
        .distinct()
        .join(staged.select(key), key, "left_anti")
        .withColumn("extracted_at", ntz(now))
    )
    return staged.unionByName(fresh.select(*staged.columns))


def read_staging(spark: SparkSession, staging_root: str, source: str, schema: StructType) -> DataFrame:
    """The current staging of `source` (no rows if it was never staged)."""
    path = current_staging(spark, staging_root, source)
    if path is None:
        return few_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
