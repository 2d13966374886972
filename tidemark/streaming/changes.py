"""Streaming views of the change feed: repeated deliveries removed, and the
newest version of every policy kept up to date.

Both keep their state in Spark's state store, partitioned by key across the
shuffle partitions: the set of change ids seen (so a copy arriving in a later
micro-batch, or after a restart, is dropped) and one aggregate row per policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.versions import BatchTable

CHANGE_COLUMNS = (
    "change_id",
    "policy_id",
    "premium",
    "contract_date",
    "agent_id",
    "product_code",
    "status",
    "changed_at",
    "ingested_at",
)


def dedup_stream(stream: DataFrame, key: str = "change_id") -> DataFrame:
    """The stream with each `key` once; later deliveries of a seen key are dropped."""
    return stream.dropDuplicates([key])


def start_dedup(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write the deduplicated feed to a Parquet sink (exactly once through its log)."""
    return (
        dedup_stream(stream.select(*CHANGE_COLUMNS))
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def latest_versions_aggregate(stream: DataFrame) -> DataFrame:
    """Per policy: the number of distinct changes and the newest version.

    The newest version is the greatest (changed_at, change_id); versions with
    no changed_at are counted but never chosen.
    """
    dedup = dedup_stream(stream.select(*CHANGE_COLUMNS))
    rest = [c for c in CHANGE_COLUMNS if c not in ("changed_at", "change_id")]
    packed = F.struct(F.col("changed_at"), F.col("change_id"), *[F.col(c) for c in rest])
    return dedup.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(F.col("changed_at").isNotNull(), packed)).alias("latest"),
    )


class LatestVersions:
    """Keep the newest version of every policy as a table.

    The streaming aggregate runs in update mode: each micro-batch emits the
    policies whose aggregate changed, and only their rows are written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, root, ["policy_id"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("policy_id", "versions", "latest")
        self.table.start(rows.limit(0))
        self.table.write(rows, batch_id)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            latest_versions_aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def current(self) -> DataFrame:
        """One row per policy with a dated version: that version's columns and the count."""
        return self.table.read().filter(F.col("latest").isNotNull()).select(
            *[F.col(f"latest.{c}").alias(c) for c in CHANGE_COLUMNS], "versions"
        )
