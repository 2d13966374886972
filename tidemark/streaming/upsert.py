"""Streaming upsert: the nightly delta-then-merge, driven by arriving change files.

The change feed carries versions of policy rows, delivered at least once and
partly out of order. Each micro-batch keeps, per policy, its newest version by
(changed_at, change_id), applies it only if it is newer than the version the
fact already holds, and writes the rows it inserts or updates beside the fact. The
stream's checkpoint records which files were read, replacing the mark; the
applied version kept on every fact row makes a repeated delivery, in the same
or any later micro-batch, a no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.latest import latest_by
from tidemark.operators import merge
from tidemark.streaming.versions import BatchTable

APPLIED_AT = "source_changed_at"
APPLIED_ID = "source_change_id"


class StreamUpsert:
    """Upsert the newest version per key from a change stream into a fact.

    `fact_root` holds the fact before the stream starts and the rows that every
    micro-batch changed. `columns` are the fact's payload columns, filled from
    the versions under the same names; `update_cols` are overwritten on a
    newer version, the others are kept for known keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        fact_root: str,
        key: str,
        columns: Sequence[str],
        update_cols: Sequence[str],
        order: tuple[str, str] = ("changed_at", "change_id"),
        arrival: str = "ingested_at",
    ):
        self.spark = spark
        self.root = fact_root
        self.key = key
        self.fact = BatchTable(spark, fact_root, [key])
        self.columns = list(columns)
        self.update_cols = list(update_cols)
        self.order = order
        self.arrival = arrival
        self.applied = 0

    def initialize(self, initial: DataFrame) -> None:
        """Write the fact as it is before the first micro-batch, with nothing applied."""
        applied = {APPLIED_AT: F.lit(None).cast("timestamp_ntz"), APPLIED_ID: F.lit(None).cast("bigint")}
        self.fact.start(initial.withColumns(applied))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the rows that one micro-batch inserts or updates in the fact before it."""
        self.applied += 1
        ts, tie = self.order
        payload = [self.key, *[c for c in self.columns if c != self.key], ts, tie]
        arrived = Observation(f"arrived_{batch_id}")
        batch = batch.observe(arrived, F.max(self.arrival).alias("stamp"))
        latest = latest_by(batch.select(*payload), [self.key], [ts, tie], where=F.col(ts).isNotNull())
        # Written once, so that the batch is read no second time.
        written = self.root.rstrip("/")
        path = f"{written}-incoming/batch={batch_id}"
        latest = latest.select(*self.columns, F.col(ts).alias(APPLIED_AT), F.col(tie).alias(APPLIED_ID))
        latest.write.mode("overwrite").parquet(path)
        stamp = arrived.get["stamp"]
        if stamp is None:
            return
        # Merge joins, because a broadcast would send the keys of every micro-batch through the driver.
        incoming = batch.sparkSession.read.schema(latest.schema).parquet(path).hint("merge")
        fact = self.fact.read(before=batch_id, only=incoming.select(self.key))
        # The fact's rows with these keys are written too, so that the whole fact is read once.
        fact.write.mode("overwrite").parquet(f"{written}-matched/batch={batch_id}")
        fact = batch.sparkSession.read.schema(fact.schema).parquet(f"{written}-matched/batch={batch_id}")
        held = fact.where(F.col(APPLIED_AT).isNotNull()).select(
            F.col(self.key).alias("_key"), F.struct(APPLIED_AT, APPLIED_ID).alias("_applied")
        )
        applied_before = (F.col("_key") == F.col(self.key)) & (F.col("_applied") >= F.struct(APPLIED_AT, APPLIED_ID))
        newer = incoming.join(held, applied_before, "left_anti").hint("merge")
        merged = merge.merged_rows(fact, newer, self.key, [*self.update_cols, APPLIED_AT, APPLIED_ID], stamp)
        self.fact.write(merged, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Process what is available now and stop or, with `every`, go on looking for new files."""
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def current(self) -> DataFrame:
        """The fact after all micro-batches."""
        return self.fact.read()

    def change_log(self) -> DataFrame:
        """Every row that a micro-batch inserted or updated, as it was then, with its `merge_action` and batch_id."""
        return self.fact.changes()


def run_available(job: StreamUpsert, stream: DataFrame, checkpoint: str, timeout: dt.timedelta | None = None) -> int:
    """Process every file available now; return the number of micro-batches run."""
    before = job.applied
    q = job.start(stream, checkpoint)
    q.awaitTermination(None if timeout is None else timeout.total_seconds())
    if q.exception() is not None:
        raise q.exception()
    return job.applied - before


def stream_upsert(
    stream: DataFrame,
    initial: DataFrame,
    fact_root: str,
    key: str,
    columns: Sequence[str],
    update_cols: Sequence[str],
    checkpoint: str,
    order: tuple[str, str] = ("changed_at", "change_id"),
) -> StreamUpsert:
    """Apply every file available now on `stream` to the fact under `fact_root`.

    The fact starts as `initial` on the first call; later calls continue from
    the checkpoint and the fact as it then stands. Returns the job, whose
    `current()` is the fact after the run.
    """
    job = StreamUpsert(stream.sparkSession, fact_root, key, columns, update_cols, order=order)
    job.initialize(initial)
    run_available(job, stream, checkpoint)
    return job
