"""A table that a stream keeps up to date: what it was at first, and the rows of every micro-batch.

`foreachBatch` may run a micro-batch again after a failure. Its rows are named after its
batch id, so a replay overwrites them, and they are built only from what came before that
batch, so a replay gives the same rows. A micro-batch writes no more than it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.merge import newest_rows
from tidemark.sources.tables import child_dirs

BATCH = "batch_id"
# The folder of the table before the first micro-batch.
INITIAL = -1


class BatchTable:
    """One row per key, read as the newest of the whole table and the changes after it."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self._schema: StructType | None = None

    def start(self, rows: DataFrame) -> None:
        """Begin with `rows`, unless the table has begun already."""
        if not self._batches("whole"):
            rows.write.mode("overwrite").parquet(self._path("whole", INITIAL))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """The rows that a micro-batch changed."""
        rows.write.mode("overwrite").parquet(self._path("changes", batch_id))

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table after all micro-batches, or as it was before one of them.

        With `only`, a frame of keys, just the rows with these keys.
        """

        def chosen(rows: DataFrame) -> DataFrame:
            return rows if only is None else rows.join(only.hint("merge"), self.key, "left_semi")

        whole = [b for b in self._batches("whole") if before is None or b < before]
        if not whole:
            raise FileNotFoundError(f"no table under {self.root}")
        path = self._path("whole", whole[-1])
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).schema
        rows = chosen(self.spark.read.schema(self._schema).parquet(path))
        later = [b for b in self._batches("changes") if b > whole[-1] and (before is None or b < before)]
        if not later:
            return rows
        schema = StructType([*self._schema.fields, StructField(BATCH, LongType())])
        paths = [self._path("changes", b) for b in later]
        changes = self.spark.read.schema(schema).option("basePath", f"{self.root}/changes").parquet(*paths)
        return newest_rows(rows, chosen(changes).hint("merge"), self.key, BATCH)

    def changes(self) -> DataFrame:
        """All rows that micro-batches wrote, with their batch_id."""
        paths = [self._path("changes", b) for b in self._batches("changes")]
        return self.spark.read.option("basePath", f"{self.root}/changes").parquet(*paths)

    def compact(self) -> None:
        """Write the table whole as of the newest micro-batch; to be called between runs of the stream.

        Earlier rows stay, for a replay of that micro-batch.
        """
        later = self._batches("changes")
        if later and later[-1] not in self._batches("whole"):
            self.read().write.mode("overwrite").parquet(self._path("whole", later[-1]))

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.root}/{part}/{BATCH}={batch_id}"

    def _batches(self, part: str) -> list[int]:
        """Completed folders of one part, oldest first."""
        names = child_dirs(self.spark, f"{self.root}/{part}")
        return sorted(int(name.removeprefix(f"{BATCH}=")) for name in names if name.startswith(f"{BATCH}="))
