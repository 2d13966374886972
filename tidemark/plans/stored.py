"""Tables that a warehouse keeps as a whole plus the rows changed since.

A run writes only the rows it inserted or updated. They lie beside the table, in
plain Parquet folders, and readers take the newest row of every key. What was
written is noted in the warehouse's list of outputs. An output of a run counts from
the moment the run's closing control row exists, so everything a run wrote, in however
many tables, becomes visible together, and what a failed run wrote is never read. Any
process that knows the warehouse's location finds the current rows, whichever process
wrote them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators import merge
from tidemark.operators.control import control_state
from tidemark.plans.warehouse import Warehouse

WHOLE = "WHOLE"
CHANGES = "CHANGES"
VERSION = "stored_version"


@dataclass(frozen=True)
class StoredTable:
    """One table of a warehouse, with one row per key."""

    wh: Warehouse
    name: str

    @property
    def exists(self) -> bool:
        return bool(self._outputs())

    def register(self, path: str, key: Sequence[str]) -> None:
        """Start from the table stored at `path`, which is read where it lies and never changed."""
        self._note(self._claim(), None, WHOLE, path, key)

    def create(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Start from `rows`, written into the warehouse."""
        version = self._claim()
        path = self._path("whole", version)
        rows.write.parquet(path)
        self._note(version, None, WHOLE, path, key)

    def read(self) -> DataFrame:
        """The current rows, one per key."""
        return self._rows(self._outputs())

    def store(self, merged: DataFrame, run_id: int | None = None) -> merge.MergeCounts:
        """Store changed rows (with their `merge_action`) beside the table.

        Rows of a run are read once the run is completed, others at once.
        """
        version = self._claim()
        path = self._path("changes", version)
        counts = merge.write_merged(merged, path)
        self._note(version, run_id, CHANGES, path, [])
        return counts

    def stored_by(self, run_id: int) -> list[int]:
        """The versions that one run stored, completed or not."""
        return sorted(r[0] for r in self._noted().where(F.col("run_id") == run_id).select("version").collect())

    def changes_of(self, run_id: int) -> DataFrame:
        """The rows that one run stored, completed or not."""
        paths = [self._path("changes", version) for version in self.stored_by(run_id)]
        return self.wh.spark.read.schema(self.read().schema).parquet(*paths)

    def before(self, run_id: int) -> DataFrame:
        """The rows as they were when that run stored its own."""
        first = self.stored_by(run_id)[0]
        return self._rows([r for r in self._outputs() if r["version"] < first])

    def compact(self) -> int:
        """Write the table whole again; return how many outputs that took in.

        Readers see the same rows before and after. Until the new table is complete and
        noted, they go on with the old one. Rows stored after those of a run that is still
        open stay beside the table, so that the order of changes is kept.
        """
        found = self._outputs()
        whole, changes = _parts(found)
        open_runs = control_state(self.wh.control_history()).where("process_status = 'IN_PROGRESS'").select("run_id")
        waiting = self._noted().join(open_runs, "run_id", "left_semi").agg(F.min("version")).first()[0]
        taken = [r for r in changes if waiting is None or r["version"] < waiting]
        if not taken:
            return 0
        version = self._claim()
        path = self._path("whole", version)
        self._rows([whole, *taken]).write.parquet(path)
        folded = [*whole["folded"], *[r["version"] for r in taken]]
        self._note(version, None, WHOLE, path, whole["key_columns"], folded)
        return len(taken)

    def _path(self, part: str, version: int) -> str:
        return f"{self.wh.table_path(self.name)}/{part}/{VERSION}={version}"

    def _claim(self) -> int:
        return self.wh.claim(f"table_versions/{self.name.lower()}", 1)

    def _noted(self) -> DataFrame:
        return self.wh.outputs().where(F.col("table_name") == self.name)

    def _note(self, version, run_id, kind, path, key, folded=()) -> None:
        self.wh.append_output((self.name, version, run_id, kind, path, list(key), list(folded)))

    def _outputs(self) -> list:
        """What readers may see: outputs of completed runs, and those that belong to none."""
        completed = self.wh.control_history().where("process_status = 'COMPLETED'").select("run_id").distinct()
        noted = self._noted()
        visible = noted.where("run_id IS NULL").unionByName(noted.join(completed, "run_id", "left_semi").select(noted.columns))
        return sorted(visible.collect(), key=lambda r: r["version"])

    def _rows(self, outputs: list) -> DataFrame:
        if not outputs:
            raise FileNotFoundError(f"the warehouse holds no table {self.name}")
        whole, changes = _parts(outputs)
        spark = self.wh.spark
        rows = spark.read.parquet(whole["path"])
        if not changes:
            return rows
        stored = (
            spark.read.schema(StructType([*rows.schema.fields, StructField(VERSION, LongType())]))
            .option("basePath", f"{self.wh.table_path(self.name)}/changes")
            .parquet(*[r["path"] for r in changes])
        )
        return merge.newest_rows(rows, stored, whole["key_columns"], VERSION)


def _parts(outputs: list) -> tuple:
    """The newest whole table, and the changes it does not hold."""
    whole = [r for r in outputs if r["kind"] == WHOLE][-1]
    return whole, [r for r in outputs if r["kind"] == CHANGES and r["version"] not in whole["folded"]]
