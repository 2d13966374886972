"""The warehouse layout a job writes to, and its append-only logs.

All locations live under one root on storage every executor can reach, and the root
is all that another process needs to go on. Nothing is overwritten in place: tables
keep what runs changed beside them (see `tidemark.plans.stored`), and the control row
appended at the end of a run makes its outputs count. The control history, the list of
outputs and the audit log are append-only, written row by row (audit rows of one batch
together), so that what was written before a failure survives it.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas
from tidemark.sources.tables import few_rows, read_or_empty

# Longest error message an audit row keeps.
AUDIT_MESSAGE_LIMIT = 4000

_append_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local session (development or tests) without one gets a fresh local
    folder, set as its checkpoint directory; on a cluster a machine-local
    folder would not be seen by the executors, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        import tempfile

        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one job's outputs under the scratch root."""
    return f"{scratch_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


@dataclass
class Warehouse:
    """Locations of one warehouse under `root`."""

    spark: SparkSession
    root: str

    @property
    def control_path(self) -> str:
        return f"{self.root}/control"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    def staging_root(self, process: str) -> str:
        return f"{self.root}/staging/{process.lower()}"

    def run_path(self, process: str, run_id: int, part: str) -> str:
        return f"{self.root}/runs/{process.lower()}/run_id={run_id}/{part}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name.lower()}"

    def claim(self, folder: str, first: int) -> int:
        """The lowest number from `first` on that nobody has claimed in `folder`.

        A claim is an empty file that only one caller can create, so processes that
        start together get numbers of their own.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        taken = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        fs = taken.getFileSystem(conf)
        if fs.exists(taken):
            first = max([first, *[int(f.getPath().getName()) + 1 for f in fs.listStatus(taken)]])
        while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(taken, str(first))):
            first += 1
        return first

    def claim_run_id(self, first: int) -> int:
        """A run id from `first` on that no other run has claimed."""
        return self.claim("run_ids", first)

    # stored tables ---------------------------------------------------------

    def outputs(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/outputs", schemas.OUTPUTS)

    def append_output(self, row: tuple) -> None:
        with _append_lock:
            few_rows(self.spark, [row], schemas.OUTPUTS).coalesce(1).write.mode("append").parquet(
                f"{self.root}/outputs"
            )

    # control history -------------------------------------------------------

    def control_history(self) -> DataFrame:
        return read_or_empty(self.spark, self.control_path, schemas.CONTROL)

    def append_control(self, rows: DataFrame) -> None:
        """Append control rows (already in the control layout)."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CONTROL.fields])
        with _append_lock:
            out.write.mode("append").parquet(self.control_path)

    def append_control_row(self, **values) -> None:
        row = tuple(values.get(f.name) for f in schemas.CONTROL.fields)
        with _append_lock:
            few_rows(self.spark, [row], schemas.CONTROL).coalesce(1).write.mode("append").parquet(
                self.control_path
            )

    # audit log -------------------------------------------------------------

    def audit(self) -> DataFrame:
        return read_or_empty(self.spark, self.audit_path, schemas.AUDIT)

    def append_audit(
        self,
        run_id: int,
        seq: int,
        process: str,
        step: str,
        status: str,
        rows: int | None = None,
        message: str | None = None,
        window=None,
        at: dt.datetime | None = None,
    ) -> None:
        self.append_audit_rows([(run_id, seq, process, step, status, rows, message, window, at)])

    def append_audit_rows(self, entries) -> None:
        """Append audit rows given as (run_id, seq, process, step, status, rows,
        message, window, at) in one write."""
        data = []
        for run_id, seq, process, step, status, rows, message, window, at in entries:
            data.append(
                (
                    run_id,
                    seq,
                    at or _wall_clock(),
                    process,
                    step[:200],
                    rows,
                    status,
                    None if message is None else message[:AUDIT_MESSAGE_LIMIT],
                    window.lo if window is not None else None,
                    window.hi if window is not None else None,
                )
            )
        with _append_lock:
            few_rows(self.spark, data, schemas.AUDIT).coalesce(1).write.mode("append").parquet(self.audit_path)


def _wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
