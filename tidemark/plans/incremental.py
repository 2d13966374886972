"""The incremental load job: open, extract, load, close, with an audit row per step.

1. Open: read the process's control state, freeze the window's upper bound
   and append an IN_PROGRESS control row. A previous run that did not complete
   is reported as a WARNING and the run proceeds, keeping the old lower bound.
2. Extract: per source, write down the requests read and stage the delta keys
   (window plus pending requests); a seeded run adds its seed list to the kept
   staging instead.
3. Load: read the current source rows of the staged keys and merge them into
   the facts. Only inserted and updated rows are written.
4. Close: write the closed requests, then append the COMPLETED control row. It
   moves the mark to the frozen upper bound and makes the facts' and the queue's
   changed rows count, all at once.

`run` takes all four steps. An orchestrator may instead call them one by one, from
processes of their own, and repeat the extraction of a single batch: what a step needs
is in the control history and in staging, and every step works with the window that was
frozen at opening.

A failing step writes a FAILED audit row and re-raises; because nothing counts before
the close, a retry simply runs again. One writer per process is assumed: an open run
only causes a warning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tidemark import errors
from tidemark.functions.keys import key_as_text
from tidemark.functions.time import DEFAULT_OVERLAP, ntz
from tidemark.operators import changes, merge, refresh, staging
from tidemark.operators.control import next_run_id, process_state
from tidemark.operators.windows import COLD_START_FROM, NIGHTLY, SEEDED, ExtractWindow, resolve_window
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.spec import Source

# The stored table of manual refresh requests.
REFRESH_QUEUE = "REFRESH_QUEUE"


@dataclass(frozen=True)
class FactLoad:
    """How one source loads into a fact table.

    `table` names the fact among the warehouse's stored tables. `mapping` maps
    its columns to source columns; `update_cols` are those a match overwrites.
    """

    source: str
    key: str
    mapping: dict[str, str]
    update_cols: tuple[str, ...]
    process: str = "LOAD_FACT"
    table: str = "FACT"


@dataclass
class RunResult:
    """One run: its window, the keys staged per source, and the rows merged per fact."""

    run_id: int
    window: ExtractWindow
    chunk_days: int
    staged: dict[str, int] = field(default_factory=dict)
    counts: dict[str, merge.MergeCounts] = field(default_factory=dict)
    shared_staging_path: str | None = None
    staging_paths: dict[str, str] = field(default_factory=dict)
    warning: bool = False


Hook = Callable[[str], None]


class IncrementalLoad:
    """One process's incremental load of a set of sources into the warehouse's facts."""

    def __init__(
        self,
        warehouse: Warehouse,
        process: str,
        sources: Sequence[Source],
        facts: Sequence[FactLoad] = (),
        overlap: dt.timedelta = DEFAULT_OVERLAP,
        cold_start: bool = False,
        user: str | None = None,
        clock: Callable[[], dt.datetime] | None = None,
        shared_staging: bool = False,
        concurrent_sources: int = 4,
    ):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.process = process
        self.sources = list(sources)
        self.facts = list(facts)
        self.overlap = overlap
        self.cold_start = cold_start
        # Every control row is stamped with this user: the one given, or the
        # user the Spark application runs as.
        self.user = user or warehouse.spark.sparkContext.sparkUser()
        self.clock = clock
        self.shared_staging = shared_staging
        self.concurrent_sources = concurrent_sources
        self.queue = StoredTable(warehouse, REFRESH_QUEUE)
        self._audited: tuple[int | None, int] = (None, 0)
        self._pending: list = []

    # ------------------------------------------------------------------ run

    def run(self, now: dt.datetime, seeds: DataFrame | None = None, hook: Hook | None = None) -> RunResult:
        """Take all steps at `now`. `seeds` (a one-column key DataFrame) adds keys to the
        staging of a seeded process (chunk_days = -1) and is ignored otherwise."""
        run = self.open(now, hook)
        with self._step(run, "extract", hook):
            self._extract(run, now, self.sources, seeds)
        if self.facts:
            with self._step(run, "load", hook):
                self._load(run, now, hook)
        with self._step(run, "close", hook):
            self._close(run, now, hook)
        return run

    def open(self, now: dt.datetime, hook: Hook | None = None) -> RunResult:
        """Freeze the window that every later step uses."""
        history = self.wh.control_history()
        state = process_state(history, self.process, errors.SEVERAL_ROWS_ON_OPEN)
        if state is None and not self.cold_start:
            raise errors.LoadError(errors.NO_CONTROL_ROW, f"no control row for {self.process}")
        run_id = self.wh.claim_run_id(next_run_id(history))
        self._audited = (run_id, 0)
        self._pending = []
        with self._step(None, "open", hook):
            return self._open(state, run_id, now)

    def extract(self, now: dt.datetime, batch: str | None = None, seeds: DataFrame | None = None) -> RunResult:
        """Stage the open run's keys, of all sources or of one batch. May be repeated until the load."""
        run = self._open_run(errors.NO_OPEN_RUN)
        with self._step(run, "extract"):
            self._extract(run, now, [s for s in self.sources if batch in (None, s.batch)], seeds)
        return run

    def load(self, now: dt.datetime) -> RunResult:
        """Merge the staged keys' rows into the facts, stamped with `now`."""
        run = self._open_run(errors.NO_OPEN_RUN)
        with self._step(run, "load"):
            self._load(run, now)
        return run

    def close(self, now: dt.datetime) -> RunResult:
        """Close the requests that were read, move the mark and make the run's rows count."""
        run = self._open_run(errors.NOT_IN_PROGRESS)
        with self._step(run, "close"):
            self._close(run, now)
        return run

    def _open_run(self, missing: int) -> RunResult:
        """The open run of this process as the control history holds it; error `missing` without one."""
        state = process_state(self.wh.control_history(), self.process)
        if state is None or state["process_status"] != "IN_PROGRESS" or state["target_run"] is None:
            raise errors.LoadError(missing, f"{self.process} has no open run")
        mark = state["last_success_run"]
        lower = mark if mark == COLD_START_FROM else mark - self.overlap
        return RunResult(state["run_id"], ExtractWindow(lower, state["target_run"]), state["chunk_days"])

    @contextmanager
    def _step(self, run: RunResult | None, step: str, hook: Hook | None = None):
        """Call the hook, and leave a FAILED audit row if the step fails."""
        try:
            _call(hook, step)
            yield
        except Exception as exc:
            self._audit(run, self.process, f"{step} failed", "FAILED", 0, _describe(exc), hold=True)
            self._flush()
            raise

    # ---------------------------------------------------------------- steps

    def _open(self, state, run_id: int, now: dt.datetime) -> RunResult:
        if state is None:
            last = COLD_START_FROM
            chunk_days = NIGHTLY
            window = ExtractWindow(COLD_START_FROM, now)
            warning = False
        else:
            last = state["last_success_run"]
            chunk_days = state["chunk_days"]
            window = resolve_window(state, now, self.overlap)
            warning = state["process_status"] != "COMPLETED"
        run = RunResult(run_id, window, chunk_days, warning=warning)
        self.wh.append_control_row(
            process_name=self.process,
            run_id=run_id,
            seq=1,
            last_success_run=last,
            process_status="IN_PROGRESS",
            chunk_days=chunk_days,
            target_run=window.hi,
            updated_at=now,
            updated_by=self.user,
        )
        self._audit(run, self.process, "open run", "IN_PROGRESS", 0)
        if warning:
            message = f"previous status {state['process_status']}; lower bound kept"
            self._audit(run, self.process, "open run over an unfinished run", "WARNING", 0, message)
        return run

    def _extract(self, run: RunResult, now: dt.datetime, sources: list[Source], seeds: DataFrame | None) -> None:
        """Stage the given sources, batch by batch.

        Sources are independent scans, so their staging writes are submitted
        from a small thread pool and run as concurrent Spark jobs. Audit rows
        are written afterwards in batch order, so their sequence does not
        depend on which write finished first.
        """
        batches: dict[str, list[Source]] = {}
        for s in sources:
            batches.setdefault(s.batch, []).append(s)
        if run.chunk_days == SEEDED:
            for batch, members in batches.items():
                for s in members:
                    n = self._stage_seeds(run, s, seeds, now)
                    told = "kept in staging" if seeds is None else "staged with the seed list"
                    self._audit(
                        run, batch, f"extract {s.name}: skipped, seeded run", "SUCCESS", 0, f"{n} keys {told}", hold=True
                    )
                self._audit(run, batch, "batch end", "COMPLETED", 0)
            return

        root = self.wh.staging_root(self.process)
        requests = {batch: self._read_requests(run, batch, members) for batch, members in batches.items()}

        def stage(s: Source) -> tuple[int, str]:
            keys = self._delta(s, run.window, requests[s.batch])
            obs = Observation(f"staged_{s.name}_{run.run_id}")
            path = staging.write_staging(keys.observe(obs, F.count(F.lit(1)).alias("n")), root, s.name)
            return int(obs.get["n"]), path

        workers = max(1, min(self.concurrent_sources, len(sources)))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            pending = {s.name: pool.submit(stage, s) for s in sources}
            for batch, members in batches.items():
                for s in members:
                    run.staged[s.name], run.staging_paths[s.name] = pending[s.name].result()
                    self._audit(run, batch, f"extract {s.name}", "SUCCESS", run.staged[s.name], hold=True)
                self._audit(run, batch, "batch end", "COMPLETED", 0)
        if self.shared_staging:
            self._write_shared(run)

    def _read_requests(self, run: RunResult, batch: str, sources: list[Source]) -> DataFrame | None:
        """The batch's pending requests, written down before any source is read.

        Both staging and closing use this copy, so a request that arrives
        meanwhile stays pending for the next run.
        """
        manual = [s for s in sources if s.manual]
        if not manual or not self.queue.exists:
            return None
        queue = self.queue.read()
        found = reduce(DataFrame.unionByName, [changes.pending_requests(queue, s.name, s.batch) for s in manual])
        path = staging.write_staging(found, self._requests_read(run), batch)
        return self.spark.read.schema(found.schema).parquet(path)

    def _requests_read(self, run: RunResult) -> str:
        return self.wh.run_path(self.process, run.run_id, "seen_requests")

    def _write_shared(self, run: RunResult) -> None:
        """All sources' staged keys as text in one table tagged with the source name."""
        parts = []
        for s in self.sources:
            staged = self._staged(s)
            parts.append(
                staged.select(
                    F.lit(s.name).alias("table_source"),
                    key_as_text(F.col("record_id"), staged.schema["record_id"].dataType).alias("record_id"),
                    "extracted_at",
                )
            )
        shared = reduce(DataFrame.unionByName, parts)
        run.shared_staging_path = staging.write_staging(shared, self.wh.staging_root(self.process), "shared")

    def _delta(self, s: Source, window: ExtractWindow, queue: DataFrame | None) -> DataFrame:
        if s.children:
            keys = changes.parent_keys(
                s.df, s.key, s.ts, [(c.df, c.fk, c.ts) for c in s.children], window
            ).select(F.col(s.key).alias("record_id"))
            if queue is not None and s.manual:
                keys = keys.unionByName(
                    changes.manual_keys(s.df, s.key, queue, s.name, s.batch, as_name="record_id")
                ).distinct()
            return keys.withColumn("extracted_at", ntz(window.hi))
        return changes.delta_keys(s, window, queue if s.manual else None)

    def _staged(self, s: Source) -> DataFrame:
        """The keys now staged for a source."""
        return staging.read_staging(self.spark, self.wh.staging_root(self.process), s.name, key_schema(s.key_type))

    def _stage_seeds(self, run: RunResult, s: Source, seeds: DataFrame | None, now: dt.datetime) -> int:
        """Add the seed list to the kept staging, as its next version; without a list, keep what is staged."""
        root = self.wh.staging_root(self.process)
        if seeds is None:
            run.staged[s.name] = self._staged(s).count()
            run.staging_paths[s.name] = staging.current_staging(self.spark, root, s.name)
            return run.staged[s.name]
        seed_keys = seeds.select(F.col(seeds.columns[0]).cast(s.key_type).alias("record_id"))
        merged = staging.stage_seed(self._staged(s), seed_keys, "record_id", now)
        obs = Observation(f"seeded_{s.name}_{run.run_id}")
        path = staging.write_staging(merged.observe(obs, F.count(F.lit(1)).alias("n")), root, s.name)
        run.staged[s.name], run.staging_paths[s.name] = int(obs.get["n"]), path
        return run.staged[s.name]

    def _load(self, run: RunResult, now: dt.datetime, hook: Hook | None = None) -> None:
        for f in self.facts:
            src = next(s for s in self.sources if s.name == f.source)
            # The source is read once: what is checked here is what is merged.
            incoming = merge.changed_rows(src.df, self._staged(src), src.key, f.mapping)
            path = staging.write_staging(incoming, self.wh.run_path(self.process, run.run_id, "incoming"), f.table)
            incoming = self.spark.read.schema(incoming.schema).parquet(path)
            merge.require_unique(incoming, f.key)
            fact = StoredTable(self.wh, f.table)
            merged = merge.merged_rows(fact.read(), incoming, f.key, f.update_cols, now)
            _call(hook, "write fact")
            run.counts[f.table] = fact.store(merged, run.run_id)
            self._audit(run, f.process, f"load {f.table}", "COMPLETED", run.counts[f.table].affected)

    def _close(self, run: RunResult, now: dt.datetime, hook: Hook | None = None) -> None:
        for batch in sorted({s.batch for s in self.sources if s.manual}):
            path = staging.current_staging(self.spark, self._requests_read(run), batch)
            if path is not None:
                seen = self.spark.read.parquet(path).select(*refresh.QUEUE_KEY)
                still = self.queue.read().where("status = 'PENDING'").join(seen, refresh.QUEUE_KEY, "left_semi")
                closed = refresh.close_requests(still, [batch])
                self.queue.store(closed.withColumn(merge.ACTION, F.lit(merge.UPDATE)), run.run_id)
        _call(hook, "move mark")
        current = process_state(self.wh.control_history(), self.process)
        if current is None or current["run_id"] != run.run_id or current["process_status"] != "IN_PROGRESS":
            raise errors.LoadError(errors.NOT_IN_PROGRESS, f"run {run.run_id} of {self.process} is not open")
        self.wh.append_control_row(
            process_name=self.process,
            run_id=run.run_id,
            seq=2,
            last_success_run=run.window.hi,
            process_status="COMPLETED",
            chunk_days=NIGHTLY if run.chunk_days == SEEDED else run.chunk_days,
            target_run=run.window.hi,
            updated_at=now,
            updated_by=self.user,
        )
        self._audit(run, self.process, "close run", "COMPLETED", 0, windowed=False)

    def _audit(self, run, process, step, status, rows, message=None, hold=False, windowed=True):
        """Record one audit row. Held rows are written with the next row that is not
        held (the end of their batch) or, on failure, together with the FAILED row."""
        run_id, seq = self._audited
        if run is not None and run.run_id != run_id:  # a run that another call or process opened
            run_id = run.run_id
            seq = self.wh.audit().where(F.col("run_id") == run_id).agg(F.max("seq")).first()[0] or 0
        self._audited = (run_id, seq + 1)
        at = self.clock() if self.clock else None
        window = run.window if run is not None and windowed else None
        self._pending.append((run_id, seq + 1, process, step, status, rows, message, window, at))
        if not hold:
            self._flush()

    def _flush(self):
        if self._pending:
            self.wh.append_audit_rows(self._pending)
            self._pending = []


def request_reload(wh: Warehouse, requests: DataFrame, now: dt.datetime, user: str) -> None:
    """Add raw requests to the warehouse's refresh queue, by the rules of `enqueue_requests`.

    Only the entries that the requests name are read and written.
    """
    queue = StoredTable(wh, REFRESH_QUEUE)
    named = refresh.normalized_requests(requests).select(*refresh.QUEUE_KEY).distinct()
    known = queue.read().join(named, refresh.QUEUE_KEY, "left_semi")
    entries = refresh.enqueue_requests(known, requests, user, now)
    queue.store(entries.withColumn(merge.ACTION, F.lit(merge.UPDATE)))


def _call(hook: Hook | None, step: str) -> None:
    if hook is not None:
        hook(step)


def _describe(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def key_schema(key_type) -> StructType:
    return StructType(
        [StructField("record_id", key_type, True), StructField("extracted_at", TimestampNTZType(), True)]
    )


__all__ = ["REFRESH_QUEUE", "FactLoad", "IncrementalLoad", "RunResult", "key_schema", "request_reload"]
