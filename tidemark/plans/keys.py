"""Change detection and control-state views over a warehouse snapshot.

These jobs answer which window a run reads, which keys it would stage, and
what the control history says. Only opening and closing runs write: they
append control rows to a new workspace's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import errors
from tidemark.operators import changes, control, merge, windows
from tidemark.operators.windows import ExtractWindow
from tidemark.plans.policy import (
    AS_OF,
    COVER_BACKFILL_PROCESS,
    LOADER_USER,
    NIGHTLY_PROCESS,
    OVERLAP,
    POLICY_FACT_LOAD,
    PolicyTables,
    warehouse_from,
)
from tidemark.sources.spec import Source


def process_window(tables: PolicyTables, process: str = NIGHTLY_PROCESS, overlap=OVERLAP) -> ExtractWindow:
    """The frozen window of `process`'s next run at the snapshot time."""
    state = control.process_state(tables.hwm_control, process)
    if state is None:
        raise errors.LoadError(errors.NO_CONTROL_ROW, f"no control row for {process}")
    return windows.resolve_window(state, AS_OF, overlap)


def control_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every process: its latest control row."""
    return control.control_state(PolicyTables(spark, base_dir).hwm_control)


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per run of each process: opened, closed, window end, outcome."""
    return control.run_history(PolicyTables(spark, base_dir).hwm_control)


def extraction_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every process's next extraction window, or error -20008 when it does not move forward."""
    state = control.control_state(PolicyTables(spark, base_dir).hwm_control)
    return windows.extraction_windows(state, AS_OF, OVERLAP)


def backfill_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chunk window each backfill process will run until the clock."""
    state = control.control_state(PolicyTables(spark, base_dir).hwm_control)
    return windows.backfill_windows(state, AS_OF, OVERLAP)


def open_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open a run for every process: the new control rows, with warnings and errors.

    Valid rows are appended to the control history of a new workspace, all
    under one new run id; rejected processes append nothing.
    """
    wh, _t = warehouse_from(spark, base_dir, "open_run")
    history = wh.control_history()
    run_id = control.next_run_id(history)
    opened = control.open_runs(control.control_state(history), AS_OF, LOADER_USER, OVERLAP)
    path = f"{wh.root}/opened"
    opened.write.parquet(path)
    result = spark.read.parquet(path)
    wh.append_control(
        result.filter(F.col("error_code").isNull()).withColumns({"run_id": F.lit(run_id), "seq": F.lit(1)})
    )
    return result


def close_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close every open run: the new control rows, or error -20003.

    Valid rows are appended to the control history of a new workspace under
    their run's id and the next sequence number.
    """
    wh, _t = warehouse_from(spark, base_dir, "close_run")
    state = control.control_state(wh.control_history())
    closed = control.close_runs(state, AS_OF, LOADER_USER).join(
        state.select("process_name", "run_id", (F.col("seq") + 1).alias("seq")), "process_name"
    )
    path = f"{wh.root}/closed"
    closed.write.parquet(path)
    result = spark.read.parquet(path)
    wh.append_control(result.filter(F.col("error_code").isNull()))
    return result.drop("run_id", "seq")


def backfill_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed cover keys of every 7-day chunk of COVERS_BACKFILL, in one pass."""
    t = PolicyTables(spark, base_dir)
    state = control.process_state(t.hwm_control, COVER_BACKFILL_PROCESS)
    if state is None:
        raise errors.LoadError(errors.NO_CONTROL_ROW, f"no control row for {COVER_BACKFILL_PROCESS}")
    return changes.backfill_keys(
        t.policy_covers,
        "cover_id",
        "changed_at",
        state["last_success_run"],
        state["chunk_days"],
        AS_OF,
        OVERLAP,
        unique_key=True,
    )


def changed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies whose update time lies in POLICY_DELTA's window."""
    t = PolicyTables(spark, base_dir)
    return changes.changed_keys(t.policies, "policy_id", "changed_at", process_window(t), unique_key=True)


def _all_sources(t: PolicyTables) -> list[Source]:
    return [t.policies_source(), t.covers_source(), t.products_source(), t.fx_source()]


def changed_keys_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed keys of all four sources as text, with zero overlap."""
    t = PolicyTables(spark, base_dir)
    return changes.changed_keys_multi(_all_sources(t), process_window(t, overlap=dt.timedelta(0)))


def changed_keys_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed keys of all four sources, routed by key type."""
    t = PolicyTables(spark, base_dir)
    return changes.changed_keys_typed(_all_sources(t), process_window(t))


def manual_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending requested keys of both routes that exist in their source."""
    t = PolicyTables(spark, base_dir)
    parts = []
    for s in (t.policies_source(), t.covers_source()):
        keys = changes.manual_keys(s.df, s.key, t.refresh_queue, s.name, s.batch, as_name="record_id")
        parts.append(keys.select(F.lit(s.name).alias("table_source"), "record_id"))
    return parts[0].unionByName(parts[1])


def delta_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run's delta per source: changed in the window plus pending requests."""
    t = PolicyTables(spark, base_dir)
    w = process_window(t)
    parts = []
    for s in (t.policies_source(), t.covers_source()):
        keys = changes.delta_keys(s, w, t.refresh_queue)
        parts.append(keys.select(F.lit(s.name).alias("table_source"), "record_id", "extracted_at"))
    return parts[0].unionByName(parts[1])


def parent_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies changed themselves or through a changed cover; orphans pass."""
    t = PolicyTables(spark, base_dir)
    return changes.parent_keys(
        t.policies, "policy_id", "changed_at", [(t.policy_covers, "policy_id", "changed_at")], process_window(t)
    )


def parent_keys_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing policies with a cover changed in the window."""
    t = PolicyTables(spark, base_dir)
    return changes.parent_keys_joined(
        t.policies, "policy_id", t.policy_covers, "policy_id", "changed_at", process_window(t)
    )


def orphan_cover_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed covers whose policy does not exist."""
    t = PolicyTables(spark, base_dir)
    return changes.orphan_keys(
        t.policies, "policy_id", t.policy_covers, "cover_id", "policy_id", "changed_at", process_window(t)
    )


def changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current policy rows of the staged POLICIES delta, renamed for the fact."""
    t = PolicyTables(spark, base_dir)
    staged = changes.delta_keys(t.policies_source(), process_window(t), t.refresh_queue)
    return merge.changed_rows(t.policies, staged, "policy_id", POLICY_FACT_LOAD.mapping)
