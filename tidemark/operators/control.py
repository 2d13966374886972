"""The control history: current state per process, runs, opening and closing.

The control table is append-only. Opening or closing a run appends a row; the
latest row per process (by updated_at, run_id, seq) is its state. Keeping the
history makes a run's steps auditable and lets a failed close be retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import errors
from tidemark.functions.latest import latest_by
from tidemark.functions.time import DEFAULT_OVERLAP, ntz
from tidemark.operators.windows import with_window

STATE_ORDER = ("updated_at", "run_id", "seq")

CONTROL_COLUMNS = (
    "process_name",
    "run_id",
    "seq",
    "last_success_run",
    "process_status",
    "chunk_days",
    "target_run",
    "updated_at",
    "updated_by",
)


def control_state(history: DataFrame) -> DataFrame:
    """One row per process: its latest control row by (updated_at, run_id, seq).

    Identical repeated rows count once; values are kept as stored, including
    statuses outside the allowed list.
    """
    return latest_by(history, ["process_name"], list(STATE_ORDER))


def run_history(history: DataFrame) -> DataFrame:
    """One line per (process_name, run_id): when it opened and closed and how it ended.

    opened_at is the earliest IN_PROGRESS update, closed_at the latest
    COMPLETED update; the final status, target_run and mark come from the
    run's row with the greatest (updated_at, seq).
    """
    last = F.max(
        F.struct(
            "updated_at",
            "seq",
            "process_status",
            "target_run",
            "last_success_run",
        )
    )
    runs = history.groupBy("process_name", "run_id").agg(
        F.min(F.when(F.col("process_status") == "IN_PROGRESS", F.col("updated_at"))).alias(
            "opened_at"
        ),
        F.max(F.when(F.col("process_status") == "COMPLETED", F.col("updated_at"))).alias(
            "closed_at"
        ),
        last.alias("_last"),
    )
    return runs.select(
        "process_name",
        "run_id",
        "opened_at",
        "closed_at",
        F.col("_last.process_status").alias("final_status"),
        F.col("_last.target_run").alias("target_run"),
        F.col("_last.last_success_run").alias("mark_after"),
    )


def open_runs(
    state: DataFrame,
    now: dt.datetime,
    user: str,
    overlap: dt.timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """The control rows that open a run for every process in `state`.

    A valid window freezes target_run at the window's upper bound and sets
    IN_PROGRESS; `warning` flags a previous run that did not complete. A
    rejected window keeps the state as it is and carries error -20008.
    """
    w = with_window(state, now, overlap)
    ok = F.col("error_code").isNull()
    return w.select(
        "process_name",
        "last_success_run",
        F.when(ok, F.lit("IN_PROGRESS")).otherwise(F.col("process_status")).alias("process_status"),
        "chunk_days",
        F.when(ok, F.col("extract_to")).otherwise(F.col("target_run")).alias("target_run"),
        F.when(ok, ntz(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(ok, F.lit(user)).otherwise(F.col("updated_by")).alias("updated_by"),
        (ok & ~F.col("process_status").eqNullSafe(F.lit("COMPLETED"))).alias("warning"),
        "error_code",
    )


def close_runs(state: DataFrame, now: dt.datetime, user: str) -> DataFrame:
    """The control rows that close the open run of every process in `state`.

    Only an IN_PROGRESS run with a frozen target_run closes: the mark moves to
    target_run, even if nothing was loaded. Anything else keeps its state and
    carries error -20003.
    """
    ok = (F.col("process_status") == "IN_PROGRESS") & F.col("target_run").isNotNull()
    return state.select(
        "process_name",
        F.when(ok, F.col("target_run")).otherwise(F.col("last_success_run")).alias(
            "last_success_run"
        ),
        F.when(ok, F.lit("COMPLETED")).otherwise(F.col("process_status")).alias("process_status"),
        "chunk_days",
        "target_run",
        F.when(ok, ntz(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(ok, F.lit(user)).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(ok, F.lit(None)).otherwise(F.lit(errors.NOT_IN_PROGRESS)).cast("int").alias(
            "error_code"
        ),
    )


def process_state(history: DataFrame, process: str, several: int = errors.SEVERAL_ROWS_ON_READ):
    """The current control row of `process`, or None if it has none.

    Different rows that tie for the latest place leave the state undecided: error `several`.
    """
    rows = (
        history.filter(F.col("process_name") == process)
        .distinct()
        .orderBy(*[F.desc(c) for c in STATE_ORDER])
        .take(2)
    )
    if len(rows) == 2 and all(rows[0][c] == rows[1][c] for c in STATE_ORDER):
        raise errors.LoadError(several, f"several current control rows for {process}")
    return rows[0] if rows else None


def next_run_id(history: DataFrame) -> int:
    """A run id greater than every run id in the history."""
    top = history.agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1
