"""Extraction windows: which time range a run (or a chunk of a backfill) reads.

A window is half-open, [mark - overlap, upper). Only the lower bound moves
back, by the overlap, to catch rows committed late by long transactions. The
upper bound is the clock for nightly runs, the mark plus N days (capped at the
clock) for backfill chunks, and the mark plus one second for seeded runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import errors
from tidemark.functions.time import DEFAULT_OVERLAP, micros_between, ntz, plus_days

# chunk_days values with a special meaning.
NIGHTLY = 0
SEEDED = -1

# Cold-start lower bound for a process that has never run.
COLD_START_FROM = dt.datetime(1900, 1, 1)

_DAY_MICROS = 86_400_000_000


@dataclass(frozen=True)
class ExtractWindow:
    """A half-open time range [lo, hi) with Python datetime bounds."""

    lo: dt.datetime
    hi: dt.datetime

    def contains(self, ts: Column) -> Column:
        """`lo <= ts < hi`, written against the bare column so it pushes down."""
        return (ts >= ntz(self.lo)) & (ts < ntz(self.hi))


def interval(td: dt.timedelta) -> Column:
    """A day-time interval literal equal to `td`."""
    total = td.days * 86_400 + td.seconds
    sign = "-" if total < 0 else ""
    total = abs(total)
    days, rest = divmod(total, 86_400)
    h, rest = divmod(rest, 3600)
    m, s = divmod(rest, 60)
    return F.expr(
        f"INTERVAL '{sign}{days} {h:02d}:{m:02d}:{s:02d}.{td.microseconds:06d}' DAY TO SECOND"
    )


def window_bounds(last: Column, chunk_days: Column, now: dt.datetime, overlap: dt.timedelta):
    """Columns (extract_from, extract_to, error_code) for a mark and chunk size."""
    clock = ntz(now)
    upper = (
        F.when(chunk_days == NIGHTLY, clock)
        .when(chunk_days > 0, F.least(plus_days(last, chunk_days), clock))
        .when(chunk_days == SEEDED, last + F.expr("INTERVAL 1 SECOND"))
    )
    rejected = last.isNull() | upper.isNull() | (upper <= last)
    error = F.when(rejected, F.lit(errors.WINDOW_NOT_FORWARD)).cast("int")
    lower = F.when(~rejected, last - interval(overlap))
    return lower, F.when(~rejected, upper), error


def with_window(
    state: DataFrame, now: dt.datetime, overlap: dt.timedelta = DEFAULT_OVERLAP
) -> DataFrame:
    """`state` with extract_from, extract_to and error_code columns added."""
    lower, upper, error = window_bounds(
        F.col("last_success_run"), F.col("chunk_days"), now, overlap
    )
    return state.withColumns({"extract_from": lower, "extract_to": upper, "error_code": error})


def extraction_windows(
    state: DataFrame, now: dt.datetime, overlap: dt.timedelta = DEFAULT_OVERLAP
) -> DataFrame:
    """Per process: the window the next run reads, or error -20008 and NULL bounds.

    The status does not matter here; an open or unknown status still gets a
    window.
    """
    return with_window(state, now, overlap).select(
        "process_name", "chunk_days", "extract_from", "extract_to", "error_code"
    )


def backfill_windows(
    state: DataFrame, now: dt.datetime, overlap: dt.timedelta = DEFAULT_OVERLAP
) -> DataFrame:
    """Every chunk window each backfill process (chunk_days > 0) will run.

    Chunk k starts at mark + (k-1) * chunk_days, reads from that minus the
    overlap, and ends at mark + k * chunk_days capped at `now`. Chunks stop
    with the first one ending at `now`; a mark at or after `now` gives none.
    The number of chunks follows from the range and the chunk size, so the
    chunk rows are generated per process without any join.
    """
    clock = ntz(now)
    span = micros_between(F.col("last_success_run"), clock)
    step = F.col("chunk_days").cast("bigint") * F.lit(_DAY_MICROS)
    chunks = F.when(span > 0, F.ceil(span / step)).otherwise(F.lit(0)).cast("int")
    backfill = state.filter(F.col("chunk_days") > 0).withColumn("_chunks", chunks)
    exploded = backfill.filter(F.col("_chunks") > 0).withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(1), F.col("_chunks")))
    )
    start = plus_days(F.col("last_success_run"), (F.col("chunk_no") - 1) * F.col("chunk_days"))
    end = F.least(plus_days(F.col("last_success_run"), F.col("chunk_no") * F.col("chunk_days")), clock)
    return exploded.select(
        "process_name",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        (start - interval(overlap)).alias("extract_from"),
        end.alias("extract_to"),
    )


def resolve_window(
    state_row, now: dt.datetime, overlap: dt.timedelta = DEFAULT_OVERLAP
) -> ExtractWindow:
    """The window of one control row, raising -20008 if it does not move forward.

    The rule is the same as in `window_bounds`; it is applied here to the one
    control row a run reads, so that the bounds become literals in the plan.
    """
    last = state_row["last_success_run"]
    chunk = state_row["chunk_days"]
    if chunk == NIGHTLY:
        upper = now
    elif chunk is not None and chunk > 0:
        upper = min(last + dt.timedelta(days=chunk), now)
    elif chunk == SEEDED:
        upper = last + dt.timedelta(seconds=1)
    else:
        upper = None
    if last is None or upper is None or upper <= last:
        raise errors.LoadError(
            errors.WINDOW_NOT_FORWARD,
            f"upper bound {upper} is not after the mark {last} of {state_row['process_name']}",
        )
    return ExtractWindow(last - overlap, upper)
