"""The plain multi-table loader: append sources into targets and log each table.

Each table is one scan, project and append, with no shuffle. A failing table
is logged as FAILURE and the others still load; the log is append-only and
each entry is written on its own, after its table's write.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas
from tidemark.sources.tables import read_or_empty

NOT_APPLICABLE = "N/A"
FATAL = "FATAL"
INFO = "INFO"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

# Log messages, kept word for word as the load log has always carried them:
# "load process started", "load process finished", "preconditions not met",
# "no load procedure defined for the given table", "unexpected error in the
# main procedure: ".
MESSAGE_STARTED = "Proces zasilania rozpoczęty."
MESSAGE_FINISHED = "Proces zasilania zakończony."
MESSAGE_PRECONDITION = "Warunki wstępne nie zostały spełnione."
MESSAGE_UNKNOWN_TABLE = "Nie zdefiniowano procedury zasilającej dla podanej tabeli."
MESSAGE_UNEXPECTED = "Niespodziewany błąd w głównej procedurze: "


@dataclass(frozen=True)
class TableLoad:
    """One target: its name, how to read its source, and its column mapping."""

    target: str
    source: Callable[[], DataFrame]
    columns: Mapping[str, Column]
    path: str


def run_id_for(now: dt.datetime) -> decimal.Decimal:
    """The run id: the clock as digits yyyyMMddHHmmss plus six fraction digits."""
    return decimal.Decimal(now.strftime("%Y%m%d%H%M%S") + f"{now.microsecond:06d}")


def append_load(load: TableLoad) -> int:
    """Append the mapped source rows to the target; return the rows appended."""
    obs = Observation(f"append_{load.target.lower()}")
    rows = load.source().select(*[expr.alias(name) for name, expr in load.columns.items()])
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(load.path)
    return int(obs.get["n"])


class LoadLog:
    """The append-only load log at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, schemas.LOAD_LOG)

    def next_seq(self, run_id: decimal.Decimal) -> int:
        top = self.read().filter(F.col("run_id") == F.lit(run_id)).agg(F.max("seq")).first()[0]
        return int(top or 0) + 1

    def write(self, seq, run_id, target, status, rows, message, at) -> None:
        row = (seq, run_id, target, status, rows, message, at)
        self.spark.createDataFrame([row], schemas.LOAD_LOG).write.mode("append").parquet(self.path)


def load_tables(
    spark: SparkSession,
    loads: Sequence[TableLoad],
    log: LoadLog,
    now: dt.datetime,
    only: str | None = None,
    precondition: Callable[[], bool] | None = None,
) -> DataFrame:
    """Load every table in order, or only the one named (case-insensitive).

    The name is upper-cased, not trimmed. An unknown name logs FAILURE under
    the name as given. A failed precondition logs FAILURE and loads nothing.
    A failing table is logged and the others continue; an unexpected error
    logs FATAL and is re-raised. Returns the log rows this call wrote.
    """
    run_id = run_id_for(now)
    first = log.next_seq(run_id)
    seq = first

    def entry(target, status, rows=None, message=None):
        nonlocal seq
        log.write(seq, run_id, target, status, rows, message, now)
        seq += 1

    try:
        entry(NOT_APPLICABLE, INFO, message=MESSAGE_STARTED)
        if precondition is not None and not precondition():
            entry(NOT_APPLICABLE, FAILURE, message=MESSAGE_PRECONDITION)
        else:
            chosen = list(loads)
            if only is not None:
                wanted = only.upper()
                chosen = [ld for ld in loads if ld.target == wanted]
                if not chosen:
                    entry(only, FAILURE, message=MESSAGE_UNKNOWN_TABLE)
            for ld in chosen:
                try:
                    n = append_load(ld)
                except Exception as exc:
                    entry(ld.target, FAILURE, message=f"{type(exc).__name__}: {exc}")
                else:
                    entry(ld.target, SUCCESS, rows=n)
            entry(NOT_APPLICABLE, INFO, message=MESSAGE_FINISHED)
    except Exception as exc:
        entry(FATAL, FAILURE, message=f"{MESSAGE_UNEXPECTED}{type(exc).__name__}: {exc}")
        raise
    return log.read().filter(
        (F.col("run_id") == F.lit(run_id)) & (F.col("seq") >= first) & (F.col("seq") < seq)
    )
