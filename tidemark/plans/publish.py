"""Publishing a fact for readers, partitioned by the month of one of its dates.

The stored fact is the truth; the published copy lets reports prune by month. After a
run only the months that hold rows it changed are written again, with a dynamic
partition overwrite. The date must be one that a merge never changes (such as the
contract date), so that no row moves from one month to another. Publishing reads what
the run stored, never the copy it replaces, so it can be repeated after a failure; it
is not atomic for readers while it runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.stored import StoredTable

MONTH = "contract_month"


def month_of(col: Column) -> Column:
    """Month as 'yyyy-MM' text."""
    return F.date_format(col, "yyyy-MM")


def publish_by_month(rows: DataFrame, date: str, path: str, mode: str = "errorifexists") -> None:
    """Write `rows` to `path`, one folder per month of `date`.

    Rows are grouped by month before the write, so each month is written by few tasks into few
    files; adaptive execution splits a month that turns out to be very large.
    """
    (
        rows.withColumn(MONTH, month_of(F.col(date)))
        .hint("rebalance", MONTH)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def publish_changed_months(fact: StoredTable, run_ids: Sequence[int], date: str, path: str) -> int:
    """Bring the copy at `path` up to date with what the given runs changed; return the number of months.

    The list of months is bounded by the calendar, not by the data.
    """
    changed = reduce(DataFrame.unionByName, [fact.changes_of(run_id) for run_id in run_ids])
    months = [r[0] for r in changed.select(month_of(F.col(date))).distinct().collect()]
    touched = month_of(F.col(date)).isin([m for m in months if m is not None])
    if None in months:
        touched = F.coalesce(touched, F.lit(True))
    if months:
        publish_by_month(fact.read().where(touched), date, path, mode="overwrite")
    return len(months)
