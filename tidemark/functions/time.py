"""Timestamp helpers for zone-less (TIMESTAMP_NTZ) data.

Every timestamp the library reads or writes is TIMESTAMP_NTZ. Python
`datetime` literals would become zoned TIMESTAMP values, so literals are built
from text and cast, which keeps them independent of the session time zone and
still constant-folds into the Parquet pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# The overlap subtracted from the mark: the longest time a source transaction
# is assumed to stay open before its rows become visible.
DEFAULT_OVERLAP = dt.timedelta(minutes=15)


def to_ntz_value(value: dt.datetime | str) -> dt.datetime:
    """Parse `value` into a naive datetime (microsecond precision)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("timestamps must be zone-less")
        return value
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal column."""
    if value is None:
        return F.lit(None).cast(TimestampNTZType())
    text = to_ntz_value(value).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast(TimestampNTZType())


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from `start` to `end` (negative if end is earlier).

    The difference of two TIMESTAMP_NTZ values is a day-time interval that no
    time zone enters, unlike a diff of zoned timestamps, which would shift by
    an hour across a daylight-saving change in a non-UTC session.
    """
    gap = end - start
    return (
        F.extract(F.lit("DAY"), gap).cast("bigint") * F.lit(86_400_000_000)
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), gap).cast("bigint") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), gap) * F.lit(1_000_000)).cast("bigint")
    )


def floor_seconds(micros: Column) -> Column:
    """Round a microsecond count down to whole seconds, also for negatives."""
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def days_interval(days: Column | int) -> Column:
    """A day-time interval of `days` whole days."""
    if isinstance(days, int):
        days = F.lit(days)
    return F.make_dt_interval(days)


def plus_days(ts: Column, days: Column | int) -> Column:
    """`ts` moved forward by whole days, keeping the time of day."""
    return ts + days_interval(days)
