"""Turning keys of any type into the shared text form of the staging table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Text form of date and timestamp keys in the shared staging table.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def key_kind(dtype: DataType) -> str:
    """Classify a key type as 'number', 'text' or 'date'."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, DecimalType)):
        return "number"
    if isinstance(dtype, StringType):
        return "text"
    if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
        return "date"
    raise TypeError(f"unsupported key type {dtype.simpleString()}")


def key_as_text(col: Column, dtype: DataType) -> Column:
    """The key as text: numbers in plain digits, text unchanged, times to the second.

    Decimals lose the zeros at the end of their fraction, so 7.00 becomes 7 and
    7.40 becomes 7.4. Times without a zone are read as they stand, whatever the
    session's zone.
    """
    kind = key_kind(dtype)
    if kind == "text":
        return col
    if isinstance(dtype, TimestampType):
        return F.date_format(col, KEY_TIMESTAMP_FORMAT)
    if kind == "date":
        return F.substring(col.cast("timestamp_ntz").cast("string"), 1, 19)
    if isinstance(dtype, DecimalType) and dtype.scale > 0:
        plain = F.regexp_replace(col.cast("string"), r"\.?0+$", "")
        return F.when(col == 0, F.lit("0")).otherwise(plain)
    return col.cast("string")
