"""Small helpers for adding the columns an operator computes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "__result"


def with_fields(frame: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """The frame plus the named fields of a struct column; columns of those names are replaced."""
    taken = {name.lower() for name in names}
    kept = [F.col(f"`{name}`") for name in frame.columns if name.lower() not in taken]
    fields = [F.col(f"{RESULT}.`{name}`").alias(name) for name in names]
    return frame.withColumn(RESULT, result).select(*kept, *fields)


def crc32_mod(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of the column's text, a stable way to deal rows into folds; null for null."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
