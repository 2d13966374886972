"""Latest row per key, as a partial aggregate.

A window with `row_number()` sends every row of a key to one task, which is a
problem when one key holds a large share of the rows. A `max` over a struct
whose leading fields are the ordering columns is an ordinary aggregate: each map
task keeps one candidate per key before the shuffle, so a hot key costs one row
per task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple.

    Columns keep their names and order. Rows failing `where` are not candidates;
    a key with no candidate is dropped. Ties on the whole order tuple keep the
    greatest remaining values, so identical repeated rows count once.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in order + rest])
    if where is not None:
        packed = F.when(where, packed)
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    if where is not None:
        latest = latest.filter(F.col("_latest").isNotNull())
    return latest.select(
        *[F.col(k) if k in keys else F.col(f"_latest.{k}").alias(k) for k in df.columns]
    )
