"""Column statistics that grow with a table instead of being computed anew.

A night's load reads its own rows and the statistics stored before it. Counts add up, and
distinct values are kept as sketches, which merge without the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NIGHT_KEY = ("stat_date", "column_name")
# Log2 of a sketch's registers: a relative error of about 1.2 %, in 8 KB.
PRECISION = 13


def statistics_by_night(rows: DataFrame, arrival: str, columns: Sequence[str], earlier: DataFrame | None = None) -> DataFrame:
    """Statistics of each column after each night (day of `arrival`) of `rows`.

    Returns stat_date, column_name, num_rows, num_nulls and the sketch of distinct values, all
    for the rows loaded so far. `earlier` holds statistics stored before; those of the newest
    night before `rows` are continued. So a load given again replaces its own nights and
    counts once.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("value")) for c in columns]
    nights = (
        rows.select(F.to_date(arrival).alias("stat_date"), F.inline(F.array(*pairs)))
        .groupBy(*NIGHT_KEY)
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(F.col("value").isNull()).alias("num_nulls"),
            F.hll_sketch_agg("value", PRECISION).alias("sketch"),
        )
        .withColumn("loaded", F.lit(True))
    )
    if earlier is not None:
        first = rows.agg(F.min(F.to_date(arrival))).first()[0]
        before = earlier.where(F.col("stat_date") < F.lit(first))
        last = before.agg(F.max("stat_date")).first()[0]
        before = before.where(F.col("stat_date") == F.lit(last)).withColumn("loaded", F.lit(False))
        nights = nights.unionByName(before.select(nights.columns))
    so_far = Window.partitionBy("column_name").orderBy("stat_date").rowsBetween(Window.unboundedPreceding, 0)
    return nights.select(
        *NIGHT_KEY,
        F.sum("num_rows").over(so_far).alias("num_rows"),
        F.sum("num_nulls").over(so_far).alias("num_nulls"),
        F.hll_union_agg("sketch").over(so_far).alias("sketch"),
        "loaded",
    ).where("loaded").drop("loaded")


def estimates(statistics: DataFrame) -> DataFrame:
    """Stored statistics as figures: the distinct values within 5 %, and density, one divided by them."""
    distinct = F.hll_sketch_estimate("sketch")
    return statistics.select(*NIGHT_KEY, "num_rows", "num_nulls", distinct.alias("num_distinct")).withColumn(
        "density", F.when(F.col("num_distinct") > 0, F.lit(1.0) / F.col("num_distinct"))
    )
