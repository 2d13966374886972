"""A sales summary of a fact, kept up to date from the rows that runs change.

One line per contract month and product code (NULL is a group of its own). A line keeps
the number of priced policies beside their total, so that a total can return to NULL when
the last price of its group goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import ACTION, INSERT, UPDATE

GROUP_ID = ["contract_month", "product_code"]
MEASURES = {"policies": "bigint", "priced": "bigint", "premium_sum": "decimal(28,2)"}


def _measured(fact: DataFrame, sign: int) -> DataFrame:
    """Each fact row's share in its line, added or taken away."""
    return fact.select(
        F.trunc("contract_date", "month").alias("contract_month"),
        "product_code",
        F.lit(sign).alias("policies"),
        F.when(F.col("premium").isNotNull(), sign).otherwise(0).alias("priced"),
        (F.coalesce("premium", F.lit(0)) * sign).cast("decimal(18,2)").alias("premium_sum"),
    )


def _lines(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*GROUP_ID).agg(*[F.sum(c).cast(t).alias(c) for c, t in MEASURES.items()])


def sales_summary(fact: DataFrame) -> DataFrame:
    """The summary of a whole fact."""
    return _lines(_measured(fact, 1))


def refreshed_lines(summary: DataFrame, before: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The lines of `summary` that a run changes or adds, with their `merge_action`.

    `changed` holds the fact rows the run stored and `before` the fact it found. The old
    values of the changed rows leave their lines and the new ones enter; no other fact row
    is read into the summary.
    """
    old = before.join(changed.select(key), key, "left_semi")
    moves = _lines(_measured(old, -1).unionByName(_measured(changed, 1)))
    moves = moves.where(" OR ".join(f"{c} <> 0" for c in MEASURES))
    held = summary.select(*[F.col(c).alias(f"_old_{c}") for c in summary.columns])
    same = F.col("contract_month").eqNullSafe(F.col("_old_contract_month")) & F.col("product_code").eqNullSafe(
        F.col("_old_product_code")
    )
    return moves.join(held, same, "left").select(
        *GROUP_ID,
        *[(F.coalesce(f"_old_{c}", F.lit(0)) + F.col(c)).cast(t).alias(c) for c, t in MEASURES.items()],
        F.when(F.col("_old_policies").isNull(), INSERT).otherwise(UPDATE).alias(ACTION),
    )


def premium_total() -> Column:
    """The total of a line, NULL if none of its policies has a premium."""
    return F.when(F.col("priced") > 0, F.col("premium_sum"))


def compared_summaries(now: DataFrame, earlier: DataFrame) -> DataFrame:
    """Every line of `now`, with `changed` telling whether `earlier` lacks it or states other figures."""
    shown = [F.col("policies"), premium_total().alias("premium_total")]
    before = earlier.select(*GROUP_ID, *shown).select(
        *[F.col(c).alias(f"_old_{c}") for c in (*GROUP_ID, "policies", "premium_total")]
    )
    after = now.select(*GROUP_ID, *shown)
    same_group = F.col("contract_month").eqNullSafe(F.col("_old_contract_month")) & F.col("product_code").eqNullSafe(
        F.col("_old_product_code")
    )
    same = F.col("policies").eqNullSafe(F.col("_old_policies")) & F.col("premium_total").eqNullSafe(
        F.col("_old_premium_total")
    )
    return after.join(before, same_group, "left").select(*after.columns, (~same).alias("changed"))
