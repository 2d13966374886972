"""The sales mart that reports read, built from the policy fact and its reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.policy import PolicyTables


def daily_rates(rates: DataFrame, days: DataFrame) -> DataFrame:
    """The rate that holds on each of `days`: that of the latest rate day not after it.

    `days` has one column, `day`. Both tables are bounded by the calendar, so one task sorts them.
    """
    known = rates.select(F.to_date("rate_day").alias("day"), F.struct("rate_day", "eur_rate").alias("_rate"))
    asked = days.select("day", F.lit(None).cast(known.schema["_rate"].dataType).alias("_rate"))
    by_day = known.unionByName(asked).groupBy("day").agg(F.max("_rate").alias("_rate"))
    held = F.last("_rate", ignorenulls=True).over(Window.orderBy("day"))
    return by_day.select("day", held.alias("_rate")).select("day", "_rate.*")


def sales_mart_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policy of the fact with its product's name, its premium in euros at the contract day's
    rate, and its covers."""
    t = PolicyTables(spark, base_dir)
    fact = t.policy_fact.select("policy_id", "contract_date", "product_code", "premium")
    fact = fact.withColumn("day", F.to_date("contract_date"))
    rates = daily_rates(t.fx_rates, fact.select("day").where("day IS NOT NULL").distinct())
    names = t.products.select(F.col("sku").alias("product_code"), F.col("name").alias("product_name"))
    covers = t.policy_covers.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("covers"), F.sum("sum_insured").cast("decimal(28,2)").alias("sum_insured_total")
    )
    rate = F.col("eur_rate").cast("double")
    return (
        fact.join(names, "product_code", "left")
        .join(rates, "day", "left")
        .join(covers, "policy_id", "left")
        .select(
            "policy_id",
            "contract_date",
            "product_code",
            "product_name",
            "premium",
            "rate_day",
            "eur_rate",
            F.when(rate != 0, F.col("premium").cast("double") / rate).alias("premium_eur"),
            F.coalesce("covers", F.lit(0)).cast("bigint").alias("covers"),
            "sum_insured_total",
        )
    )
