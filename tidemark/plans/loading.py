"""The plain loader over the customer, product and application sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import join_names
from tidemark.operators.loader import LoadLog, TableLoad, load_tables
from tidemark.plans.policy import AS_OF, PolicyTables
from tidemark.plans.warehouse import new_workspace

CUSTOMERS = "TARGET_CUSTOMERS"
PRODUCTS = "TARGET_PRODUCTS"
ORDERS = "TARGET_ORDERS"

# Names one caller passes to load a single target each, in call order.
NAMED_CALLS = ("target_products", "Target_Orders", " target_customers")


def table_loads(tables: PolicyTables, root: str) -> list[TableLoad]:
    """The three loads in order, each appending into its target under `root`."""
    return [
        TableLoad(
            CUSTOMERS,
            lambda: tables.policyholders,
            {"customer_id": F.col("id"), "full_name": join_names(F.col("name"), F.col("surname"))},
            f"{root}/{CUSTOMERS.lower()}",
        ),
        TableLoad(
            PRODUCTS,
            lambda: tables.products,
            {"product_sku": F.col("sku"), "product_name": F.col("name")},
            f"{root}/{PRODUCTS.lower()}",
        ),
        TableLoad(
            ORDERS,
            lambda: tables.policy_applications,
            {
                "order_id": F.col("id"),
                "customer_id": F.col("customer_id"),
                "order_date": F.col("creation_date"),
            },
            f"{root}/{ORDERS.lower()}",
        ),
    ]


def multi_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append all three targets in order; return the load log."""
    root = new_workspace(spark, "multi_table_load")
    loads = table_loads(PolicyTables(spark, base_dir), root)
    return load_tables(spark, loads, LoadLog(spark, f"{root}/load_log"), AS_OF)


def named_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three single-target calls by name; their logs in call order with the call number."""
    root = new_workspace(spark, "named_table_load")
    loads = table_loads(PolicyTables(spark, base_dir), root)
    log = LoadLog(spark, f"{root}/load_log")
    out = None
    for call, name in enumerate(NAMED_CALLS, start=1):
        part = load_tables(spark, loads, log, AS_OF, only=name).withColumn("call", F.lit(call))
        out = part if out is None else out.unionByName(part)
    return out


def _single(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    root = new_workspace(spark, f"append_{target.lower()}")
    loads = table_loads(PolicyTables(spark, base_dir), root)
    load_tables(spark, loads, LoadLog(spark, f"{root}/load_log"), AS_OF, only=target)
    chosen = next(ld for ld in loads if ld.target == target)
    return spark.read.parquet(chosen.path)


def append_load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers appended into their target, with first name and surname joined."""
    return _single(spark, base_dir, CUSTOMERS)


def append_load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product list appended into its target."""
    return _single(spark, base_dir, PRODUCTS)


def append_load_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy applications appended into the order target."""
    return _single(spark, base_dir, ORDERS)
