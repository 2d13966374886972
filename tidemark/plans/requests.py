"""Manual refresh requests: queueing, closing, and what a run will do with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import refresh
from tidemark.plans.policy import (
    AS_OF,
    COVER_BATCH,
    COVER_TABLE,
    POLICY_BATCH,
    POLICY_TABLE,
    REFRESH_USER,
    PolicyTables,
)
from tidemark.plans.warehouse import new_workspace


def close_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The queue after the BATCH_POL and BATCH_COV batches finished, PENDING closed."""
    t = PolicyTables(spark, base_dir)
    return refresh.close_requests(t.refresh_queue, [POLICY_BATCH, COVER_BATCH])


def enqueue_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The queue after adding the raw requests, with defaults and reopened entries.

    The new queue and the quarantine of rejected requests (with their reasons)
    are both written to a new workspace; the queue is returned as written.
    """
    t = PolicyTables(spark, base_dir)
    root = new_workspace(spark, "enqueue_requests")
    refresh.rejected_requests(t.refresh_requests).write.parquet(f"{root}/rejected_requests")
    refresh.enqueue_requests(t.refresh_queue, t.refresh_requests, REFRESH_USER, AS_OF).write.parquet(f"{root}/queue")
    return spark.read.parquet(f"{root}/queue")


def rejected_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw requests kept out of the queue, with the NULL fields that reject them."""
    return refresh.rejected_requests(PolicyTables(spark, base_dir).refresh_requests)


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every queue entry: LOADED, MISSING_KEY, STRANDED or CLOSED at the next run."""
    t = PolicyTables(spark, base_dir)
    routes = {
        (POLICY_TABLE, POLICY_BATCH): (t.policies, "policy_id"),
        (COVER_TABLE, COVER_BATCH): (t.policy_covers, "cover_id"),
    }
    return refresh.request_outcomes(t.refresh_queue, routes)


def pending_request_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue overview per batch, table and status: count, oldest and newest request."""
    return refresh.pending_request_summary(PolicyTables(spark, base_dir).refresh_queue)
