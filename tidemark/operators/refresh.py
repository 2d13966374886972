"""The manual refresh queue: requests to reload keys whatever their update time.

Each (table_source, record_id) has one queue entry routed to a batch. A run
loads the PENDING entries of its batches whose key exists, then closes the
entries it read; later arrivals stay PENDING for the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import trim_space
from tidemark.functions.time import ntz

QUEUE_KEY = ["table_source", "record_id"]
QUEUE_COLUMNS = ["batch_name", "table_source", "record_id", "status", "requested_by", "requested_at"]

# Fields whose NULL keeps a raw request out of the queue, in reporting order.
REQUIRED_FIELDS = ("table_source", "record_id", "batch_name")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Raw requests with table_source trimmed of white space and upper-cased."""
    return requests.withColumn("table_source", F.upper(trim_space(F.col("table_source"))))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Raw requests that cannot enter the queue, with the NULL fields as reason."""
    req = normalized_requests(requests)
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]
    bad = F.lit(False)
    for c in REQUIRED_FIELDS:
        bad = bad | F.col(c).isNull()
    return req.filter(bad).select("request_id", F.concat_ws(",", *missing).alias("reason"))


def enqueue_requests(
    queue: DataFrame, requests: DataFrame, user: str, now: dt.datetime
) -> DataFrame:
    """Add raw requests to the queue, one entry per (table_source, record_id).

    Valid requests take the defaults (requested_by = user, requested_at =
    now, PENDING); per key the earliest request counts, ties broken by the
    lowest request_id. A new key is added, a PENDING entry stays as it is, and
    a COMPLETED or ERROR entry is reopened with the request's batch, user and
    time. The earliest request per key is a partial aggregate, so a key
    requested very often does not gather its requests in one task.
    """
    req = normalized_requests(requests)
    valid = req.filter(
        F.col("table_source").isNotNull() & F.col("record_id").isNotNull() & F.col("batch_name").isNotNull()
    ).select(
        "table_source",
        "record_id",
        F.struct(
            F.coalesce(F.col("requested_at"), ntz(now)).alias("requested_at"),
            F.col("request_id").alias("request_id"),
            F.col("batch_name").alias("batch_name"),
            F.coalesce(F.col("requested_by"), F.lit(user)).alias("requested_by"),
        ).alias("_req"),
    )
    first = valid.groupBy(*QUEUE_KEY).agg(F.min("_req").alias("_req"))
    q = queue.select(*QUEUE_COLUMNS).withColumn("_queued", F.lit(True))
    joined = q.join(first, QUEUE_KEY, "full_outer")
    queued = F.col("_queued").isNotNull()
    has_req = F.col("_req").isNotNull()
    take_req = has_req & (~queued | (F.col("status") != "PENDING"))
    return joined.select(
        F.when(take_req, F.col("_req.batch_name")).otherwise(F.col("batch_name")).alias("batch_name"),
        "table_source",
        "record_id",
        F.when(take_req, F.lit("PENDING")).otherwise(F.col("status")).alias("status"),
        F.when(take_req, F.col("_req.requested_by")).otherwise(F.col("requested_by")).alias(
            "requested_by"
        ),
        F.when(take_req, F.col("_req.requested_at")).otherwise(F.col("requested_at")).alias(
            "requested_at"
        ),
    )


def close_requests(
    queue: DataFrame,
    batches: Sequence[str] | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """PENDING becomes COMPLETED for the given batches (all batches when None).

    With `seen`, only the (table_source, record_id) entries the run read are
    closed, so a request queued after extraction stays PENDING. Requests whose
    key was missing from the source are closed too. Every other column and
    row is unchanged.
    """
    target = F.col("status") == "PENDING"
    if batches is not None:
        target = target & F.col("batch_name").isin(list(batches))
    q = queue.select(*QUEUE_COLUMNS)
    if seen is not None:
        marks = seen.select(*QUEUE_KEY).distinct().withColumn("_seen", F.lit(True))
        q = q.join(marks, QUEUE_KEY, "left")
        target = target & F.col("_seen").isNotNull()
    return q.select(
        "batch_name",
        "table_source",
        "record_id",
        F.when(target, F.lit("COMPLETED")).otherwise(F.col("status")).alias("status"),
        "requested_by",
        "requested_at",
    )


def request_outcomes(
    queue: DataFrame, routes: Mapping[tuple[str, str], tuple[DataFrame, str]]
) -> DataFrame:
    """What the next run does with every queue entry.

    `routes` maps (table_source, batch_name) to (source, key column). CLOSED:
    not PENDING. STRANDED: PENDING on no route, so no batch reads it. LOADED:
    PENDING on a route with an existing key. MISSING_KEY: PENDING on a route
    whose key is absent; it is closed but loads nothing. The source keys of all
    routes form one key set joined to the queue once.
    """
    route_rows = [(t, b) for (t, b) in routes]
    key_sets = None
    for (table, _batch), (src, key) in routes.items():
        ks = src.select(F.lit(table).alias("table_source"), F.col(key).alias("record_id"))
        key_sets = ks if key_sets is None else key_sets.unionByName(ks)
    q = queue.select("table_source", "record_id", "batch_name", "status")
    # Reduce the source keys to the queued ones first: the queue is the build
    # side of that semi-join, and the reduced set is small enough for the
    # final left join to broadcast.
    found = (
        key_sets.join(q.select(*QUEUE_KEY).distinct(), QUEUE_KEY, "left_semi")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    on_route = F.lit(False)
    for table, batch in route_rows:
        on_route = on_route | ((F.col("table_source") == table) & (F.col("batch_name") == batch))
    joined = q.join(found, QUEUE_KEY, "left")
    outcome = (
        F.when(F.col("status") != "PENDING", F.lit("CLOSED"))
        .when(~on_route, F.lit("STRANDED"))
        .when(F.col("_found").isNotNull(), F.lit("LOADED"))
        .otherwise(F.lit("MISSING_KEY"))
    )
    return joined.select("table_source", "record_id", "batch_name", "status", outcome.alias("outcome"))


def pending_request_summary(queue: DataFrame) -> DataFrame:
    """Per (batch_name, table_source, status): request count, oldest and newest."""
    return queue.groupBy("batch_name", "table_source", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("oldest"),
        F.max("requested_at").alias("newest"),
    )
