"""Change detection: which keys a run must load.

Keys qualify by update time inside the frozen window, by a pending manual
request, or, for a parent table, through a changed child row. Window filters
compare the bare timestamp column with literals so that Parquet can skip row
groups; only key columns are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tidemark.functions.keys import key_as_text, key_kind
from tidemark.functions.time import micros_between, ntz, plus_days
from tidemark.operators.windows import ExtractWindow
from tidemark.sources.spec import Source


def _keys(df: DataFrame, unique: bool) -> DataFrame:
    return df if unique else df.distinct()


def changed_keys(
    src: DataFrame,
    key: str,
    ts: str,
    window: ExtractWindow,
    unique_key: bool = False,
    as_name: str | None = None,
) -> DataFrame:
    """Keys with `window.lo <= ts < window.hi`, stamped extracted_at = window.hi.

    NULL update times and NULL keys never match. With `unique_key` the source
    is known to hold each key once and no deduplicating shuffle is planned.
    """
    rows = src.filter(window.contains(F.col(ts)) & F.col(key).isNotNull())
    keys = _keys(rows.select(F.col(key).alias(as_name or key)), unique_key)
    return keys.withColumn("extracted_at", ntz(window.hi))


def changed_keys_multi(sources: Sequence[Source], window: ExtractWindow) -> DataFrame:
    """Changed keys of several sources, tagged with the table name and held as text.

    Integers become plain digits, text stays as it is and timestamps are
    formatted 'yyyy-MM-dd HH:mm:ss'. Equal text from two sources stays two rows.
    """
    parts = []
    for s in sources:
        rows = s.df.filter(window.contains(F.col(s.ts)) & F.col(s.key).isNotNull())
        parts.append(
            rows.select(
                F.lit(s.name).alias("table_source"),
                key_as_text(F.col(s.key), s.key_type).alias("record_id"),
            )
        )
    keys = _union(parts).distinct()
    return keys.withColumn("extracted_at", ntz(window.hi))


def changed_keys_typed(sources: Sequence[Source], window: ExtractWindow) -> DataFrame:
    """Changed keys routed by key type into number_key, text_key or date_key.

    No key is converted to text; the two other key columns are NULL.
    """
    parts = []
    for s in sources:
        kind = key_kind(s.key_type)
        rows = s.df.filter(window.contains(F.col(s.ts)) & F.col(s.key).isNotNull())
        k = F.col(s.key)
        parts.append(
            rows.select(
                F.lit(s.name).alias("table_source"),
                (k.cast(LongType()) if kind == "number" else F.lit(None).cast(LongType())).alias(
                    "number_key"
                ),
                (k if kind == "text" else F.lit(None).cast(StringType())).alias("text_key"),
                (
                    k.cast(TimestampNTZType())
                    if kind == "date"
                    else F.lit(None).cast(TimestampNTZType())
                ).alias("date_key"),
            )
        )
    keys = _union(parts).distinct()
    return keys.withColumn("extracted_at", ntz(window.hi))


def pending_requests(queue: DataFrame, table: str, batch: str) -> DataFrame:
    """PENDING queue rows of one table routed to one batch (names match exactly)."""
    return queue.filter(
        (F.col("status") == "PENDING")
        & (F.col("table_source") == table)
        & (F.col("batch_name") == batch)
        & F.col("record_id").isNotNull()
    )


def manual_keys(
    src: DataFrame,
    key: str,
    queue: DataFrame,
    table: str,
    batch: str,
    as_name: str | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Requested keys a run must load whatever their update time.

    PENDING requests for this table and batch whose key exists in the source.
    The requests are the build side of a semi-join streamed over the source
    keys (repeats on the build side change nothing); Spark broadcasts them when
    their measured size allows. Pass `distinct=False` when the caller
    deduplicates anyway.
    """
    wanted = pending_requests(queue, table, batch).select(F.col("record_id").alias("_rid"))
    found = src.select(F.col(key).alias(as_name or key)).join(
        wanted, F.col(as_name or key) == F.col("_rid"), "left_semi"
    )
    return found.distinct() if distinct else found


def delta_keys(
    source: Source,
    window: ExtractWindow,
    queue: DataFrame | None,
    as_name: str = "record_id",
) -> DataFrame:
    """A run's delta for one source: changed in the window plus pending requests.

    Deduplicated once after the union; NULL keys dropped; stamped with the
    window's upper bound.
    """
    changed = source.df.filter(window.contains(F.col(source.ts)) & F.col(source.key).isNotNull())
    parts = [changed.select(F.col(source.key).alias(as_name))]
    if queue is not None and source.manual:
        parts.append(
            manual_keys(source.df, source.key, queue, source.name, source.batch, as_name=as_name, distinct=False)
        )
    keys = _union(parts).distinct()
    return keys.withColumn("extracted_at", ntz(window.hi))


def parent_keys(
    parent: DataFrame,
    key: str,
    ts: str,
    children: Sequence[tuple[DataFrame, str, str]],
    window: ExtractWindow,
) -> DataFrame:
    """Parents counted as changed because they or any child changed.

    A child contributes its foreign key without a join, so keys of missing
    parents (orphans) pass; NULL foreign keys are dropped.
    """
    parts = [
        parent.filter(window.contains(F.col(ts)) & F.col(key).isNotNull()).select(F.col(key))
    ]
    for child, fk, child_ts in children:
        parts.append(
            child.filter(window.contains(F.col(child_ts)) & F.col(fk).isNotNull()).select(
                F.col(fk).alias(key)
            )
        )
    return _union(parts).distinct()


def parent_keys_joined(
    parent: DataFrame, key: str, child: DataFrame, fk: str, ts: str, window: ExtractWindow
) -> DataFrame:
    """Existing parents with at least one child changed in the window.

    The changed children's foreign keys are the (small) build side of a
    semi-join over the parent keys, so orphans and NULL keys drop out.
    """
    changed = child.filter(window.contains(F.col(ts)) & F.col(fk).isNotNull()).select(
        F.col(fk).alias("_fk")
    )
    return (
        parent.select(key)
        .filter(F.col(key).isNotNull())
        .join(changed, F.col(key) == F.col("_fk"), "left_semi")
        .distinct()
    )


def orphan_keys(
    parent: DataFrame, key: str, child: DataFrame, child_key: str, fk: str, ts: str,
    window: ExtractWindow,
) -> DataFrame:
    """Changed child rows whose parent key is not NULL and absent from the parent.

    An anti-join can only build on its right side, which here would be every
    parent key. The parent keys are first reduced to those the changed
    children name (a semi-join built on the few changed foreign keys), so the
    anti-join builds on a set no larger than the changed children.
    """
    changed = child.filter(window.contains(F.col(ts)) & F.col(fk).isNotNull()).select(
        child_key, fk, ts
    )
    named = changed.select(F.col(fk).alias("_fk"))
    existing = (
        parent.select(F.col(key).alias("_pk"))
        .join(named, F.col("_pk") == F.col("_fk"), "left_semi")
    )
    return changed.join(existing, F.col(fk) == F.col("_pk"), "left_anti")


def backfill_keys(
    src: DataFrame,
    key: str,
    ts: str,
    mark: dt.datetime,
    chunk_days: int,
    now: dt.datetime,
    overlap: dt.timedelta,
    unique_key: bool = False,
) -> DataFrame:
    """Changed keys of every chunk of a backfill, all chunks in one pass.

    Chunk k reads [mark + (k-1)*C - overlap, min(mark + k*C, now)). Instead of
    one scan per chunk, each row computes the first and last chunk it falls in
    (two at most when the overlap is shorter than a chunk), explodes that
    short range and stamps each copy with its chunk's upper bound.
    """
    if chunk_days <= 0:
        raise ValueError("backfill chunks need chunk_days > 0")
    step = chunk_days * 86_400_000_000
    ov = int(overlap.total_seconds() * 1_000_000)
    first_row = mark - overlap
    rows = src.filter(
        (F.col(ts) >= ntz(first_row)) & (F.col(ts) < ntz(now)) & F.col(key).isNotNull()
    )
    offset = micros_between(ntz(mark), F.col(ts))
    # Chunk k covers offsets [(k-1)*C - ov, k*C): the row's own chunk, and the
    # next one when the row lies in the last `ov` of its chunk.
    lo = F.floor(offset / F.lit(step)).cast("int") + 1
    hi = F.floor((offset + F.lit(ov)) / F.lit(step)).cast("int") + 1
    lo = F.greatest(lo, F.lit(1))
    with_chunks = rows.select(
        F.col(key), F.explode(F.sequence(lo, hi)).alias("chunk_no")
    )
    chunk_end = F.least(plus_days(ntz(mark), F.col("chunk_no") * F.lit(chunk_days)), ntz(now))
    keyed = with_chunks.select(
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.col(key),
        chunk_end.alias("extracted_at"),
    )
    # A row can only reach a chunk that exists: one whose start lies before now.
    chunk_start = plus_days(ntz(mark), (F.col("chunk_no") - 1) * F.lit(chunk_days))
    keyed = keyed.filter(chunk_start < ntz(now))
    return keyed if unique_key else keyed.distinct()


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "backfill_keys",
    "changed_keys",
    "changed_keys_multi",
    "changed_keys_typed",
    "delta_keys",
    "manual_keys",
    "orphan_keys",
    "parent_keys",
    "parent_keys_joined",
    "pending_requests",
]
