"""Loading: read the staged rows from the source and merge them into the fact.

Parquet has no MERGE, so a merge is computed as the rows it inserts or updates.
A fact can keep those rows beside its older ones (see `newest_rows`), or be
written anew from both with `upsert`. Only the target's rows that the delta
names take part in the join that builds them, so a small delta leaves the
target where it lies, and Spark picks each join by the sizes it finds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark import errors
from tidemark.functions.latest import latest_by
from tidemark.functions.time import ntz

ACTION = "merge_action"
INSERT = "INSERT"
UPDATE = "UPDATE"


def changed_rows(
    src: DataFrame,
    staged: DataFrame,
    key: str,
    mapping: Mapping[str, str | Column] | None = None,
    staged_key: str = "record_id",
) -> DataFrame:
    """Current source rows for the staged keys, renamed for the target.

    Values are read now, at load time: a row changed again after the window
    loads with its newest values. A key staged twice gives one row; staged
    keys missing from the source give none.
    """
    keys = staged.select(F.col(staged_key).alias("_staged_key"))
    rows = src.join(keys, F.col(key) == F.col("_staged_key"), "left_semi")
    if mapping is None:
        return rows
    return rows.select(
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    )


def require_unique(incoming: DataFrame, key: str) -> None:
    """Fail unless the merge input holds each key at most once."""
    per_key = incoming.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0]
    if repeated:
        raise errors.LoadError(
            errors.DUPLICATE_MERGE_KEY, f"merge input holds {repeated} repeated rows for key {key}"
        )


def merged_rows(
    target: DataFrame,
    incoming: DataFrame,
    key: str,
    update_cols: Sequence[str],
    now: dt.datetime,
    inserted_col: str = "inserted_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """The rows a type-1 merge of `incoming` into `target` inserts or updates, with a `merge_action`.

    A matched key overwrites `update_cols` from `incoming` (a NULL overwrites
    too) and sets `updated_col` to `now`, even if nothing changed; its other
    columns, including `inserted_col`, stay. A new key takes every column from
    `incoming`, sets `inserted_col` to `now` and leaves `updated_col` NULL.
    `incoming` must hold one row per key and is read more than once: pass rows
    that have been written down.
    """
    cols = target.columns
    carried = [c for c in cols if c not in (inserted_col, updated_col)]
    missing = [c for c in carried if c not in incoming.columns]
    if missing:
        raise ValueError(f"incoming lacks target columns {missing}")
    new = incoming.select(*[F.col(c).cast(target.schema[c].dataType).alias(f"_new_{c}") for c in carried])
    held = target.join(new.select(f"_new_{key}"), F.col(key) == F.col(f"_new_{key}"), "left_semi")
    matched = F.col(key).isNotNull()
    stamp = ntz(now)

    def value(c: str) -> Column:
        if c == inserted_col:
            return F.when(matched, F.col(c)).otherwise(stamp)
        if c == updated_col:
            return F.when(matched, stamp)
        if c == key or c in update_cols:
            return F.col(f"_new_{c}")
        return F.when(matched, F.col(c)).otherwise(F.col(f"_new_{c}"))

    return new.join(held, F.col(f"_new_{key}") == F.col(key), "left").select(
        *[value(c).alias(c) for c in cols],
        F.when(matched, F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias(ACTION),
    )


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    key: str,
    update_cols: Sequence[str],
    now: dt.datetime,
    inserted_col: str = "inserted_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """The whole of `target` after merging `incoming`, by the rule of `merged_rows`.

    Target rows without a match are copied unchanged with a NULL action.
    Nothing is deleted.
    """
    merged = merged_rows(target, incoming, key, update_cols, now, inserted_col, updated_col)
    kept = target.join(incoming.select(F.col(key).alias("_new_key")), F.col(key) == F.col("_new_key"), "left_anti")
    return kept.withColumn(ACTION, F.lit(None).cast("string")).unionByName(merged)


def newest_rows(whole: DataFrame, changes: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """`whole` with the rows of `changes` in place of its own, one row per key.

    Of several changes to a key the one with the greatest `version` counts, whole:
    a NULL in it replaces an earlier value. A NULL in the key equals NULL. Only the changes are grouped; the
    whole table is read once and keeps its place unless the changes are large.
    """
    newest = latest_by(changes, key, [version]).select(*whole.columns)
    changed = newest.select(*[F.col(c).alias(f"_changed_{c}") for c in key])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_changed_{c}")) for c in key])
    return whole.join(changed, same, "left_anti").unionByName(newest)


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    result_rows: int  # rows written, copied ones included

    @property
    def affected(self) -> int:
        """Rows the merge inserted or updated; copied rows do not count."""
        return self.inserted + self.updated


def write_merged(merged: DataFrame, path: str) -> MergeCounts:
    """Write a merge result to `path` and return its counts, observed during the write."""
    obs = Observation("merge")
    observed = merged.observe(
        obs,
        F.count_if(F.col(ACTION) == INSERT).alias("inserted"),
        F.count_if(F.col(ACTION) == UPDATE).alias("updated"),
        F.count(F.lit(1)).alias("rows"),
    )
    observed.drop(ACTION).write.mode("errorifexists").parquet(path)
    m = obs.get
    return MergeCounts(int(m["inserted"]), int(m["updated"]), int(m["rows"]))
