"""Reports over the change feed and the fact: point-in-time state, arrival lag,
reconciliation and change volume.

The feed is delivered at least once, so a change is one change_id; copies are
identical rows. Deduplication is a shuffle by change_id, which spreads evenly
even when one policy holds a large share of the changes; per-day and
per-policy aggregates then combine partially before their own shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.latest import latest_by
from tidemark.functions.time import DEFAULT_OVERLAP, floor_seconds, micros_between, ntz
from tidemark.operators.windows import interval
from tidemark.sources.spec import Source


def distinct_changes(changes: DataFrame, columns: Sequence[str], key: str = "change_id") -> DataFrame:
    """One row per change, keeping `columns` (copies of a change are identical)."""
    cols = list(dict.fromkeys([key, *columns]))
    return changes.select(*cols).dropDuplicates([key])


def latest_versions_asof(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The state of every policy as the feed knew it: its newest version by
    (changed_at, change_id) among the versions that had arrived before `as_of`.

    Versions without changed_at never win. The newest version is a partial
    aggregate per policy, so a policy with very many versions does not gather
    them in one task.
    """
    rows = changes
    if as_of is not None:
        rows = rows.filter(F.col("ingested_at") < ntz(as_of))
    return latest_by(rows, ["policy_id"], ["changed_at", "change_id"], where=F.col("changed_at").isNotNull())


def _lag_rows(changes: DataFrame) -> DataFrame:
    dedup = distinct_changes(changes, ["policy_id", "changed_at", "ingested_at"])
    return dedup.filter(F.col("changed_at").isNotNull()).select(
        "change_id",
        "policy_id",
        F.to_date("changed_at").alias("day"),
        micros_between(F.col("changed_at"), F.col("ingested_at")).alias("_lag_us"),
    )


def late_commit_report(changes: DataFrame, overlap: dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Per day of changed_at: changes, late changes (lag above the overlap), the
    policies they touch, and the largest lag in whole seconds rounded down."""
    limit = int(overlap.total_seconds() * 1_000_000)
    late = F.col("_lag_us") > F.lit(limit)
    per_day = _lag_rows(changes).groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(late).alias("late_changes"),
        F.count_distinct(F.when(late, F.col("policy_id"))).alias("late_policies"),
        F.max("_lag_us").alias("_max_us"),
    )
    return per_day.select(
        "day",
        F.col("changes").cast("bigint"),
        F.col("late_changes").cast("bigint"),
        F.col("late_policies").cast("bigint"),
        floor_seconds(F.col("_max_us")).alias("max_lag_seconds"),
    )


def commit_lag_quantiles(changes: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per day of changed_at: change count, approximate median and 99th percentile
    of the arrival lag in seconds, and the exact maximum lag.

    The quantiles come from mergeable sketches whose rank error is at most
    n / `accuracy` (0.1 % of the day's changes by default); a sketch's size
    grows with its accuracy, and each task holds one per day it sees.
    """
    rows = _lag_rows(changes).withColumn("_lag_s", F.col("_lag_us").cast("double") / F.lit(1_000_000.0))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.percentile_approx("_lag_s", [0.5, 0.99], accuracy).alias("_q"),
        F.max("_lag_s").alias("max_lag"),
    )
    return per_day.select(
        "day",
        "changes",
        F.col("_q")[0].alias("p50_lag"),
        F.col("_q")[1].alias("p99_lag"),
        "max_lag",
    )


def fact_reconciliation(
    source: DataFrame, fact: DataFrame, key: str, compared: Sequence[str], source_ts: str, fact_ts: str
) -> DataFrame:
    """Classify every key of the source or the fact.

    MISSING_IN_FACT: only in the source; DELETED_AT_SOURCE: only in the fact;
    STALE: in both with a compared column differing (NULL equals NULL); else
    CURRENT. Both sides are scanned once and joined on the key.
    """
    s = source.select(
        F.col(key), F.lit(True).alias("_in_src"), F.col(source_ts).alias("source_changed_at"),
        *[F.col(c).alias(f"_s_{c}") for c in compared],
    )
    f = fact.select(
        F.col(key), F.lit(True).alias("_in_fact"), F.col(fact_ts).alias("fact_updated_at"),
        *[F.col(c).alias(f"_f_{c}") for c in compared],
    )
    joined = s.join(f, key, "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_f_{c}"))
    state = (
        F.when(F.col("_in_fact").isNull(), F.lit("MISSING_IN_FACT"))
        .when(F.col("_in_src").isNull(), F.lit("DELETED_AT_SOURCE"))
        .when(~same, F.lit("STALE"))
        .otherwise(F.lit("CURRENT"))
    )
    return joined.select(key, state.alias("state"), "source_changed_at", "fact_updated_at")


def change_volume_by_day(sources: Sequence[Source]) -> DataFrame:
    """Per source and calendar day of the update time: the distinct keys changed."""
    out = None
    for s in sources:
        k = F.col(s.key)
        counted = F.count(k) if s.unique_key else F.count_distinct(k)
        part = (
            s.df.filter(F.col(s.ts).isNotNull())
            .groupBy(F.to_date(s.ts).alias("day"))
            .agg(counted.cast("bigint").alias("changed_keys"))
            .select(F.lit(s.name).alias("table_source"), "day", "changed_keys")
        )
        out = part if out is None else out.unionByName(part)
    return out


def change_volume_approx(changes: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Per day of changed_at: distinct changes, and distinct policies.

    The exact distinct count of change ids already needs the rows shuffled by
    (day, change id); putting the policy in that key as well costs almost
    nothing and makes the policy count exact too, through three partial
    aggregates (per change, per policy and day, per day). A sketch per day
    would only add large buffers on top of that shuffle. With `relative_sd`
    the policies are counted by HyperLogLog++ sketches of that relative error
    instead.
    """
    rows = changes.filter(F.col("changed_at").isNotNull()).select(
        F.to_date("changed_at").alias("day"), "policy_id", "change_id"
    )
    if relative_sd is not None:
        return rows.groupBy("day").agg(
            F.count_distinct("change_id").cast("bigint").alias("versions"),
            F.approx_count_distinct("policy_id", relative_sd).cast("bigint").alias("policies"),
        )
    per_policy = rows.distinct().groupBy("day", "policy_id").agg(F.count(F.lit(1)).alias("_changes"))
    return per_policy.groupBy("day").agg(
        F.sum("_changes").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("policies"),
    )


def run_windows(history: DataFrame, process: str, overlap: dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Windows of the completed runs of `process` from its control history.

    A run's window starts at the mark its opening row carried, less the
    overlap, and ends at its frozen target_run; opened_at is when it froze
    the window and read its sources. Runs that never completed read nothing
    that counts.
    """
    rows = history.filter(F.col("process_name") == process).dropDuplicates()
    runs = rows.groupBy("run_id").agg(
        F.min(F.when(F.col("process_status") == "IN_PROGRESS", F.struct("updated_at", "last_success_run"))).alias("_open"),
        F.max(F.when(F.col("process_status") == "COMPLETED", F.col("target_run"))).alias("window_to"),
    )
    return runs.filter(F.col("_open").isNotNull() & F.col("window_to").isNotNull()).select(
        "run_id",
        (F.col("_open.last_success_run") - interval(overlap)).alias("window_from"),
        "window_to",
        F.col("_open.updated_at").alias("opened_at"),
    )


def window_spans(runs: DataFrame) -> DataFrame:
    """The days of all run windows, cut where a window begins or ends.

    Spans do not overlap, so every moment lies in one at most. `runs` lists the runs whose
    window covers the span. The table grows with the run history, not with the data.
    """
    last_day = F.to_date(F.col("window_to") - F.expr("INTERVAL '0.000001' SECOND"))
    daily = runs.withColumn("day", F.explode(F.sequence(F.to_date("window_from"), last_day)))
    daily = daily.select(
        "day",
        "run_id",
        "opened_at",
        F.greatest("window_from", F.col("day").cast("timestamp_ntz")).alias("_from"),
        F.least("window_to", F.date_add("day", 1).cast("timestamp_ntz")).alias("_to"),
    )
    cuts = daily.select("day", F.explode(F.array("_from", "_to")).alias("span_from")).distinct()
    spans = cuts.withColumn("span_to", F.lead("span_from").over(Window.partitionBy("day").orderBy("span_from")))
    covering = (F.col("_from") <= F.col("span_from")) & (F.col("span_to") <= F.col("_to"))
    return (
        spans.join(daily, "day")
        .where(covering)
        .groupBy("day", "span_from", "span_to")
        .agg(F.collect_list(F.struct("run_id", "opened_at")).alias("runs"))
    )


def commit_outcomes(rows: DataFrame, runs: DataFrame, overlap: dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """`rows` of the feed with a changed_at, each with its `outcome` and `run_id`.

    PICKED: a run whose window holds its changed_at opened after it arrived.
    NEXT_RUN: not picked yet, but inside the overlap of the last window or
    after it, so the next run reads it. BEFORE_HISTORY: before the first
    window. MISSED: everything else; windows held it (or skipped it) but it
    arrived after they were read, and later windows start after it, so only
    a manual request loads it.

    Every row looks up the one span of the run windows that its changed_at lies
    in; the feed is read once and never joined to itself.
    """
    dated = rows.filter(F.col("changed_at").isNotNull())
    first_from, last_to = runs.agg(F.min("window_from"), F.max("window_to")).first()
    if last_to is None:
        return dated.select(*rows.columns, F.lit("NEXT_RUN").alias("outcome"), F.lit(None).cast("bigint").alias("run_id"))
    spans = window_spans(runs)
    inside = (
        (F.to_date("changed_at") == F.col("day"))
        & (F.col("changed_at") >= F.col("span_from"))
        & (F.col("changed_at") < F.col("span_to"))
    )
    in_time = F.filter("runs", lambda r: r["opened_at"] >= F.col("ingested_at"))
    picked_by = F.array_min(F.transform(in_time, lambda r: r["run_id"]))
    outcome = (
        F.when(F.col("_picked_by").isNotNull(), F.lit("PICKED"))
        .when(F.col("changed_at") >= ntz(last_to - overlap), F.lit("NEXT_RUN"))
        .when(F.col("changed_at") < ntz(first_from), F.lit("BEFORE_HISTORY"))
        .otherwise(F.lit("MISSED"))
    )
    first_run = F.array_min(F.transform("runs", lambda r: r["run_id"]))
    return (
        dated.join(spans, inside, "left")
        .withColumn("_picked_by", picked_by)
        .withColumn("outcome", outcome)
        .select(
            *rows.columns,
            "outcome",
            F.when(F.col("outcome").isin("PICKED", "MISSED"), F.coalesce("_picked_by", first_run)).alias("run_id"),
        )
    )


def missed_commits(changes: DataFrame, runs: DataFrame, overlap: dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """Every dated change once, classified by `commit_outcomes`."""
    return commit_outcomes(distinct_changes(changes, ["policy_id", "changed_at", "ingested_at"]), runs, overlap)


def missed_keys(changes: DataFrame, key: str, runs: DataFrame, overlap: dt.timedelta = DEFAULT_OVERLAP) -> DataFrame:
    """The keys with at least one change that every run missed, each once."""
    outcomes = commit_outcomes(changes.select(key, "changed_at", "ingested_at"), runs, overlap)
    return outcomes.where("outcome = 'MISSED'").select(key).distinct()


def validity_periods(changes: DataFrame, key: str, columns: Sequence[str], path: str) -> DataFrame:
    """From when to when the values of every change were valid: one row per key and changed_at.

    Of several changes at one moment the greatest change_id counts; changes without a
    changed_at are left out. A period ends where the key's next one begins; the last is current.

    The rows are dealt out in ranges of key and time, so a key with very many versions is
    spread over tasks. They are saved at `path`, because the next version of a range's last
    row is the first row of the range that follows.
    """
    order = [key, "changed_at"]
    newest = F.max(F.struct("change_id", *columns)).alias("_newest")
    ranged = changes.where("changed_at IS NOT NULL").repartitionByRange(*order).groupBy(*order).agg(newest)
    ranged.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    saved = changes.sparkSession.read.parquet(path)

    # One row per range.
    heads = saved.groupBy("_range").agg(F.min(F.struct(*order)).alias("_head"))
    follows = heads.select("_range", F.lead("_head").over(Window.orderBy("_range")).alias("_next_head"))
    next_in_range = F.lead("changed_at").over(Window.partitionBy("_range", key).orderBy("changed_at"))
    across = F.when(F.col(f"_next_head.{key}") == F.col(key), F.col("_next_head.changed_at"))
    periods = saved.withColumn("_next", next_in_range).join(follows, "_range")
    return periods.withColumn("valid_to", F.coalesce("_next", across)).select(
        key,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "_newest.*",
    )


def month_end_totals(
    changes: DataFrame, key: str, groups: Sequence[str], first: dt.date, last: dt.date
) -> DataFrame:
    """Keys and premium per group at the end of every month from `first` to `last` (both first days).

    A key counts in the group of its newest change so far, in every month until it changes
    again. Only months in which a key changed are looked at: it enters its group there and
    leaves the one before, and running sums over the months give the totals.
    """
    month = F.greatest(F.trunc("changed_at", "month"), F.lit(first))
    rows = changes.where(F.col("changed_at") < F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    newest = F.max(F.struct("changed_at", "change_id", *groups, "premium"))
    states = rows.groupBy(key, month.alias("month")).agg(newest.alias("_state"))
    states = states.select(key, "month", *[F.col(f"_state.{c}").alias(c) for c in (*groups, "premium")])
    left = F.lead("month").over(Window.partitionBy(key).orderBy("month"))  # at most one row a month

    def moves(when: str, sign: int) -> DataFrame:
        return states.withColumn("_left", left).where(F.col(when).isNotNull()).select(
            F.col(when).alias("month"),
            *groups,
            F.lit(sign).alias("n"),
            F.when(F.col("premium").isNotNull(), sign).otherwise(0).alias("priced"),
            (F.coalesce("premium", F.lit(0)) * sign).cast("decimal(18,2)").alias("total"),
        )

    measures = ("n", "priced", "total")
    net = moves("month", 1).unionByName(moves("_left", -1)).groupBy("month", *groups).agg(
        *[F.sum(c).alias(c) for c in measures]
    )
    so_far = Window.partitionBy(*groups).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last))
    running = net.select(
        *groups, "month", until.alias("_until"), *[F.sum(c).over(so_far).alias(f"_{c}") for c in measures]
    )
    every = running.where("_n > 0").withColumn("month", F.explode(F.expr("sequence(month, _until, INTERVAL 1 MONTH)")))
    return every.select(
        F.last_day("month").alias("month_end"),
        *groups,
        F.col("_n").cast("bigint").alias("policies"),
        F.when(F.col("_priced") > 0, F.col("_total").cast("decimal(28,2)")).alias("premium_total"),
    )
