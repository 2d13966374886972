"""Data quality: declared constraints checked against data, column profiles, and
the per-column report that joins schema, keys, indexes and statistics.

Parquet tables cannot enforce keys, CHECK lists or lengths, so the rules are
declared here and counted in one pass: every row-level rule is a conditional
count in a single aggregate, and each key rule is one grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.text import trim_space

# Most distinct values a frequency histogram holds; beyond it the histogram is
# height balanced.
FREQUENCY_BUCKETS = 254


@dataclass(frozen=True)
class Rule:
    """A declared constraint: key, not_null, values, range or length."""

    kind: str
    columns: tuple[str, ...]
    allowed: tuple = ()
    low: object = None
    high: object = None
    max_length: int | None = None

    @staticmethod
    def key(*cols: str) -> Rule:
        return Rule("key", tuple(cols))

    @staticmethod
    def not_null(col: str) -> Rule:
        return Rule("not_null", (col,))

    @staticmethod
    def values(col: str, allowed: Sequence) -> Rule:
        return Rule("values", (col,), allowed=tuple(allowed))

    @staticmethod
    def range(col: str, low=None, high=None) -> Rule:
        return Rule("range", (col,), low=low, high=high)

    @staticmethod
    def length(col: str, max_length: int) -> Rule:
        return Rule("length", (col,), max_length=max_length)


def _broken(rule: Rule):
    c = F.col(rule.columns[0])
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "values":
        return c.isNotNull() & ~c.isin(list(rule.allowed))
    if rule.kind == "range":
        cond = F.lit(False)
        if rule.low is not None:
            cond = cond | (c < F.lit(rule.low))
        if rule.high is not None:
            cond = cond | (c > F.lit(rule.high))
        return c.isNotNull() & cond
    if rule.kind == "length":
        return c.isNotNull() & (F.char_length(c) > F.lit(rule.max_length))
    raise ValueError(f"unknown rule kind {rule.kind}")


def constraint_violations(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, rule_kind, column_list, violations.

    A key rule counts the key values held by more than one row (rows with a
    NULL key column are left to the not-null rules); every other rule counts
    the rows breaking it. NULLs break only not_null rules.
    """
    row_rules = [r for r in rules if r.kind != "key"]
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(_broken(r)).alias(f"_r{i}") for i, r in enumerate(row_rules)])
        entries = [
            F.struct(
                F.lit(r.kind).alias("rule_kind"),
                F.lit(",".join(r.columns)).alias("column_list"),
                F.col(f"_r{i}").cast(LongType()).alias("violations"),
            )
            for i, r in enumerate(row_rules)
        ]
        parts.append(counts.select(F.inline(F.array(*entries))))
    for r in rules:
        if r.kind != "key":
            continue
        filled = F.lit(True)
        for c in r.columns:
            filled = filled & F.col(c).isNotNull()
        dup = (
            df.filter(filled)
            .groupBy(*r.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).cast(LongType()).alias("violations"))
        )
        parts.append(
            dup.select(
                F.lit("key").alias("rule_kind"),
                F.lit(",".join(r.columns)).alias("column_list"),
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "rule_kind", "column_list", "violations")


def profile_columns(
    df: DataFrame,
    table_name: str,
    exact: bool = True,
    relative_sd: float = 0.01,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per column: num_rows, num_nulls, num_distinct, density and histogram kind.

    All columns are profiled in one aggregate. Exact distinct counts compare
    values exactly (case and spaces count); the approximate form uses
    HyperLogLog++ sketches, which merge per task and need no distinct shuffle.
    """
    cols = list(columns or df.columns)
    if exact:
        long = _exact_profile(df, cols)
    else:
        long = _sketched_profile(df, cols, relative_sd)
    nd = F.col("num_distinct")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "num_rows",
        "num_nulls",
        "num_distinct",
        F.when(nd > 0, F.lit(1.0) / nd).cast(DoubleType()).alias("density"),
        F.when(nd == 0, F.lit("NONE"))
        .when(nd <= FREQUENCY_BUCKETS, F.lit("FREQUENCY"))
        .otherwise(F.lit("HEIGHT BALANCED"))
        .alias("histogram"),
    )


def _exact_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One aggregate over the typed columns; Spark expands it once per distinct count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast(LongType()).alias("num_rows"),
            F.col(f"_n{i}").cast(LongType()).alias("num_nulls"),
            F.col(f"_d{i}").cast(LongType()).alias("num_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*entries)))


def _sketched_profile(df: DataFrame, cols: Sequence[str], relative_sd: float) -> DataFrame:
    """Each row becomes one (column, 64-bit value hash) pair per column, and one
    grouped aggregate keeps a sketch per column. A task merges one sketch per
    column instead of one wide buffer holding every column's sketch."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("_h"),
            )
            for c in cols
        ]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("num_rows"),
            F.count_if(F.col("_h").isNull()).cast(LongType()).alias("num_nulls"),
            F.approx_count_distinct("_h", relative_sd).cast(LongType()).alias("num_distinct"),
        )
    )


def catalog_of(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    primary_key: Sequence[str] = (),
    indexes: Mapping[str, Sequence[str]] | None = None,
    not_null: Sequence[str] = (),
    owner: str = "WAREHOUSE",
) -> dict[str, DataFrame]:
    """Catalog tables for one DataFrame: columns, key columns and index columns.

    They hold one row per column or declared position, so they are tiny; the
    statistics come from the data through `profile_columns`. Catalogs of
    several tables can be combined with `union_catalogs`.
    """
    cols = [
        (owner, table_name, f.name, f.dataType.simpleString(), i + 1,
         "N" if (not f.nullable or f.name in not_null) else "Y")
        for i, f in enumerate(df.schema.fields)
    ]
    columns = spark.createDataFrame(
        cols,
        StructType(
            [
                StructField("owner", StringType()),
                StructField("table_name", StringType()),
                StructField("column_name", StringType()),
                StructField("data_type", StringType()),
                StructField("id", IntegerType()),
                StructField("nullable", StringType()),
            ]
        ),
    )
    pk = spark.createDataFrame(
        [(owner, table_name, c, i + 1) for i, c in enumerate(primary_key)],
        StructType(
            [
                StructField("owner", StringType()),
                StructField("table_name", StringType()),
                StructField("column_name", StringType()),
                StructField("pk", IntegerType()),
            ]
        ),
    )
    idx_rows = [
        (owner, table_name, name, c, i + 1)
        for name, idx_cols in (indexes or {}).items()
        for i, c in enumerate(idx_cols)
    ]
    idx = spark.createDataFrame(
        idx_rows,
        StructType(
            [
                StructField("owner", StringType()),
                StructField("table_name", StringType()),
                StructField("index_name", StringType()),
                StructField("column_name", StringType()),
                StructField("column_position", IntegerType()),
            ]
        ),
    )
    return {"columns": columns, "primary_key": pk, "index_columns": idx}


def union_catalogs(catalogs: Sequence[Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """One catalog over several tables."""
    out = {}
    for name in ("columns", "primary_key", "index_columns"):
        frames = [c[name] for c in catalogs]
        merged = frames[0]
        for f in frames[1:]:
            merged = merged.unionByName(f)
        out[name] = merged
    return out


def column_report(catalog: Mapping[str, DataFrame], stats: DataFrame) -> DataFrame:
    """Per owner, table and column: type, position, key position, index positions,
    nullability and statistics.

    Index positions are listed by index name, then position, joined by ', ';
    a column in no key or index gets NULL. Sorted by owner, table and column.
    `stats` is `profile_columns` output for the same tables.
    """
    where = ["owner", "table_name", "column_name"]
    positions = catalog["index_columns"].groupBy(*where).agg(
        F.expr(
            "listagg(CAST(column_position AS STRING), ', ') "
            "WITHIN GROUP (ORDER BY index_name, column_position)"
        ).alias("index_pos")
    )
    report = (
        catalog["columns"]
        .join(
            stats.select("table_name", "column_name", "num_distinct", "num_nulls", "density", "histogram"),
            ["table_name", "column_name"],
        )
        .join(catalog["primary_key"], where, "left")
        .join(positions, where, "left")
    )
    return report.select(
        *where,
        "data_type",
        "id",
        "pk",
        "index_pos",
        "nullable",
        "num_distinct",
        "num_nulls",
        "density",
        "histogram",
        F.lit("NO").alias("virtual_column"),
    ).orderBy(*where)


def foreign_key_conformance(
    df: DataFrame, key: str, ref_col: str, referenced: DataFrame, referenced_key: str
) -> DataFrame:
    """Classify each row's reference: EXACT match, FOLDED (matches only after trimming
    and upper-casing both sides), UNKNOWN, or NULL.

    The referenced keys are reduced to their distinct exact and folded forms
    first, so each row joins at most one exact and one folded key.
    """
    exact = referenced.select(F.col(referenced_key).alias("_ref")).distinct().withColumn("_exact", F.lit(True))
    folded = (
        referenced.select(F.upper(trim_space(F.col(referenced_key))).alias("_fold"))
        .distinct()
        .withColumn("_folded", F.lit(True))
    )
    rows = df.select(key, ref_col).withColumn("_fold_key", F.upper(trim_space(F.col(ref_col))))
    joined = rows.join(exact, F.col(ref_col) == F.col("_ref"), "left").join(
        folded, F.col("_fold_key") == F.col("_fold"), "left"
    )
    state = (
        F.when(F.col(ref_col).isNull(), F.lit("NULL"))
        .when(F.col("_exact").isNotNull(), F.lit("EXACT"))
        .when(F.col("_folded").isNotNull(), F.lit("FOLDED"))
        .otherwise(F.lit("UNKNOWN"))
    )
    return joined.select(key, ref_col, state.alias("conformance"))
