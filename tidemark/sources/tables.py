"""Reading tables stored as Parquet, one directory or file per table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A handful of rows as part of the plan itself, so that no Python worker has to make them."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at `path` with `schema`; an absent location reads as no rows."""
    if not exists(spark, path):
        return few_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, on whatever storage Spark finds there."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str, completed_only: bool = True) -> list[str]:
    """Names of the sub-folders of `path`; by default only those holding a
    completed write (_SUCCESS)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if not status.isDirectory():
            continue
        if completed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        names.append(status.getPath().getName())
    return names


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that holds none yet."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")
