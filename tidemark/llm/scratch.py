"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.warehouse import new_workspace


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder that all executors share, and read back."""
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
