"""Rows that pass through a task one by one, in the order in which Spark sorted them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH = 1000


def map_rows(frame: DataFrame, turn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """What `turn` makes of each partition's rows, in order, holding no more of them than it keeps itself."""
    names, fields = schema.names, to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH).columns), strict=True)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in turn(rows(batches)):
            held.append(dict(zip(names, row, strict=True)))
            if len(held) >= BATCH:
                yield pa.RecordBatch.from_pylist(held, schema=fields)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=fields)

    return frame.mapInArrow(whole, schema)
