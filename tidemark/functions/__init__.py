"""Column-level helpers built from `pyspark.sql.functions` only."""

from tidemark.functions.keys import key_as_text
from tidemark.functions.latest import latest_by
from tidemark.functions.text import cut, join_names, trim_space
from tidemark.functions.time import (
    DEFAULT_OVERLAP,
    floor_seconds,
    micros_between,
    ntz,
    to_ntz_value,
)

__all__ = [
    "DEFAULT_OVERLAP",
    "cut",
    "floor_seconds",
    "join_names",
    "key_as_text",
    "latest_by",
    "micros_between",
    "ntz",
    "to_ntz_value",
    "trim_space",
]
