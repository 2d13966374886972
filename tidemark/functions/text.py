"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode-aware (spaces, tabs, line breaks, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def join_names(first: Column, last: Column, sep: str = " ") -> Column:
    """`first || sep || last` where a NULL part counts as empty text.

    Plain `concat` would give NULL and `concat_ws` would drop the separator, so
    each part is coalesced first. Nothing is trimmed.
    """
    return F.concat(F.coalesce(first, F.lit("")), F.lit(sep), F.coalesce(last, F.lit("")))


def trim_space(col: Column) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def cut(col: Column, length: int) -> Column:
    """The first `length` characters."""
    return F.substring(col, 1, length)
