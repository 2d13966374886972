"""Full resynchronisation of a fact with its source, deletes included.

Nightly loads follow update times and never notice a deleted row, nor a change that
came without a new time. Comparing both sides whole finds them; only rows that differ
are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.operators.merge import ACTION, INSERT, UPDATE

DELETED = "deleted_at"


def differing_rows(
    fact: DataFrame, source: DataFrame, key: str, compared: Sequence[str], now: dt.datetime
) -> DataFrame:
    """The fact rows that a resynchronisation adds or changes, with their `merge_action`.

    A key only in the source is inserted at `now`. A key in both with other values in
    `compared` (NULL equals NULL) takes these from the source and is updated at `now`. A key
    only in the fact keeps its values and is marked deleted at `now`, once; the mark goes
    if the key returns. Both sides hold a key once and are joined once.
    """
    s = source.select(*[F.col(c).alias(f"_src_{c}") for c in source.columns])
    joined = fact.join(s, F.col(key) == F.col(f"_src_{key}"), "full_outer")
    in_fact, in_source = F.col(key).isNotNull(), F.col(f"_src_{key}").isNotNull()
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_src_{c}"))
    stale = in_fact & in_source & ~same
    marked = F.col(DELETED).isNotNull()
    differs = ~in_fact | stale | (in_source == marked)
    stamp = ntz(now)
    values = []
    for c in fact.columns:
        if c == "inserted_at":
            value = F.when(in_fact, F.col(c)).otherwise(stamp)
        elif c == "updated_at":
            value = F.when(stale, stamp).otherwise(F.col(c))
        elif c == DELETED:
            value = F.when(~in_source, stamp)
        elif c in compared:
            value = F.when(in_source, F.col(f"_src_{c}")).otherwise(F.col(c))
        else:
            value = F.when(in_fact, F.col(c)).otherwise(F.col(f"_src_{c}"))
        values.append(value.alias(c))
    return joined.where(differs).select(*values, F.when(in_fact, UPDATE).otherwise(INSERT).alias(ACTION))
