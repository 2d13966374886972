"""Describing sources by data instead of one code block per table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChildSource:
    """Child rows that make their parent count as changed.

    `fk` names the column holding the parent key; `ts` is the child's own
    update time.
    """

    name: str
    df: DataFrame
    fk: str
    ts: str


@dataclass(frozen=True)
class Source:
    """A source table tracked by update time.

    `name` is the tag written into staging and the refresh queue (for example
    POLICIES); `batch` is the batch that extracts it and that owns its manual
    requests. `unique_key` declares that `key` never repeats, which lets the
    extraction skip a deduplicating shuffle.
    """

    name: str
    df: DataFrame
    key: str
    ts: str
    batch: str = ""
    children: tuple[ChildSource, ...] = field(default=())
    unique_key: bool = False
    manual: bool = True

    @property
    def key_type(self):
        return self.df.schema[self.key].dataType
