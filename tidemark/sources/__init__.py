"""Where the data comes from: table readers, owned schemas and source specs."""

from tidemark.sources.spec import ChildSource, Source
from tidemark.sources.tables import read_table, read_or_empty

__all__ = ["ChildSource", "Source", "read_or_empty", "read_table"]
