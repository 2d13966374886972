"""tidemark: incremental warehouse loading on Spark.

The library keeps fact tables up to date from changing sources. A run freezes
an extraction window from a per-process high-water mark, collects the keys that
changed in it (plus manually requested keys), stages them, upserts the current
source rows into the fact, closes the requests it handled and moves the mark.
Around that core it offers a plain multi-table loader, readiness decisions over
a log of finished processes, constraint checks and column profiling, and a
Structured Streaming form of the upsert.

Everything is expressed as DataFrame operations so that Catalyst can push the
window filters into the Parquet scans and pick join strategies at run time.
"""

from tidemark.errors import LoadError

__all__ = ["LoadError"]
