"""Error codes raised by the load jobs.

Each code names one guard of the incremental run. Jobs raise `LoadError` with
the code; operators that return DataFrames carry the code in an `error_code`
column instead of failing the whole plan.
"""

from __future__ import annotations

# Error codes of the incremental run, by guard:
NO_OPEN_RUN = -20001  # no open run for the process (or, without cold start, no mark)
NO_CONTROL_ROW = -20002  # the process has no control row
NOT_IN_PROGRESS = -20003  # close without an open run, or of an unknown process
SEVERAL_ROWS_ON_READ = -20004  # several current control rows when reading the window
SEVERAL_ROWS_ON_OPEN = -20005  # several current control rows when opening a run
WINDOW_NOT_FORWARD = -20008  # the upper bound is not after the mark
RESET_DURING_RUN = -20010  # staging reset refused while the process has an open run
DUPLICATE_MERGE_KEY = -20020  # merge input holds a key more than once


class LoadError(RuntimeError):
    """A guarded failure of a load step, carrying its numeric code."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message
