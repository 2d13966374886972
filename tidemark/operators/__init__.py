"""DataFrame-to-DataFrame operators of the incremental load and its checks."""
