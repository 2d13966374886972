"""Jobs composed from the operators: the incremental load and its variants,
the plain loader, and the reports run over a warehouse snapshot."""
