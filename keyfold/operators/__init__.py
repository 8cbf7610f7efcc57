"""DataFrame -> DataFrame operators: running aggregates, windows, checks."""
