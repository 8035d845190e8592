"""DataFrame operators: current readings, range joins, time alignment, runs and checks."""
