"""Query plans over the process tables, each a function of DataFrames returning a DataFrame."""
