"""Table-level operators: each takes and returns lazy DataFrames."""
