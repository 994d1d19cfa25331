"""Table operators: each takes and returns DataFrames, with column names and dates as parameters."""
