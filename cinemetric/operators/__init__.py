"""Operators: pure functions from DataFrames to DataFrames, with column names as
parameters where a caller may want another fact table or catalogue."""
