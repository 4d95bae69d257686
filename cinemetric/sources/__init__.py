"""Sources: parquet tables of a data folder, and delivered CSV text (files or a
table of raw lines) parsed into typed rows."""
