"""Plans: whole jobs over a folder of tables or delivered files.

Each ``(spark, data_dir)`` function reads the tables it needs from ``data_dir``
(``<name>.parquet``), runs one job and returns its result as a DataFrame. Jobs
that write results do so under a fresh folder in the session's shared root.
"""
