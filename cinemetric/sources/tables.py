"""Parquet tables of a data folder: ``<folder>/<name>.parquet``.

Scans are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder. A missing table raises at analysis time."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of the folder into a name-to-DataFrame mapping."""
    return {name: read_table(spark, folder, name) for name in names}
