"""Loading the Parquet tables a report reads.

A table folder holds one ``<name>.parquet`` per table.  Loading is lazy: Catalyst prunes
columns and pushes filters into the Parquet scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
