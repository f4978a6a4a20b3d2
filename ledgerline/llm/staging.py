"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor, reread the
    written rows instead of computing them again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by_key(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like ``staged``, with the rows in buckets by ``key``: joins on ``key`` shuffle only the other table.

    There are as many buckets as shuffle partitions.  Only a table can have buckets, so its name is known to the
    catalog while it is written.
    """
    spark = df.sparkSession
    table = f"ledgerline_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .saveAsTable(table, format="parquet", path=scratch_path(spark, purpose)))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name; files at a given path stay
    return rows
