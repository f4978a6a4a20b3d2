"""Catalog tables: databases, appends, partition writes, CTAS and the run audit log.

Writes are aligned by column name before an insert (catalog inserts are positional),
and the partition-overwrite mode is set on the session only around the write that
needs it.
"""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "logged_at timestamp, job string, step string, target string, status int, message string"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    for part in name.split("."):
        if not _IDENT.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def written_rows(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows passed through it.

    The count is an ``Observation`` metric gathered while writing, so verifying a write
    costs no second scan of its input or of the target table.
    """
    obs = Observation()
    # This rule replaces the steps before an empty shuffle, and with them the metric.
    with session_setting(df.sparkSession, "spark.sql.adaptive.optimizer.excludedRules",
                         "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"):
        write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` (optionally at ``location``) if missing; return its name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{where}")
    return name


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of one write, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def aligned(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """``df`` with the table's column order and types (inserts match by position)."""
    target = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def table_append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table (Parquet, optionally partitioned) when missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        rows = aligned(df, spark, table)
        if parts:
            rows = rows.hint("rebalance", *parts)
        rows.write.insertInto(table)
    else:
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = df.hint("rebalance", *partition_by).write.format("parquet").mode("append")
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    spark.catalog.refreshTable(table)


def table_insert_partition(df: DataFrame, table: str, spec: dict[str, str]) -> None:
    """Append rows into one static partition (``INSERT INTO t PARTITION (k = v)``)."""
    spark = df.sparkSession
    target = [f for f in spark.table(table).schema.fields if f.name not in spec]
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
    spark.sql(f"INSERT INTO {_ident(table)} PARTITION ({partition_spec(spec)}) SELECT * FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(table)


def table_replace_partition(df: DataFrame, table: str, spec: dict[str, str]) -> None:
    """Replace exactly the partition that ``spec`` names; no rows in ``df`` leave it empty.

    Creates the table when missing; ``df`` then has to hold the partition columns.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.format("parquet").partitionBy(*spec).saveAsTable(table)
        return
    rows = aligned(df, spark, table).drop(*spec).hint("rebalance")
    spark.sql(f"INSERT OVERWRITE TABLE {_ident(table)} PARTITION ({partition_spec(spec)}) SELECT * FROM {{rows}}",
              rows=rows)
    spark.catalog.refreshTable(table)


def scan_partitions(spark: SparkSession, table: str, wanted: DataFrame) -> DataFrame:
    """The rows of those partitions whose values are in ``wanted``, a table of some partition columns.

    Spark finds out the values while the query runs and reads no file of any other partition.  For
    values known beforehand a plain filter on the partition column does the same.
    """
    return spark.table(table).join(wanted, wanted.columns, "left_semi")


def partition_spec(values: dict[str, str | None]) -> str:
    """Partition values as they stand in a ``PARTITION (...)`` clause."""
    def literal(value: str | None) -> str:
        return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"`{name}` = {literal(value)}" for name, value in values.items())


def table_overwrite_partitions(df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.hint("rebalance", *partition_by).write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
        return
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        aligned(df, spark, table).hint("rebalance", *partition_by).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def table_ctas(df: DataFrame, table: str) -> None:
    """Create a table from a query."""
    df.write.format("parquet").saveAsTable(table)


def audit(spark: SparkSession, table: str, job: str, step: str, target: str, status: int,
          message: str = "", logged_at: str | None = None) -> None:
    """Append one run-log row; status 0 is success, 1 is failure."""
    audit_rows(spark, table, [(job, step, target, status, message)], logged_at)


def audit_rows(spark: SparkSession, table: str, rows: list[tuple[str, str, str, int, str]],
               logged_at: str | None = None) -> None:
    """Append run-log rows ``(job, step, target, status, message)`` in one write."""
    if not rows:
        return
    ts = logged_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    df = spark.createDataFrame(rows, "job string, step string, target string, status int, message string")
    df = df.select(F.lit(ts).cast("timestamp").alias("logged_at"), "*")
    table_append(df, table)
