"""Table upkeep: retention rewrites, small-file compaction, partition expiry and inventory.

Rewrites stage the new contents first, verify the staged row count, and only then
replace the table, so an error leaves the table as it was.  Driver-side loops run over
catalog entries (tables and partitions), never over files or data rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, use_utc
from . import catalog


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location the catalog records for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"no location for {table}")


def table_partitions(spark: SparkSession, table: str) -> list[str]:
    """Sorted ``col=value`` partition names; empty for an unpartitioned table."""
    if not spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = '# Partition Information'").count():
        return []
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def partition_values(name: str) -> dict[str, str | None]:
    """The values in a partition's name, as ``k=a%3Ab`` stands for ``a:b``."""
    pairs = (part.split("=", 1) for part in name.split("/"))
    return {unquote(k): None if v == "__HIVE_DEFAULT_PARTITION__" else unquote(v) for k, v in pairs}


def data_files(spark: SparkSession, location: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of the data files below a table location (metadata only)."""
    fs, root = _fs(spark, location)
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), status.getLen()))
    return out


def retain(spark: SparkSession, table: str, ts_col: str, days: int, as_of: str,
           audit_table: str | None = None, run_ts: str | None = None) -> tuple[int, int]:
    """Keep rows with ``ts_col`` at or after midnight UTC of ``as_of - days``.

    Null times are dropped and future rows stay.  The kept rows are staged as Parquet
    below the checkpoint root while the rows seen and kept are counted in the same
    pass; the staged count is verified, then the whole table is overwritten from the
    staged copy, whatever the session's overwrite mode, and its rows are counted again.
    If that fails, the error names the staged copy, which holds every row to keep.
    Returns ``(rows_before, rows_after)``.
    """
    use_utc(spark)
    cutoff = (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat()
    source = spark.table(table)
    dtype = source.schema[ts_col].dataType
    keep = F.col(ts_col).isNotNull() & (F.col(ts_col) >= F.lit(cutoff).cast(dtype))
    staged_path = scratch_path(spark, "retain")
    seen = Observation()
    observed = source.observe(seen, F.count(F.lit(1)).alias("before"),
                              F.count(F.when(keep, 1)).alias("kept"))
    observed.where(keep).write.parquet(staged_path)
    before, expected = int(seen.get["before"]), int(seen.get["kept"])
    staged = spark.read.schema(source.schema).parquet(staged_path)
    if staged.count() != expected:
        raise RuntimeError(f"{table}: staged rows differ from the {expected} kept rows")
    try:
        with catalog.session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            catalog.aligned(staged, spark, table).write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
        after = spark.table(table).count()
        if after != expected:
            raise RuntimeError(f"{table}: {after} rows left, expected {expected}")
    except Exception as error:
        error.add_note(f"All rows to keep are in {staged_path}")
        raise
    fs, staged_dir = _fs(spark, staged_path)
    fs.delete(staged_dir, True)
    if audit_table:
        catalog.audit(spark, audit_table, "retain", "rewrite", table, 0, f"{before} -> {after}", run_ts)
    return before, after


def compact(spark: SparkSession, table: str, target_bytes: int) -> int:
    """Rewrite ``table`` into about ``ceil(bytes / target_bytes)`` files per partition,
    never more files than the partition had.

    The compacted copy is written to a new folder and its rows are counted before the
    catalog is pointed at it, one partition after the other.  A partition holds the same
    rows before and after, so readers see every row once at any moment.  Returns the new
    number of data files.  The old files are left in place for the owner to remove once
    no reader uses them.
    """
    location = table_location(spark, table).rstrip("/")
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    df = spark.table(table)
    new_location = f"{location}_compacted_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    files = df.select(*[F.col(p).alias(f"_ll_{p}") for p in parts], F.col("_metadata.file_path").alias("_ll_path"),
                      F.col("_metadata.file_size").alias("_ll_bytes")).distinct()
    wanted = F.least(F.ceil(F.sum("_ll_bytes") / target_bytes), F.count(F.lit(1))).cast("int").alias("_ll_files")
    if parts:
        sizes = files.groupBy(*[f"_ll_{p}" for p in parts]).agg(wanted)
        same = reduce(and_, (df[p].eqNullSafe(sizes[f"_ll_{p}"]) for p in parts))
        copy = (df.join(sizes, same).withColumn("_ll_salt", F.pmod(F.hash(*[df[c] for c in df.columns]), "_ll_files"))
                .repartition(*parts, "_ll_salt").select(*df.columns))
    else:
        copy = df.repartition(files.agg(wanted).first()[0] or 1)
    before = df.count()
    written = catalog.written_rows(copy, lambda d: d.write.partitionBy(*parts).parquet(new_location))
    if written != before:
        raise RuntimeError(f"{table}: {written} rows in the compacted copy, {before} in the table")
    for name in table_partitions(spark, table):
        folder = f"{new_location}/{name}"
        fs, path = _fs(spark, folder)
        if fs.exists(path):  # a partition without rows stays where it is
            spec = catalog.partition_spec(partition_values(name))
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select("_metadata.file_path").distinct().count()


def expire_partitions(spark: SparkSession, table: str, date_col: str, days: int, as_of: str,
                      audit_table: str | None = None, run_ts: str | None = None) -> list[str]:
    """Drop every ``date_col`` partition before ``as_of - days``, catalog entry and data.

    Exactly the expired partitions are dropped, listed by name in one statement; for a
    managed table Spark deletes their folders.  Returns the dropped partition names.
    """
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    expired = []
    for name in table_partitions(spark, table):
        value = partition_values(name).get(date_col)
        if value and dt.date.fromisoformat(value) < cutoff:
            expired.append(name)
    if expired:
        specs = ", ".join(f"PARTITION ({catalog.partition_spec(partition_values(n))})" for n in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        spark.catalog.refreshTable(table)
    if audit_table:
        catalog.audit(spark, audit_table, "expire", "drop_partitions", table, 0,
                      f"{len(expired)} partitions", run_ts)
    return expired


def inventory_snapshot(spark: SparkSession, database: str, contains: str, run_ts: str) -> DataFrame:
    """One row per table of ``database`` whose name contains ``contains`` (any case):
    location, sorted partitions, rows, data files and ``run_time`` (epoch ms).

    Rows and files come from one scan per table grouped by ``_metadata.file_path``;
    tables that cannot be described are skipped.
    """
    run_time = int(dt.datetime.fromisoformat(run_ts).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    snapshots = []
    for t in spark.catalog.listTables(database):
        if contains.lower() not in t.name.lower() or t.isTemporary:
            continue
        name = f"{database}.{t.name}"
        try:
            location = table_location(spark, name)
            partitions = table_partitions(spark, name)
        except Exception:
            continue
        stats = (spark.table(name).select(F.col("_metadata.file_path").alias("_ll_file"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_ll_file").alias("files")))
        snapshots.append(stats.select(
            F.lit(t.name).alias("table_name"), F.lit(location).alias("location"),
            F.array_sort(F.array(*[F.lit(p) for p in partitions]).cast("array<string>")).alias("partitions"),
            "rows", "files", F.lit(run_time).cast("bigint").alias("run_time")))
    if not snapshots:
        return spark.createDataFrame([], "table_name string, location string, partitions array<string>, "
                                         "rows bigint, files bigint, run_time bigint")
    out = snapshots[0]
    for s in snapshots[1:]:
        out = out.unionByName(s)
    return out
