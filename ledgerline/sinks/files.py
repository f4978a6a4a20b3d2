"""File sinks: JSON lines, text, partitioned CSV, single named reports and one file per key.

Data is always written by executors.  The driver only lists and renames files, a
metadata step whose cost grows with the number of output files, not with their size.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


RENAMES = 32  # files renamed at the same time
LISTED = 100  # folders listed in one call


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _part(spark: SparkSession, array, kind, begin: int = 0, end: int | None = None):
    """A part of a Java array as an array of ``kind``."""
    size = (len(array) if end is None else min(end, len(array))) - begin
    part = spark.sparkContext._gateway.new_array(kind, size)
    spark._jvm.java.lang.System.arraycopy(array, begin, part, 0, size)
    return part


def _as_text(spark: SparkSession, paths) -> list[str]:
    """An array of Hadoop paths as text, in a few calls instead of several for each path."""
    jvm = spark._jvm
    paths = jvm.java.util.Arrays.asList(_part(spark, paths, jvm.java.lang.Object))
    joined = jvm.org.apache.hadoop.util.StringUtils.join("\0", paths)
    return joined.split("\0") if joined else []


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Nested rows as JSON lines; null fields are left out of each line."""
    df.write.mode(mode).json(path)


# Spaces around a value are part of it, and quotes within it are doubled; the CSV writer does
# neither unless told so.
CSV_VALUES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def write_text(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One text line per row from a string column."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def write_csv_partitioned(df: DataFrame, path: str, partition_cols: list[str], sep: str = "|",
                          header: bool = True, mode: str = "append") -> None:
    """CSV with a header under ``col=value`` folders, appended by default.

    A rebalance on the partition columns gives each folder few files, while adaptive
    execution splits a partition holding a large share of the rows.
    """
    (df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols)
     .option("header", header).option("sep", sep).options(**CSV_VALUES).csv(path))


def write_named_csv(df: DataFrame, directory: str, file_name: str, header: bool = True,
                    sep: str = ",") -> str:
    """A small report as exactly one CSV file named ``file_name`` in ``directory``.

    Meant for reports whose size is bounded by their grouping (files, requests), not
    for bulk data: the report is gathered into one task to produce one file.
    """
    spark = df.sparkSession
    staging = f"{directory.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (df.repartition(1).write.mode("errorifexists").option("maxRecordsPerFile", 0)
     .option("header", header).option("sep", sep).options(**CSV_VALUES).csv(staging))
    fs, staging_path = _hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"expected one part file for {file_name!r}, found {len(parts)}")
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{directory.rstrip('/')}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(target.toString())
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    fs.delete(staging_path, True)
    return target.toString()


def read_named_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read back a report written by :func:`write_named_csv` with its column types."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"')
            .csv(path))


def write_file_per_key(df: DataFrame, name_col: str, body_col: str, directory: str,
                       order_col: str | None = None, compression: str = "none") -> list[str]:
    """Write each key's rows as one file named by the key, lines in ``order_col`` order.

    Rows are shuffled by key so each key is written by one task (a file is one
    sequential object), then the per-key part files are renamed, many at a time.  Bodies never
    pass through the driver; the returned list holds only the file names.  A failed write leaves no
    file under its final name.
    """
    spark = df.sparkSession
    staging = f"{directory.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    rows = df.select(F.col(name_col).alias("_ll_name"), F.col(body_col).cast("string").alias("_ll_body"),
                     *( [F.col(order_col).alias("_ll_order")] if order_col else []))
    rows = rows.where(F.col("_ll_name").isNotNull()).repartition("_ll_name")
    sort_cols = ["_ll_name", "_ll_order"] if order_col else ["_ll_name"]
    (rows.sortWithinPartitions(*sort_cols).select("_ll_name", "_ll_body")
     .write.mode("errorifexists").option("maxRecordsPerFile", 0).option("compression", compression)
     .partitionBy("_ll_name").text(staging))
    fs, staging_path = _hadoop_path(spark, staging)
    file_util, path_class = spark._jvm.org.apache.hadoop.fs.FileUtil, spark._jvm.org.apache.hadoop.fs.Path
    target = staging_path.getParent()
    taken = {path.rpartition("/")[2] for path in _as_text(spark, file_util.stat2Paths(fs.listStatus(target)))}
    folders = file_util.stat2Paths(fs.listStatus(staging_path))

    def publish(begin: int) -> list[str]:
        own = _part(spark, folders, path_class, begin, begin + LISTED)
        keys = [f.rpartition("/")[2] for f in _as_text(spark, own)]
        parts = {key: [] for key in keys if key.startswith("_ll_name=")}
        for path in _as_text(spark, file_util.stat2Paths(fs.listStatus(own))):
            folder, _, part = path.rpartition("/")
            if part.startswith("part-"):
                parts[folder.rpartition("/")[2]].append(path)
        names = []
        for key, found in parts.items():
            name = unquote(key[len("_ll_name="):])
            if len(found) != 1:
                raise RuntimeError(f"expected one part file for key {name!r}, found {len(found)}")
            if name in taken:
                raise FileExistsError(f"{directory.rstrip('/')}/{name}")
            fs.rename(path_class(found[0]), path_class(f"{directory.rstrip('/')}/{name}"))
            names.append(name)
        return names

    with ThreadPoolExecutor(RENAMES) as pool:
        names = sorted(name for own in pool.map(publish, range(0, len(folders), LISTED)) for name in own)
    fs.delete(staging_path, True)
    return names


def write_lines_file(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a short list of lines (a manifest) as one new file."""
    fs, target = _hadoop_path(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in lines), "utf-8"))
    finally:
        out.close()
