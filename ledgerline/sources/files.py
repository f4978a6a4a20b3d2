"""Whole-file views of a folder: file listings with line counts, whole-file records,
and one-column lists tagged with the name of the file they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_index


def _file_name() -> F.Column:
    # _metadata.file_name is percent-encoded; '+' is protected before decoding.
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Names of the plain files in ``directory`` (metadata only, bounded by the file count)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.isFile() and not s.getPath().getName().startswith(("_", ".")))


def file_line_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Files numbered 1..n by name, each with its physical line count (blank lines count).

    Lines are counted by a grouped count over a split read, so a large file is counted
    by many tasks; zero-byte files appear with 0 lines.
    """
    lines = (spark.read.option("lineSep", "\n").text(directory)
             .select(_file_name().alias("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    names = spark.createDataFrame([(n,) for n in list_files(spark, directory)], "file_name string")
    listed = names.join(lines, "file_name", "left").select(
        "file_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    indexed = global_index(listed, [F.col("file_name").asc()], name="file_index")
    return indexed.select("file_index", "file_name", "lines")


def scan_whole_files(spark: SparkSession, directory: str, as_lines: bool = False) -> DataFrame:
    """One record per file (``file_name``, ``content``), or its numbered lines.

    With ``as_lines`` each file is exploded back into ``line_no`` (1-based) and ``line``
    without terminators; a final newline does not add an empty line.
    """
    files = (spark.read.text(directory, wholetext=True)
             .select(_file_name().alias("file_name"), F.col("value").alias("content")))
    if not as_lines:
        return files
    body = F.regexp_replace("content", r"\n\z", "")
    exploded = files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("_ll_pos", "line"),
                            F.length("content").alias("_ll_len"))
    return (exploded.where(F.col("_ll_len") > 0)
            .select("file_name", (F.col("_ll_pos") + 1).cast("int").alias("line_no"), "line"))


def scan_lines_with_filename(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """One-column lists (for example gzip member files), each row tagged with its file's
    base name.  A file named ``*.gz`` is unpacked; it cannot be split and is read by one task."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias(column), _file_name().alias("file_name")))
