"""CSV and delimited-text readers.

Parsing, typing and validation are Spark built-ins (the CSV data source, ``split``,
``from_csv``, ``try_cast``), so files are split across tasks and nothing is parsed in
Python.  Text files are read with ``\\n`` as the only line separator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_fields, unquote


def _all_strings(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Physical lines of text files (``line``), split on ``\\n`` only."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def scan_csv(spark: SparkSession, path: str | Sequence[str], names: Sequence[str], sep: str = ",",
             header: bool = False) -> DataFrame:
    """CSV as all-text columns named by position.

    Quotes protect separators; blank lines are skipped; extra fields are ignored and
    missing ones are null; an empty field is null.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.schema(_all_strings(names)).option("sep", sep).option("header", header)
            .option("escape", '"').option("lineSep", "\n").option("mode", "PERMISSIVE").csv(paths))


def typed_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Retype text columns; an empty (or quoted empty) or unconvertible field is null."""
    def conv(name: str, dtype: str) -> Column:
        text = F.when(F.col(name) != "", F.col(name))
        return text if dtype == "string" else text.try_cast(dtype)

    return df.select(*[conv(n, t).alias(n) for n, t in types.items()])


def scan_csv_typed(spark: SparkSession, path: str | Sequence[str], types: Mapping[str, str],
                   sep: str = ",", header: bool = False) -> DataFrame:
    """CSV with declared column types; a bad or empty field becomes null and the row stays."""
    raw = scan_csv(spark, path, list(types), sep, header)
    return typed_columns(raw, types)


def scan_csv_strict(spark: SparkSession, path: str | Sequence[str], types: Mapping[str, str],
                    sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into rows that fit the schema exactly and the discarded rest.

    A line is kept only with exactly ``len(types)`` fields that all convert; a header
    (repeated or not) never converts and is discarded.  Validation looks at every
    field, so what is kept does not depend on the columns selected later.  Returns
    ``(kept, discarded)``; ``discarded`` holds the raw lines.
    """
    lines = read_lines(spark, path).withColumn("_ll_f", split_fields("line", sep))
    names = list(types)
    converted = {n: F.col("_ll_f")[i].try_cast(t) for i, (n, t) in enumerate(types.items())}
    ok = F.size("_ll_f") == len(names)
    for c in converted.values():
        ok = ok & c.isNotNull()
    checked = lines.withColumn("_ll_ok", F.coalesce(ok, F.lit(False)))
    kept = checked.where("_ll_ok").select(*[c.alias(n) for n, c in converted.items()])
    discarded = checked.where(~F.col("_ll_ok")).select("line")
    return kept, discarded


def scan_delimited_text(spark: SparkSession, path: str | Sequence[str], types: Mapping[str, str],
                        sep: str = "\t", strip_quotes: bool = True) -> DataFrame:
    """Delimited text without quote handling: blank lines skipped, one pair of enclosing
    quotes removed from each field, fields typed by position (null when not convertible)."""
    lines = read_lines(spark, path).where(F.trim("line") != "")
    fields = lines.select(split_fields("line", sep).alias("_ll_f"))
    cols = []
    for i, (name, dtype) in enumerate(types.items()):
        field = F.col("_ll_f")[i]
        if strip_quotes:
            field = unquote(field)
        cols.append((field if dtype == "string" else field.try_cast(dtype)).alias(name))
    return fields.select(*cols)


def scan_wrapped_csv(spark: SparkSession, path: str | Sequence[str], types: Mapping[str, str],
                     sep: str = ";", header_prefix: str | None = None) -> DataFrame:
    """Lines that are wholly quoted with doubled inner quotes, parsed as quoted CSV inside.

    Lines starting with ``header_prefix`` are dropped.  The outer quotes are removed,
    doubled quotes become single, and the result is parsed with ``from_csv``.
    """
    lines = read_lines(spark, path).where(F.trim("line") != "")
    if header_prefix:
        lines = lines.where(~F.col("line").startswith(header_prefix))
    inner = F.regexp_replace(unquote("line"), '""', '"')
    parsed = lines.select(F.from_csv(inner, _all_strings(types), {"sep": sep}).alias("_ll_r"))
    text = parsed.select(*[F.col(f"_ll_r.`{n}`").alias(n) for n in types])
    return typed_columns(text, types)


def sql_over_path(spark: SparkSession, fmt: str, path: str, query: str) -> DataFrame:
    """Run SQL over files with no table definition; ``{src}`` in ``query`` names them."""
    return spark.sql(query.format(src=f"{fmt}.`{path}`"))


def field_count_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Physical lines with their file name, for record-width profiling."""
    return read_lines(spark, path).select(F.col("_metadata.file_name").alias("file_name"), "line")
