"""Projections, filters and joins as DataFrame -> DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    rename: Mapping[str, str] | None = None,
                    casts: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), rename, then retype; a failed cast gives null."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if casts:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})
    return out


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition (a conjunction pushed to the scan when possible)."""
    out = df
    for cond in conditions:
        out = out.where(cond)
    return out


def replace_when(df: DataFrame, column: str, condition: Column, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``condition`` holds."""
    lit = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(condition, lit).otherwise(F.col(column)))


def stamp_run(df: DataFrame, run_ts: str, process_ts: str = "process_ts",
              create_ts: str = "create_ts", process_date: str | None = "process_date"
              ) -> DataFrame:
    """Add one constant run timestamp (UTC) as process and create time, and its date."""
    ts = F.lit(run_ts).cast("timestamp")
    cols = {process_ts: ts, create_ts: ts}
    if process_date:
        cols[process_date] = F.to_date(ts)
    return df.withColumns(cols)


def filter_latest(df: DataFrame, column: str) -> DataFrame:
    """All rows holding the greatest non-null ``column`` value, ties kept.

    The maximum is a one-row aggregate (partial per task, then final), joined back as a
    broadcast of exactly one row.
    """
    top = df.agg(F.max(column).alias("_ll_max"))
    return df.join(F.broadcast(top), F.col(column) == F.col("_ll_max")).drop("_ll_max")


def filter_recent(df: DataFrame, day: Column, as_of: str, days: int) -> DataFrame:
    """Rows whose calendar-day age ``as_of - day`` is below ``days``; future rows pass.

    Expressed as ``day > as_of - days`` so the bound is a constant the optimizer folds.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return df.where(day > cutoff)


def join_anti(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (null keys never match)."""
    keys = right.select(F.col(right_key).alias("_ll_k")).where(F.col("_ll_k").isNotNull())
    return left.join(keys, left[left_key] == keys["_ll_k"], "left_anti")


def explode_code_list(df: DataFrame, list_col: str, sep: str = ",", out: str = "code",
                      trim: bool = True) -> DataFrame:
    """One row per element of a delimited code list; empty codes and null lists drop."""
    piece = F.trim(F.col("_ll_piece")) if trim else F.col("_ll_piece")
    return (df.withColumn("_ll_piece", F.explode(F.split(F.col(list_col), rf"\Q{sep}\E")))
            .withColumn(out, piece).drop("_ll_piece")
            .where(F.col(out) != ""))


def join_exploded_list(df: DataFrame, list_col: str, dim: DataFrame, dim_key: str,
                       sep: str = ",", keep: Sequence[str] | None = None) -> DataFrame:
    """Explode a delimited code list and inner-join the codes to a dimension."""
    exploded = explode_code_list(df, list_col, sep, out=dim_key)
    if keep is not None:
        exploded = exploded.select(*keep, dim_key)
    return exploded.join(dim, dim_key)


def map_columns(df: DataFrame, columns: Sequence[str], fn) -> DataFrame:
    """Apply one column function to many columns in a single projection.

    ``fn`` maps a Column to a Column; built-in expressions keep the work in generated
    code.  Wrap opaque Python in a ``pandas_udf`` before passing it, never a row UDF.
    """
    return df.withColumns({c: fn(F.col(c)) for c in columns})
