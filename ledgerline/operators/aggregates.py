"""Grouped aggregates: totals, rates, maxima, collected lists and running sums.

All of them are ``groupBy().agg()`` plans, so Spark aggregates partially inside each
task before the shuffle; a key holding a third of the rows shuffles one partial row per
task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequences import prefix_aggregate


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "total",
               decimal: str | None = "decimal(18,2)", require_value: bool = True) -> DataFrame:
    """Sum ``value`` per key, nulls skipped; optionally in exact decimal arithmetic.

    With ``require_value`` a group whose values are all null is left out.
    """
    v = F.col(value).cast(decimal) if decimal else F.col(value)
    agg = df.groupBy(*keys).agg(F.sum(v).alias(out), F.count(value).alias("_ll_n"))
    if require_value:
        agg = agg.where(F.col("_ll_n") > 0)
    if decimal:
        agg = agg.withColumn(out, F.col(out).cast(decimal))
    return agg.drop("_ll_n")


def flag_rate_by_key(df: DataFrame, keys: Sequence[str], flag: Column | str,
                     count: str = "events", total: str = "applied", mean: str = "mean",
                     percent: str | None = "percent") -> DataFrame:
    """Per key, row count, sum of a 0/1 flag, its mean and percentage."""
    f = F.col(flag) if isinstance(flag, str) else flag
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), F.sum(f).cast("bigint").alias(total))
    cols = {}
    if mean:
        cols[mean] = F.col(total) / F.col(count)
    if percent:
        cols[percent] = F.col(total) * 100.0 / F.col(count)
    return agg.withColumns(cols)


def global_rate(df: DataFrame, condition: Column, count: str = "rows", hits: str = "hits",
                rate: str = "rate") -> DataFrame:
    """One row: the number of rows, those matching ``condition`` and their share."""
    return (df.agg(F.count(F.lit(1)).alias(count),
                   F.count(F.when(condition, 1)).alias(hits))
            .withColumn(rate, F.col(hits) / F.col(count)))


def max_valid_by_key(df: DataFrame, key: str, value: str, quality: str,
                     allow: Sequence[int] | None = None, deny: Sequence[int] | None = None,
                     out: str = "max_value") -> DataFrame:
    """Maximum ``value`` per key over readings whose quality is allowed (or not denied)."""
    ok = F.lit(True)
    if allow is not None:
        ok = ok & F.col(quality).isin(list(allow))
    if deny is not None:
        ok = ok & ~F.col(quality).isin(list(deny))
    return df.groupBy(key).agg(F.max(F.when(ok, F.col(value))).alias(out))


def collect_sorted(df: DataFrame, keys: Sequence[str], value: Column | str, out: str,
                   distinct: bool = False) -> DataFrame:
    """Values per key as an ascending array (a set when ``distinct``).

    The array for a key is built from partial arrays per task; its size is the caller's
    promise (a report of the key's values), not an intermediate.
    """
    v = F.col(value) if isinstance(value, str) else value
    collected = F.collect_set(v) if distinct else F.collect_list(v)
    return df.groupBy(*keys).agg(F.sort_array(collected).alias(out))


def running_sum(df: DataFrame, key: Sequence[str], order: str, value: str, out: str,
                descending: bool = False, distributed: bool = False) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``; peers share their total.

    The default is a window per key, right when each key has few rows (for example one
    row per day).  With ``distributed`` rows are first summed per key and order value,
    the running sum is carried across range partitions (so a key holding a large share
    of the rows is spread over many tasks), and the totals are joined back.
    """
    if not distributed:
        o = F.col(order).desc() if descending else F.col(order).asc()
        w = Window.partitionBy(*key).orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(w))
    per_value = df.groupBy(*key, order).agg(F.sum(value).alias("_ll_v"))
    o = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_first()
    running = prefix_aggregate(per_value, key, [o], F.col("_ll_v"), out, how="sum").drop("_ll_v")
    cond = [df[c].eqNullSafe(running[c]) for c in [*key, order]]
    joined = df.join(running, cond)
    for c in [*key, order]:
        joined = joined.drop(running[c])
    return joined


def tumbling_rate(df: DataFrame, keys: Sequence[str], ts: str, flag: Column | str,
                  width: str = "10 seconds", count: str = "events", total: str = "applied",
                  percent: str = "percent") -> DataFrame:
    """Per key and epoch-aligned ``[start, start + width)`` window: count, flag sum, percent."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return (df.groupBy(*keys, F.window(ts, width).alias("_ll_w"))
            .agg(F.count(F.lit(1)).alias(count), F.sum(f).cast("bigint").alias(total))
            .select(*keys, F.col("_ll_w.start").alias("window_start"),
                    F.col("_ll_w.end").alias("window_end"), count, total,
                    (F.col(total) * 100.0 / F.col(count)).alias(percent)))


def mean_of_window_rates(windowed: DataFrame, keys: Sequence[str], count: str = "events",
                         percent: str = "percent") -> DataFrame:
    """Per key: total events, window count and the unweighted mean of window percentages."""
    return windowed.groupBy(*keys).agg(
        F.sum(count).cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("windows"),
        F.avg(percent).alias("mean_percent"))
