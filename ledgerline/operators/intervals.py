"""Closed intervals per key: merged busy periods, period labels, open-interval counts, and
which intervals hold which others.

All but the join, and counts within keys of few intervals, are built on distributed running aggregates (:mod:`.sequences`) instead of a
per-key window or a range self-join, so a key with a third of the intervals is spread
over many tasks and no pair of intervals is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir
from .ranking import global_index
from .sequences import _MID, _PART, prefix_aggregate, range_tagged

BROADCAST_ROWS = 10_000  # a table of more rows is not sent to all tasks


def valid_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Drop intervals with a null key or bound, or with ``end`` before ``start``."""
    return df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                    & (F.col(end) >= F.col(start)))


def label_periods(df: DataFrame, key: str, start: str, end: str,
                  out: str = "period_start") -> DataFrame:
    """Add the start of the merged period holding each interval.

    In ``(key, start, end)`` order an interval opens a new period when its start is
    strictly above the greatest end seen before it; touching intervals therefore merge.
    The labelled rows are checkpointed, since callers read them more than once.
    """
    tagged = range_tagged(df, [F.col(key).asc(), F.col(start).asc(), F.col(end).asc()])
    tagged = prefix_aggregate(tagged, [key], [], F.col(end), "_ll_prev_end", how="max",
                              inclusive=False, tagged=True)
    # Each pass reads its input twice (slice-local values and slice totals); freezing
    # the first pass keeps the second from recomputing it in both branches.
    tagged = tagged.checkpoint(eager=True)
    opens = F.col("_ll_prev_end").isNull() | (F.col(start) > F.col("_ll_prev_end"))
    tagged = prefix_aggregate(tagged, [key], [], F.when(opens, F.col(start)), out, how="max",
                              inclusive=True, tagged=True)
    return tagged.drop("_ll_prev_end", _MID, _PART).checkpoint(eager=True)


def interval_merge(df: DataFrame, key: str, start: str, end: str,
                   count: str = "spans") -> DataFrame:
    """One row per merged period: key, start, end and the number of intervals in it."""
    labelled = label_periods(valid_intervals(df, key, start, end), key, start, end)
    return (labelled.groupBy(key, "period_start")
            .agg(F.max(end).alias(end), F.count(F.lit(1)).alias(count))
            .withColumnRenamed("period_start", start)
            .select(key, start, end, count))


def interval_group_ids(df: DataFrame, key: str, start: str, end: str,
                       out: str = "group_id") -> DataFrame:
    """Each interval with the id of its merged period; ids run 1..m over ``(key, start)``."""
    labelled = label_periods(valid_intervals(df, key, start, end), key, start, end)
    periods = labelled.select(key, "period_start").distinct()
    numbered = global_index(periods, [F.col(key).asc(), F.col("period_start").asc()], name=out)
    return labelled.join(numbered, [key, "period_start"]).drop("period_start")


def interval_concurrency(df: DataFrame, key: str, start: str, end: str,
                         point: str = "point", out: str = "open") -> DataFrame:
    """Per key and distinct endpoint: intervals started at or before it minus those ended.

    Endpoints are netted per point first (+1 per start, -1 per end), then summed along
    the points of the key.
    """
    iv = valid_intervals(df, key, start, end)
    events = (iv.select(key, F.col(start).alias(point), F.lit(1).alias("_ll_d"))
              .unionByName(iv.select(key, F.col(end).alias(point), F.lit(-1).alias("_ll_d"))))
    net = events.groupBy(key, point).agg(F.sum("_ll_d").alias("_ll_net"))
    running = prefix_aggregate(net, [key], [F.col(point).asc()], F.col("_ll_net"), out,
                               how="sum", inclusive=True)
    return running.select(key, point, F.col(out).cast("bigint").alias(out))


def _number(df: DataFrame, column: str) -> F.Column:
    """A bound as a whole number, in the order of the bounds."""
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.unix_date(column)
    return F.unix_micros(F.col(column).cast("timestamp")) if kind.startswith("timestamp") else F.col(column).cast("bigint")


def join_containing(inner: DataFrame, outer: DataFrame, inner_bounds: tuple[str, str], outer_bounds: tuple[str, str],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Each row of ``inner`` with every row of ``outer`` whose interval holds it, bounds included.

    Both tables may be large and overlap themselves.  Each outer interval goes into time bins of
    the least width, a power of two, that is above its length; that is two bins at most, however long it
    is.  An inner row looks into the bin that its start falls in, once for each width in use, and
    the pairs that meet are tested exactly.  Bounds are dates, timestamps or whole numbers, and ``keys`` must be
    equal too.  Rows with a null bound or key, or that end before they start, match nothing.
    """
    (i_start, i_end), (o_start, o_end) = inner_bounds, outer_bounds
    outer = (outer.withColumns({"_ll_from": _number(outer, o_start).cast("bigint"), "_ll_to": _number(outer, o_end).cast("bigint")})
             .where("_ll_from <= _ll_to").withColumn("_ll_width", F.length(F.bin(F.col("_ll_to") - F.col("_ll_from")))))
    widths = sorted(r[0] for r in outer.select("_ll_width").distinct().collect())  # 64 at most
    bins = F.expr("sequence(shiftright(_ll_from, _ll_width), shiftright(_ll_to, _ll_width))")
    binned = outer.withColumn("_ll_bin", F.explode(bins))
    inner = (inner.withColumns({"_ll_start": _number(inner, i_start).cast("bigint"), "_ll_end": _number(inner, i_end).cast("bigint")})
             .where("_ll_start <= _ll_end")
             .withColumn("_ll_width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
             .withColumn("_ll_bin", F.expr("shiftright(_ll_start, _ll_width)")))
    joined = inner.join(binned, [*keys, "_ll_width", "_ll_bin"]).where("_ll_from <= _ll_start and _ll_end <= _ll_to")
    return joined.drop("_ll_from", "_ll_to", "_ll_start", "_ll_end", "_ll_width", "_ll_bin")


def _compared(rows: DataFrame, key: str, start: str, end: str, out: str) -> DataFrame:
    """Counts of contained intervals by comparing all of a key.

    Each interval also meets itself, so that those holding no other stay.  Both sides of the join have the same
    columns, so Spark shuffles the intervals once for both.
    """
    outer, inner = rows.alias("outer"), rows.alias("inner")
    of = lambda side, column: F.col(f"{side}.{column}")
    inside = (of("inner", start) > of("outer", start)) & (of("inner", end) < of("outer", end))
    itself = (of("inner", start) == of("outer", start)) & (of("inner", end) == of("outer", end))
    pairs = outer.join(inner, (of("outer", key) == of("inner", key)) & (inside | itself))
    return (pairs.groupBy(*(of("outer", c) for c in (key, start, end, "_ll_n")))
            .agg(F.sum(F.when(inside, of("inner", "_ll_n")).otherwise(0)).alias(out)).drop("_ll_n"))


def count_contained(df: DataFrame, key: str, start: str, end: str, out: str = "contained",
                    crowd: int = 1000) -> DataFrame:
    """Per distinct interval, how many intervals of its key begin after and end before it; repeats count.

    ``df`` is read twice or more.  Within a key of at most ``crowd`` intervals they are compared with each other, which
    shuffles each of them twice.  In larger keys no two intervals are compared.  The starts of a key are numbered.  All numbers above a given one make up
    few blocks whose sizes are powers of two; in each block a running count along the ends tells how many end
    earlier.  An interval is in at most one block per size, so the work grows with n log n.
    """
    rows = valid_intervals(df, key, start, end).select(key, start, end)
    different = lambda some: some.groupBy(key, start, end).agg(F.count(F.lit(1)).alias("_ll_n"))
    ensure_rdd_checkpoint_dir(df.sparkSession)
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_ll_held")).where(F.col("_ll_held") > crowd).select(key).checkpoint()
    found = large.count()
    if not found:
        return _compared(different(rows), key, start, end, out)
    if found <= BROADCAST_ROWS:
        large = F.broadcast(large)
    compared = _compared(different(rows.join(large, key, "left_anti")), key, start, end, out)
    rows = different(rows.join(large, key, "left_semi")).checkpoint()
    starts = global_index(rows.select(key, start).distinct(), [F.col(key), F.col(start)], name="_ll_p").checkpoint()
    ends = starts.groupBy(key).agg(F.min("_ll_p").alias("_ll_low"), F.max("_ll_p").alias("_ll_high"))
    placed = rows.join(starts, [key, start]).join(ends, key)
    block = "shiftright(_ll_p, size)"
    held = placed.withColumn("_ll_size", F.explode(F.expr(
        f"filter(sequence(0, 60), size -> {block} % 2 = 1 and shiftleft({block}, size) > _ll_low)")))
    asked = placed.withColumn("_ll_size", F.explode(F.expr(
        f"filter(sequence(0, 60), size -> {block} % 2 = 0 and shiftleft({block} + 1, size) <= _ll_high)")))
    own = F.expr("shiftright(_ll_p, _ll_size)")
    events = (held.select(key, start, end, "_ll_size", own.alias("_ll_block"), F.col("_ll_n").alias("_ll_add"), F.lit(1).alias("_ll_kind"))
              .unionByName(asked.select(key, start, end, "_ll_size", (own + 1).alias("_ll_block"), F.lit(0).cast("bigint").alias("_ll_add"),
                                        F.lit(0).alias("_ll_kind"))))
    counted = prefix_aggregate(events, [key, "_ll_size", "_ll_block"], [end, "_ll_kind"], F.col("_ll_add"), out)
    found = counted.where("_ll_kind = 0").groupBy(key, start, end).agg(F.sum(out).cast("bigint").alias(out))
    return rows.drop("_ll_n").join(found, [key, start, end], "left").na.fill(0, [out]).unionByName(compared)
