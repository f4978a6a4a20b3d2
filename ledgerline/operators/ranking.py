"""Rankings, positions and top-k over whole tables.

An ordered window with no ``partitionBy`` sends the whole table to one task.  The
functions here avoid that: rows are range-partitioned on the sort key, numbered inside
each partition, and shifted by the number of rows in earlier partitions.  The offset
table has one row per partition, so its size is bounded by the partition count and it
is safe to broadcast.

Ranks with ties (``rank``/``dense_rank``) are derived from positions by aggregating per
distinct value, so a value shared by a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir

_MID = "_ll_mid"
_PART = "_ll_part"
_OFF = "_ll_off"


def _as_sort(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_index(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                 partitions: int | None = None) -> DataFrame:
    """Add a gap-free 1-based position of each row in the total order ``order``.

    Rows with equal sort keys receive distinct, consecutive positions in an unspecified
    order; add a unique tiebreak column to ``order`` for a repeatable result.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    sort_cols = [_as_sort(c) for c in order]
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    tagged = (ranged
              .sortWithinPartitions(*sort_cols)
              .withColumn(_MID, F.monotonically_increasing_id()))
    # Freeze partition membership and local order: the counts and the numbering below
    # must see the same partitions, also after a lost executor recomputes a stage.
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col(_MID), 33)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_ll_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_ll_n").over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PART), 33)
    return (tagged.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFF) + local + 1).cast("bigint"))
            .drop(_MID, _PART, _OFF))


def rank_by_value(df: DataFrame, value: str, descending: bool = True,
                  tiebreak: Sequence[str] = (), rank: str | None = "rank",
                  dense: str | None = "dense_rank", row_number: str | None = "row_number"
                  ) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` of ``value`` over the whole table.

    ``row_number`` orders ties by ``tiebreak``.  ``rank`` is the first position of the
    row's value; ``dense_rank`` is the position of the value among distinct values.
    Null values sort last.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    positioned = global_index(df, [key, *[F.col(t).asc_nulls_last() for t in tiebreak]],
                              name="_ll_pos")
    per_value = positioned.groupBy(value).agg(F.min("_ll_pos").alias("_ll_first"))
    per_value = global_index(per_value, [key], name="_ll_dense")
    out = positioned.join(per_value, positioned[value].eqNullSafe(per_value[value])).drop(per_value[value])
    cols = {}
    if rank:
        cols[rank] = F.col("_ll_first").cast("int")
    if dense:
        cols[dense] = F.col("_ll_dense").cast("int")
    if row_number:
        cols[row_number] = F.col("_ll_pos").cast("int")
    return out.withColumns(cols).drop("_ll_pos", "_ll_first", "_ll_dense")


def dense_rank_of_value(df: DataFrame, value: str, descending: bool = True,
                        name: str = "dense_rank") -> DataFrame:
    """Add the dense rank of ``value`` among the table's distinct values.

    The input is read twice (its distinct values, then the join back), so it is
    checkpointed first rather than computed twice.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct = global_index(df.select(value).distinct(), [key], name=name)
    out = df.join(distinct, df[value].eqNullSafe(distinct[value])).drop(distinct[value])
    return out.withColumn(name, F.col(name).cast("int"))


def top_n_numbered(df: DataFrame, order: Sequence[str | Column], n: int,
                   name: str = "rn") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n.

    Plans as a bounded top-k (each task keeps ``n`` rows), then numbers at most ``n``
    rows, so no task ever holds more than ``n`` rows per input partition.
    """
    sort_cols = [_as_sort(c) for c in order]
    top = df.orderBy(*sort_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    n: int, rank: str = "rnk", dense: str = "dense", row_number: str = "rn",
                    rank_order: Sequence[str | Column] | None = None) -> DataFrame:
    """Per group, ``rank``, ``dense_rank`` and ``row_number`` cut at ``row_number <= n``.

    ``order`` is the full order for ``row_number`` (ties broken); ``rank_order`` the
    order that defines ties for rank and dense rank (defaults to ``order``).  Spark plans
    the filter as a per-group limit ahead of the shuffle.
    """
    w_rn = Window.partitionBy(*group).orderBy(*[_as_sort(c) for c in order])
    w_rank = Window.partitionBy(*group).orderBy(*[_as_sort(c) for c in (rank_order or order)])
    return (df.withColumn(row_number, F.row_number().over(w_rn).cast("int"))
            .where(F.col(row_number) <= n)
            .withColumn(rank, F.rank().over(w_rank).cast("int"))
            .withColumn(dense, F.dense_rank().over(w_rank).cast("int")))


def top_distinct_values(df: DataFrame, value: str, k: int, descending: bool = True,
                        name: str = "dense") -> DataFrame:
    """Every row whose ``value`` is among the ``k`` highest (or lowest) distinct values.

    The ``k`` kept values are found with a bounded top-k over distinct values; the
    ``k``-row table is then broadcast, a size fixed by ``k``.
    """
    key = F.col(value).desc() if descending else F.col(value).asc()
    kept = (df.select(value).where(F.col(value).isNotNull()).distinct()
            .orderBy(key).limit(k))
    kept = kept.withColumn(name, F.row_number().over(Window.orderBy(key)).cast("int"))
    return df.join(F.broadcast(kept), value)
