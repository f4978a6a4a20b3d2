"""Running aggregates along a sort order, spread over many tasks even for one hot key.

``Window.partitionBy(key).orderBy(...)`` computes a running sum or maximum in one task
per key, so a key holding a third of the table becomes one straggler.  Sums and maxima
are associative, so the running value can instead be computed per range partition and
corrected with a carry from the earlier partitions of the same key:

1. range-partition rows on ``(key, order)``; equal keys may span several partitions,
2. compute the running value inside each ``(key, partition)`` slice,
3. aggregate each slice once and run the aggregate over earlier slices of the key,
4. combine the slice-local value with that carry.

The slice table has at most (keys + partitions) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir

_MID = "_ll_mid"
_PART = "_ll_part"
_VAL = "_ll_val"


def range_tagged(df: DataFrame, sort_cols: Sequence[Column], partitions: int | None = None
                 ) -> DataFrame:
    """Range-partition and sort ``df``, tag each row's partition and local order, freeze it.

    The reliable checkpoint fixes partition membership, so every later step (and any
    recomputation after a lost executor) sees the same slices.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    tagged = (ranged.sortWithinPartitions(*sort_cols)
              .withColumn(_MID, F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    return tagged.withColumn(_PART, F.shiftright(F.col(_MID), 33))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    out = left.join(right, cond)
    for k in keys:
        out = out.drop(right[k])
    return out


def prefix_aggregate(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                     value: Column, out: str, how: str = "sum", inclusive: bool = True,
                     partitions: int | None = None, tagged: bool = False) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per ``key`` along ``order``.

    With ``inclusive`` the current row counts; otherwise only rows before it.  As in SQL,
    a running sum or maximum over no non-null value is null.  Rows with equal
    ``(key, order)`` are taken in one fixed order.  Pass ``tagged=True`` when ``df`` is
    already the output of :func:`range_tagged` on ``(key, order)``.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = df.withColumn(_VAL, value)
    if not tagged:
        base = range_tagged(base, [*(F.col(k).asc() for k in key), *order_cols], partitions)
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*key, _PART).orderBy(_MID).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_ll_local", agg(_VAL).over(w_local))
    slices = base.groupBy(*key, _PART).agg(agg(_VAL).alias("_ll_slice"))
    w_carry = Window.partitionBy(*key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select(*key, _PART, agg("_ll_slice").over(w_carry).alias("_ll_carry"))
    joined = _null_safe_join(local, carry, [*key, _PART])
    if how == "sum":
        both_null = F.col("_ll_local").isNull() & F.col("_ll_carry").isNull()
        combined = F.when(~both_null, F.coalesce(F.col("_ll_local"), F.lit(0))
                          + F.coalesce(F.col("_ll_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_ll_local"), F.col("_ll_carry"))
    result = joined.withColumn(out, combined).drop("_ll_local", "_ll_carry", _VAL)
    return result if tagged else result.drop(_MID, _PART)
