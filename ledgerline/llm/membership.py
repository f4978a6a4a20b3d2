"""Telling the rows that a step may change from those it surely leaves alone.

Most documents of a corpus pass a deduplication untouched.  Comparing them by one bit each first
keeps their texts out of the shuffle that settles the others exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def mark_likely(rows: DataFrame, members: DataFrame, column: str, mark: str = "_likely") -> DataFrame:
    """``rows`` with a boolean ``mark``: false where ``column`` surely is not among that of ``members``.

    Members are entered in a table of 2^25 bits, so what is broadcast never exceeds four
    megabytes.  The more members, the more other rows are marked too; nulls are compared
    like values.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    bits = (members.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
            .withColumn(mark, found).drop("_bucket", "_bits"))
