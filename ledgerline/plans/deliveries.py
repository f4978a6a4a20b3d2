"""Reports on ordered lines and when they were shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intervals import count_contained, valid_intervals
from ..session import ensure_rdd_checkpoint_dir, use_utc
from ..tables import read_table


def overtaken_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that kept waiting while later orders for the same part were shipped first, with how many did."""
    use_utc(spark)
    orders = read_table(spark, base_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"),
                                                          F.col("o_orderdate").cast("timestamp").alias("o_orderdate"))
    lines = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey",
                                                           F.col("l_shipdate").cast("timestamp").alias("l_shipdate"))
    ensure_rdd_checkpoint_dir(spark)
    waits = valid_intervals(lines.join(orders, "l_orderkey"), "l_partkey", "o_orderdate", "l_shipdate").checkpoint()
    overtaken = count_contained(waits, "l_partkey", "o_orderdate", "l_shipdate", "overtaken_by").where("overtaken_by > 0")
    return (waits.join(overtaken, ["l_partkey", "o_orderdate", "l_shipdate"])
            .select("l_orderkey", "l_linenumber", "l_partkey", "o_orderdate", "l_shipdate", "overtaken_by"))


OVERTAKEN_ORDER_LINES_SQL = """
WITH w AS (SELECT l_orderkey, l_linenumber, l_partkey, o_orderdate, l_shipdate FROM lineitem JOIN orders ON o_orderkey = l_orderkey
           WHERE l_partkey IS NOT NULL AND l_shipdate >= o_orderdate),
c AS (SELECT x.l_partkey, x.o_orderdate, x.l_shipdate, COUNT(*) AS overtaken_by FROM (SELECT DISTINCT l_partkey, o_orderdate, l_shipdate FROM w) x
      JOIN w y ON y.l_partkey = x.l_partkey AND y.o_orderdate > x.o_orderdate AND y.l_shipdate < x.l_shipdate GROUP BY ALL)
SELECT w.*, overtaken_by FROM w JOIN c USING (l_partkey, o_orderdate, l_shipdate)
"""
