"""Customers placed in their nation and region, and regions with their nations nested.

The dimension tables share key meanings but not names, so keys are renamed to one
name and joined with ``USING`` (equi-joins on shared names); small dimensions are
broadcast by Spark when their measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sinks.files import write_json_lines
from ..tables import read_table


def _geography(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    nation = read_table(spark, base_dir, "nation").select(
        F.col("n_nationkey").alias("nationkey"), F.col("n_name").alias("nation"),
        F.col("n_regionkey").alias("regionkey"))
    region = read_table(spark, base_dir, "region").select(
        F.col("r_regionkey").alias("regionkey"), F.col("r_name").alias("region"))
    return nation, region


def customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and their total account balance per region and nation.

    A chain of equi-joins on shared key names; customers of unknown nations drop.
    """
    nation, region = _geography(spark, base_dir)
    customers = read_table(spark, base_dir, "customer").select(
        F.col("c_nationkey").alias("nationkey"), "c_acctbal")
    placed = customers.join(nation, ["nationkey"]).join(region, ["regionkey"])
    return placed.groupBy("region", "nation").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("c_acctbal").cast("decimal(18,2)")).cast("decimal(18,2)").alias("acct_balance"))


CUSTOMERS_BY_REGION_SQL = """
SELECT r.r_name AS region, n.n_name AS nation, COUNT(*) AS customers,
       CAST(SUM(CAST(c.c_acctbal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS acct_balance
FROM customer c JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
GROUP BY r.r_name, n.n_name
"""


def regions_with_nations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested document per region holding its nations (sorted by key), written as
    JSON lines to a run-stamped folder and returned as read back."""
    nation, region = _geography(spark, base_dir)
    nested = (region.join(nation, ["regionkey"], "left")
              .groupBy("regionkey", "region")
              .agg(F.sort_array(F.collect_list(F.struct(F.col("nationkey").alias("key"),
                                                        F.col("nation").alias("name")))).alias("nations")))
    folder = f"{(out_dir or scratch_path(spark, 'regions')).rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    write_json_lines(nested, folder)
    back = spark.read.schema("regionkey int, region string, nations array<struct<key:int,name:string>>").json(folder)
    return back.select("regionkey", "region", F.size("nations").alias("n_nations"),
                       F.to_json(F.struct("regionkey", "region", "nations")).alias("json"))
