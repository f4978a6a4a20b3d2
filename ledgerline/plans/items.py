"""Items and their comma-listed category codes joined to the category dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import join_exploded_list
from ..tables import read_table


def item_category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item and listed known category code (repeats kept).

    The dimension is joined by size: Spark broadcasts it when its measured size is under
    the broadcast threshold and shuffles otherwise.
    """
    items = read_table(spark, base_dir, "item_categories")
    codes = read_table(spark, base_dir, "category_codes")
    return join_exploded_list(items, "item_cat", codes, "cat_cd", keep=["item_cd"])


def items_with_category_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item with each listed known category and its description."""
    return item_category_pairs(spark, base_dir).select("item_cd", "cat_cd", "cat_descr")


_PAIRS_SQL = """
WITH e AS (SELECT item_cd, trim(unnest(string_split(item_cat, ','))) AS cat_cd FROM item_categories)
"""

ITEMS_WITH_CATEGORY_NAMES_SQL = _PAIRS_SQL + """
SELECT e.item_cd, e.cat_cd, c.cat_descr FROM e JOIN category_codes c ON c.cat_cd = e.cat_cd
WHERE e.cat_cd <> ''
"""


def items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of (item, listed code) pairs per used category."""
    pairs = item_category_pairs(spark, base_dir)
    return pairs.groupBy("cat_cd", "cat_descr").agg(F.count(F.lit(1)).alias("items"))


ITEMS_PER_CATEGORY_SQL = _PAIRS_SQL + """
SELECT e.cat_cd, c.cat_descr, COUNT(*) AS items
FROM e JOIN category_codes c ON c.cat_cd = e.cat_cd WHERE e.cat_cd <> ''
GROUP BY e.cat_cd, c.cat_descr
"""
