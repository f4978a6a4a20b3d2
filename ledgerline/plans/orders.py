"""Order reports over ``shop_orders`` and ``order_items``.

Item rows are reduced to one total per order before they meet the order table, so the
join shuffles one row per order instead of one per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import collect_sorted, running_sum, sum_by_key
from ..operators.ranking import global_index, top_n_numbered
from ..operators.relational import filter_latest, join_anti, map_columns
from ..session import scratch_path, use_utc
from ..sinks.files import write_named_csv
from ..tables import read_table


def order_totals(items: DataFrame, orders: DataFrame, require_value: bool = True) -> DataFrame:
    """Orders joined to their item total (decimal(18,2)); items of unknown orders drop."""
    totals = sum_by_key(items, ["order_item_order_id"], "order_item_subtotal", out="total",
                        require_value=require_value)
    return orders.join(totals, orders.order_id == totals.order_item_order_id).drop("order_item_order_id")


def top_orders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest order totals, numbered by total descending, then order id.

    Totals of known orders are ranked before any order text is fetched: a semi join on
    the order key keeps items of known orders, a bounded top-k picks ``n`` totals, and
    only those ``n`` rows (a broadcast of fixed size) meet the order table for date and
    status.
    """
    orders = read_table(spark, base_dir, "shop_orders")
    items = read_table(spark, base_dir, "order_items")
    totals = sum_by_key(items, ["order_item_order_id"], "order_item_subtotal", out="total")
    known = totals.join(orders.select("order_id"), totals.order_item_order_id == orders.order_id, "left_semi")
    top = top_n_numbered(known.withColumnRenamed("order_item_order_id", "order_id"),
                         [F.col("total").desc(), F.col("order_id").asc()], n)
    return (orders.join(F.broadcast(top), "order_id")
            .select("rn", "order_id", "order_date", "order_status", "total"))


TOP_ORDER_TOTALS_SQL = """
SELECT CAST(rn AS INTEGER) AS rn, order_id, order_date, order_status, total FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY t.total DESC, o.order_id) AS rn,
         o.order_id, o.order_date, o.order_status, t.total
  FROM (SELECT order_item_order_id AS order_id,
               CAST(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
        FROM order_items GROUP BY order_item_order_id
        HAVING COUNT(order_item_subtotal) > 0) t
  JOIN shop_orders o ON o.order_id = t.order_id) s
WHERE rn <= 10
"""


def order_totals_over(spark: SparkSession, base_dir: str, threshold: float = 1000) -> DataFrame:
    """Orders whose item total is strictly above ``threshold``."""
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "order_status")
    items = read_table(spark, base_dir, "order_items")
    return (order_totals(items, orders)
            .where(F.col("total") > F.lit(threshold).cast("decimal(18,2)"))
            .select("order_id", "order_status", "total"))


ORDER_TOTALS_OVER_THOUSAND_SQL = """
SELECT o.order_id, o.order_status, t.total
FROM (SELECT order_item_order_id AS order_id,
             CAST(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
      FROM order_items GROUP BY order_item_order_id
      HAVING COUNT(order_item_subtotal) > 0) t
JOIN shop_orders o ON o.order_id = t.order_id
WHERE t.total > 1000
"""


def orders_without_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that no order item points to."""
    orders = read_table(spark, base_dir, "shop_orders")
    items = read_table(spark, base_dir, "order_items")
    return join_anti(orders, items, "order_id", "order_item_order_id")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id, o.order_date, o.order_status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def order_item_grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of grand totals over all order items, orphans included."""
    items = read_table(spark, base_dir, "order_items")
    return items.agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("order_item_quantity").cast("bigint")).cast("bigint").alias("quantity"),
        F.sum(F.col("order_item_subtotal").cast("decimal(18,2)")).cast("decimal(20,2)").alias("subtotal"),
        F.count(F.when(F.col("order_item_subtotal").isNull(), 1)).alias("null_subtotals"))


ORDER_ITEM_GRAND_TOTAL_SQL = """
SELECT COUNT(*) AS items,
       CAST(SUM(CAST(order_item_quantity AS BIGINT)) AS BIGINT) AS quantity,
       CAST(SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS subtotal,
       COUNT(*) FILTER (WHERE order_item_subtotal IS NULL) AS null_subtotals
FROM order_items
"""


def order_records_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date (null its own group), the orders as sorted ``id,status`` records."""
    orders = read_table(spark, base_dir, "shop_orders")
    record = F.concat_ws(",", F.col("order_id").cast("string"), F.col("order_status"))
    return collect_sorted(orders, ["order_date"], record, "records")


ORDER_RECORDS_BY_DATE_SQL = """
SELECT order_date,
       list_sort(list(CAST(order_id AS VARCHAR) || ',' || order_status)) AS records
FROM shop_orders GROUP BY order_date
"""


def running_revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order status and day: the day's revenue and its running total over days."""
    orders = read_table(spark, base_dir, "shop_orders").where(F.col("order_date").isNotNull())
    items = read_table(spark, base_dir, "order_items")
    joined = order_totals(items, orders, require_value=False)
    day = F.try_to_date(F.substring("order_date", 1, 10), "yyyy-MM-dd")
    daily = (joined.withColumn("order_day", day)
             .groupBy("order_status", "order_day")
             .agg(F.sum("total").cast("decimal(18,2)").alias("day_total")))
    out = running_sum(daily, ["order_status"], "order_day", "day_total", "running_total")
    return out.withColumn("running_total", F.col("running_total").cast("decimal(20,2)"))


RUNNING_REVENUE_BY_STATUS_SQL = """
WITH d AS (
  SELECT o.order_status, CAST(substr(o.order_date, 1, 10) AS DATE) AS order_day,
         CAST(SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS day_total
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_item_order_id
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2)
SELECT order_status, order_day, day_total,
       CAST(SUM(day_total) OVER (PARTITION BY order_status ORDER BY order_day) AS DECIMAL(20,2))
         AS running_total
FROM d
"""


def global_order_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free position of every order by order date (text, nulls last), then id."""
    use_utc(spark)
    orders = read_table(spark, base_dir, "shop_orders").select("order_id", "order_date")
    indexed = global_index(orders, [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()])
    return indexed.select("order_id", "position")


GLOBAL_ORDER_INDEX_SQL = """
SELECT order_id, ROW_NUMBER() OVER (ORDER BY order_date ASC NULLS LAST, order_id) AS position
FROM shop_orders
"""


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders on the greatest order date, ties kept."""
    return filter_latest(read_table(spark, base_dir, "shop_orders"), "order_date")


LATEST_ORDERS_SQL = """
SELECT order_id, order_date, order_status FROM shop_orders
WHERE order_date = (SELECT MAX(order_date) FROM shop_orders)
"""


def clean_order_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with every text column trimmed and upper-cased in one projection
    (``complete `` becomes ``COMPLETE``); null stays null."""
    orders = read_table(spark, base_dir, "shop_orders")
    text = [f.name for f in orders.schema.fields if f.dataType.simpleString() == "string"]
    return map_columns(orders, text, lambda c: F.upper(F.trim(c)))


CLEAN_ORDER_TEXT_SQL = """
SELECT order_id, upper(trim(order_date)) AS order_date, upper(trim(order_status)) AS order_status
FROM shop_orders
"""


def order_status_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        file_name: str = "order_status_counts.csv") -> DataFrame:
    """Orders per status as stored, also written as one CSV report file with a header."""
    counts = (read_table(spark, base_dir, "shop_orders")
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))
    write_named_csv(counts, out_dir or scratch_path(spark, "reports"), file_name)
    return counts


ORDER_STATUS_COUNTS_SQL = "SELECT order_status, COUNT(*) AS orders FROM shop_orders GROUP BY order_status"
