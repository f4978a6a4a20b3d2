"""Wide-column customer cells: rows to cells and back, flags and nested documents.

A row key owns one cell per (family, qualifier), so per-key groups are bounded by the
schema width; pivots are conditional aggregates, never one column per distinct value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import contains_flag
from ..session import scratch_path
from ..sinks.files import write_text
from ..tables import read_table


def cells_to_rows_of(cells: DataFrame, family: str) -> DataFrame:
    """Per row key, the family's qualifiers and values comma-joined in qualifier order."""
    pairs = (cells.where(F.col("family") == family)
             .groupBy("row_key")
             .agg(F.sort_array(F.collect_set(F.struct("qualifier", "value"))).alias("_ll_cells")))
    return pairs.select("row_key",
                        F.array_join(F.col("_ll_cells.qualifier"), ",").alias("qualifiers"),
                        F.array_join(F.col("_ll_cells.value"), ",").alias("values"))


def cells_to_rows(spark: SparkSession, base_dir: str, family: str = "info") -> DataFrame:
    """One row per row key holding cells of ``family``, values joined with commas."""
    return cells_to_rows_of(read_table(spark, base_dir, "customer_cells"), family)


CELLS_TO_ROWS_SQL = """
WITH c AS (SELECT DISTINCT row_key, qualifier, value FROM customer_cells WHERE family = 'info')
SELECT row_key, string_agg(qualifier, ',' ORDER BY qualifier, value) AS qualifiers,
       string_agg(value, ',' ORDER BY qualifier, value) AS "values"
FROM c GROUP BY row_key
"""


def rows_to_cells_of(df: DataFrame, key: str, family: str) -> DataFrame:
    """Typed rows as ``(row_key, family, qualifier, value)`` cells; null values give no cell."""
    values = [c for c in df.columns if c != key]
    as_text = df.select(F.col(key).cast("string").alias("row_key"),
                        *[F.col(c).cast("string").alias(c) for c in values])
    cells = as_text.unpivot("row_key", values, "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def rows_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders as wide-column cells of family 'o', keyed by order id."""
    return rows_to_cells_of(read_table(spark, base_dir, "shop_orders"), "order_id", "o")


ROWS_TO_CELLS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS row_key, 'o' AS family, 'order_date' AS qualifier, order_date AS value
FROM shop_orders WHERE order_date IS NOT NULL
UNION ALL
SELECT CAST(order_id AS VARCHAR), 'o', 'order_status', order_status FROM shop_orders
WHERE order_status IS NOT NULL
"""


def _cell(family: str, qualifier: str):
    return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))


def contact_email_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row key, the contact email (null when absent) and 'Y'/'N' for holding '@'."""
    cells = read_table(spark, base_dir, "customer_cells")
    emails = cells.groupBy("row_key").agg(_cell("contact", "email").alias("email"))
    return emails.withColumn("has_email", contains_flag("email", "@"))


CONTACT_EMAIL_FLAG_SQL = """
SELECT row_key, email, CASE WHEN COALESCE(contains(email, '@'), false) THEN 'Y' ELSE 'N' END AS has_email
FROM (SELECT row_key, MAX(CASE WHEN family = 'contact' AND qualifier = 'email' THEN value END) AS email
      FROM customer_cells GROUP BY row_key) s
"""

DOCUMENT_SHAPE = {"info": ["name", "city", "segment"], "contact": ["email", "phone"]}


def customer_documents(cells: DataFrame) -> DataFrame:
    """One nested document per row key; missing cells and empty families are left out."""
    aggs = [_cell(fam, q).alias(f"{fam}__{q}") for fam, qs in DOCUMENT_SHAPE.items() for q in qs]
    aggs += [F.max(F.col("family") == fam).alias(f"{fam}__present") for fam in DOCUMENT_SHAPE]
    wide = cells.groupBy("row_key").agg(*aggs)
    families = {fam: F.when(F.col(f"{fam}__present"),
                            F.struct(*[F.col(f"{fam}__{q}").alias(q) for q in qs]))
                for fam, qs in DOCUMENT_SHAPE.items()}
    doc = F.struct(F.col("row_key").alias("id"), *[c.alias(f) for f, c in families.items()])
    return wide.select("row_key", F.to_json(doc).alias("json"))


def nested_customer_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              run_ts: str | None = None) -> DataFrame:
    """Build customer documents, write them as JSON lines to a run-stamped folder, read back."""
    docs = customer_documents(read_table(spark, base_dir, "customer_cells"))
    stamp = (dt.datetime.fromisoformat(run_ts) if run_ts else dt.datetime.now(dt.timezone.utc))
    root = out_dir or scratch_path(spark, "customer-documents")
    folder = f"{root.rstrip('/')}/run={stamp.strftime('%Y%m%d%H%M%S')}"
    write_text(docs, "json", folder)
    back = spark.read.text(folder)
    return back.select(F.get_json_object("value", "$.id").alias("row_key"), F.col("value").alias("json"))
