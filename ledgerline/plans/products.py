"""Reports over raw product CSV lines (``landing_lines`` of ``products_*`` files).

Product lines are split without quote handling, as the line-oriented loaders do; a
name holding a comma therefore adds a field, and such lines are found by field count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import char_ngrams, explode_words, field_count, split_fields, strip_trailing
from ..operators.ranking import dense_rank_of_value, rank_by_value, top_distinct_values
from ..tables import read_table

PRODUCT_FIELDS = 6


def product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the product files, pushed down to the scan as a prefix filter."""
    lines = read_table(spark, base_dir, "landing_lines")
    return lines.where(F.col("file_name").startswith("products_")).select("line_id", "line")


def with_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add ``n_fields`` and the ``fields`` array of each line (trailing separators dropped)."""
    return lines.withColumns({
        "n_fields": field_count("line", sep).cast("int"),
        "fields": split_fields(strip_trailing("line", sep), sep),
    })


def well_formed_products(spark: SparkSession, base_dir: str, n: int = PRODUCT_FIELDS) -> DataFrame:
    """Product lines with exactly ``n`` fields, with their fields named by position."""
    lines = with_fields(product_lines(spark, base_dir)).where(F.col("n_fields") == n)
    return lines.select(
        "line_id", "line",
        F.col("fields")[0].alias("prod_id"), F.col("fields")[1].alias("prod_category"),
        F.col("fields")[2].alias("prod_name"), F.col("fields")[4].alias("price_text"))


def product_field_count_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of record widths of product lines."""
    lines = product_lines(spark, base_dir)
    return (lines.groupBy(field_count("line").cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("lines")))


PRODUCT_FIELD_COUNT_PROFILE_SQL = """
SELECT CAST(len(string_split(regexp_replace(line, ',+$', ''), ',')) AS INTEGER) AS n_fields,
       COUNT(*) AS lines
FROM landing_lines WHERE file_name LIKE 'products\\_%' ESCAPE '\\'
GROUP BY 1
"""


def products_with_field_count(spark: SparkSession, base_dir: str, n: int = PRODUCT_FIELDS) -> DataFrame:
    """Product lines with exactly ``n`` fields, unchanged."""
    lines = product_lines(spark, base_dir)
    return lines.where(field_count("line") == n).select("line_id", "line")


PRODUCTS_WITH_SIX_FIELDS_SQL = """
SELECT line_id, line FROM landing_lines
WHERE file_name LIKE 'products\\_%' ESCAPE '\\'
  AND len(string_split(regexp_replace(line, ',+$', ''), ',')) = 6
"""


def priced_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed products with a numeric price."""
    products = well_formed_products(spark, base_dir)
    return (products.withColumn("price", F.col("price_text").try_cast("double"))
            .where(F.col("price").isNotNull())
            .select("prod_id", "prod_name", "price"))


def rank_products_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, dense rank and row number (ties by id) of all priced products, by price."""
    ranked = rank_by_value(priced_products(spark, base_dir), "price", descending=True,
                           tiebreak=["prod_id"], rank="rnk", dense="dense", row_number="rn")
    return ranked.select("prod_id", "prod_name", "price", "rnk", "dense", "rn")


_PRICED_PRODUCTS_SQL = """
WITH l AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM landing_lines
           WHERE file_name LIKE 'products\\_%' ESCAPE '\\'),
p AS (SELECT f[1] AS prod_id, f[3] AS prod_name, TRY_CAST(f[5] AS DOUBLE) AS price
      FROM l WHERE len(f) = 6)
"""

RANK_PRODUCTS_BY_PRICE_SQL = _PRICED_PRODUCTS_SQL + """
SELECT prod_id, prod_name, price,
       CAST(RANK() OVER (ORDER BY price DESC) AS INTEGER) AS rnk,
       CAST(DENSE_RANK() OVER (ORDER BY price DESC) AS INTEGER) AS dense,
       CAST(ROW_NUMBER() OVER (ORDER BY price DESC, prod_id) AS INTEGER) AS rn
FROM p WHERE price IS NOT NULL
"""


def top_distinct_prices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every product whose price is among the ``k`` highest distinct prices."""
    kept = top_distinct_values(priced_products(spark, base_dir), "price", k, name="dense")
    return kept.select("prod_id", "prod_name", "price", "dense")


TOP_TEN_DISTINCT_PRICES_SQL = _PRICED_PRODUCTS_SQL + """
SELECT prod_id, prod_name, price, dense FROM (
  SELECT prod_id, prod_name, price,
         CAST(DENSE_RANK() OVER (ORDER BY price DESC) AS INTEGER) AS dense
  FROM p WHERE price IS NOT NULL) s
WHERE dense <= 10
"""


def product_names_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the sorted set of distinct non-empty product names and its size."""
    products = well_formed_products(spark, base_dir)
    name = F.when(F.col("prod_name") != "", F.col("prod_name"))
    return (products.groupBy("prod_category")
            .agg(F.sort_array(F.collect_set(name)).alias("names"))
            .withColumn("n_names", F.size("names").cast("int")))


PRODUCT_NAMES_PER_CATEGORY_SQL = """
WITH l AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM landing_lines
           WHERE file_name LIKE 'products\\_%' ESCAPE '\\')
SELECT f[2] AS prod_category,
       list_sort(COALESCE(list(DISTINCT f[3]) FILTER (WHERE f[3] <> ''), [])) AS names,
       CAST(COUNT(DISTINCT f[3]) FILTER (WHERE f[3] <> '') AS INTEGER) AS n_names
FROM l WHERE len(f) = 6 GROUP BY 1
"""


def product_name_ngrams(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Sliding character n-grams of product names, spaces shown as underscores."""
    products = well_formed_products(spark, base_dir)
    return char_ngrams(products, "prod_name", n).select("line_id", "pos", "ngram")


PRODUCT_NAME_TRIGRAMS_SQL = """
WITH l AS (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f
           FROM landing_lines WHERE file_name LIKE 'products\\_%' ESCAPE '\\'),
n AS (SELECT line_id, replace(f[3], ' ', '_') AS name FROM l WHERE len(f) = 6 AND length(f[3]) > 0),
g AS (SELECT line_id, name, unnest(generate_series(1, greatest(length(name) - 2, 1))) AS pos FROM n)
SELECT line_id, CAST(pos AS INTEGER) AS pos, substring(name, pos, 3) AS ngram FROM g
"""


def rank_words_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product-name word with its length and dense rank of length, longest first."""
    products = well_formed_products(spark, base_dir)
    words = (explode_words(products, "prod_name")
             .select("line_id", "word", F.length("word").cast("int").alias("len")))
    ranked = dense_rank_of_value(words, "len", descending=True, name="dense")
    return ranked.select("line_id", "word", "len", "dense")


RANK_WORDS_BY_LENGTH_SQL = """
WITH l AS (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f
           FROM landing_lines WHERE file_name LIKE 'products\\_%' ESCAPE '\\'),
w AS (SELECT line_id, unnest(string_split(f[3], ' ')) AS word FROM l WHERE len(f) = 6)
SELECT line_id, word, CAST(length(word) AS INTEGER) AS len,
       CAST(DENSE_RANK() OVER (ORDER BY length(word) DESC) AS INTEGER) AS dense
FROM w WHERE word <> ''
"""
