"""Reports over small delimited files landed in one folder.

Each function takes the folder holding the landed files (``products_*.csv``,
``readings_*.csv``, ...) and reads only the files of its family.  Reading, splitting,
typing and validation are Spark built-ins, so the same code reads one file or ten
thousand.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import epoch_seconds_of_date, iso_date, parse_short_us_date
from ..functions.text import clean_currency
from ..jobs.catalog import table_append
from ..operators.aggregates import global_rate
from ..session import use_utc
from ..sinks.files import write_csv_partitioned
from ..sinks.messages import comma_joined, publish_messages
from ..sources.csv import (read_lines, scan_csv, scan_csv_strict, scan_csv_typed, scan_delimited_text,
                           scan_wrapped_csv, sql_over_path)
from ..sources.files import file_line_counts, scan_whole_files
from ..sources.json import scan_json_typed

log = logging.getLogger(__name__)

PRODUCT_COLUMNS = ["prod_id", "prod_category", "prod_name", "flg", "price", "img_url"]
TYPED_SALES = {"txn_id2": "bigint", "cust_id2": "string", "prod_id2": "int", "qty2": "int",
               "amt2": "double"}
READINGS = {"year": "int", "max_temp": "int", "quality": "int"}
TABBED_ITEMS = {"order_item_id": "bigint", "order_id": "bigint", "cust_id": "bigint",
                "prod_id": "bigint", "prod_name": "string"}
CITY_TEMPS = {"city": "string", "avg_low": "double", "avg_high": "double"}
BANK_SURVEY = {"age": "int", "job": "string", "marital": "string", "education": "string",
               "default_flag": "string", "balance": "double", "housing": "string",
               "loan": "string", "contact": "string", "day": "int", "month": "string",
               "duration": "int", "campaign": "int", "pdays": "int", "previous": "int",
               "poutcome": "string", "y": "string"}
BANK_HEADER_PREFIX = '"age;'
QUOTE_COLUMNS = ["qdate", "id", "mode", "requoted"]
# Quality codes of an accepted reading, and the code of a missing one.
ACCEPTED_QUALITY = [0, 1, 4, 5, 9]
MISSING_QUALITY = [9999]


def _family(folder: str, pattern: str) -> str:
    return f"{folder.rstrip('/')}/{pattern}"


def products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Product CSV files as all-text columns named by position."""
    return scan_csv(spark, _family(folder, "products_*"), PRODUCT_COLUMNS)


def typed_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Sales CSV files with declared types; empty or bad fields are null."""
    return scan_csv_typed(spark, _family(folder, "typed_sales_*"), TYPED_SALES)


def readings_drop_malformed(spark: SparkSession, folder: str, report: bool = True) -> DataFrame:
    """Weather readings fitting the schema exactly; the discarded count is reported.

    With ``report`` the lines that do not fit are counted (one pass over the discarded
    side only) and logged as a data-quality warning.
    """
    kept, discarded = scan_csv_strict(spark, _family(folder, "readings_*"), READINGS)
    if report:
        dropped = discarded.count()
        if dropped:
            log.warning("readings: %d malformed rows discarded", dropped)
    return kept


def tabbed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated order items, blank lines skipped, enclosing quotes stripped."""
    return scan_delimited_text(spark, _family(folder, "tabbed_items_*"), TABBED_ITEMS, sep="\t")


def city_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """City temperature lines: quoted city and two numbers, split without quote handling."""
    return scan_delimited_text(spark, _family(folder, "city_temps_*"), CITY_TEMPS, sep=",")


def bank_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Wholly quoted, semicolon-separated survey lines with doubled inner quotes."""
    return scan_wrapped_csv(spark, _family(folder, "bank_*"), BANK_SURVEY, sep=";",
                            header_prefix=BANK_HEADER_PREFIX)


def premium_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Premium CSV rows with the amount as read and without '$' and ','."""
    raw = scan_csv(spark, _family(folder, "premiums_*"), ["carriername", "Premium", "state"],
                   header=True)
    return raw.select("carriername", F.col("Premium").alias("premium_raw"),
                      clean_currency("Premium").alias("premium"))


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return scan_csv(spark, _family(folder, "quotes_*"), QUOTE_COLUMNS, header=True)


def quote_date_parts(spark: SparkSession, folder: str, pivot: int = 50) -> DataFrame:
    """Quote dates (``M/d/yy``) as date, year, month, epoch seconds and ISO text."""
    d = parse_short_us_date("qdate", pivot)
    return (quotes(spark, folder).withColumn("quote_date", d)
            .select("id", "qdate", "quote_date",
                    F.year("quote_date").alias("year"), F.month("quote_date").alias("month"),
                    epoch_seconds_of_date("quote_date").alias("epoch_seconds"),
                    iso_date("quote_date").alias("iso")))


def quotes_to_partitioned_csv(spark: SparkSession, folder: str, out_dir: str, pivot: int = 50
                              ) -> DataFrame:
    """Append parsed quotes as pipe-separated CSV under ``year=/month=``; read the folder back."""
    use_utc(spark)
    d = parse_short_us_date("qdate", pivot)
    parsed = (quotes(spark, folder).withColumn("quote_date", d)
              .withColumn("year", F.year("quote_date")).withColumn("month", F.month("quote_date")))
    write_csv_partitioned(parsed, out_dir, ["year", "month"], sep="|")
    back = (spark.read.schema("qdate string, id string, mode string, requoted string, "
                              "quote_date date, year int, month int")
            .option("header", True).option("sep", "|").option("escape", '"').csv(out_dir))
    return back.select(*QUOTE_COLUMNS, "quote_date", "year", "month")


def survey_yes_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, 'yes' answers and their share."""
    rate = global_rate(bank_survey(spark, folder), F.col("y") == "yes", "respondents", "yes", "rate")
    return rate.select("respondents", "yes", "rate")


def max_valid_reading_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the highest temperature under the allow rule and under the deny rule.

    Both rules are conditional maxima of one grouped aggregation.
    """
    readings = readings_drop_malformed(spark, folder, report=False)
    q = F.col("quality")
    return readings.groupBy("year").agg(
        F.max(F.when(q.isin(ACCEPTED_QUALITY), F.col("max_temp"))).alias("max_allowed"),
        F.max(F.when(~q.isin(MISSING_QUALITY), F.col("max_temp"))).alias("max_not_missing"))


CELSIUS_TO_FAHRENHEIT_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION celsius_to_fahrenheit(c DOUBLE) "
    "RETURNS DOUBLE RETURN c * 9 / 5 + 32")


def register_celsius_to_fahrenheit(spark: SparkSession) -> str:
    """Register the SQL function ``celsius_to_fahrenheit``; it is inlined, not run in Python."""
    spark.sql(CELSIUS_TO_FAHRENHEIT_SQL)
    return "celsius_to_fahrenheit"


def fahrenheit_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """City temperatures converted with the named SQL function."""
    fn = register_celsius_to_fahrenheit(spark)
    temps = city_temperatures(spark, folder)
    return temps.select("city", F.expr(f"{fn}(avg_low)").alias("low_f"),
                        F.expr(f"{fn}(avg_high)").alias("high_f"))


SUM_PRODUCT_BY_CUSTOMER_QUERY = """
SELECT cust_id2, CAST(COALESCE(SUM(qty2 * amt2), 0D) AS DOUBLE) AS value
FROM {sales} GROUP BY cust_id2
"""


def sum_product_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the sum of quantity times amount over rows where both are present.

    Written in SQL over the parsed sales; the aggregate is a native sum, so Spark
    computes partial sums in every task and a customer with a third of the rows is
    never summed by one task alone.  A customer with no complete row gets 0.0.
    """
    return spark.sql(SUM_PRODUCT_BY_CUSTOMER_QUERY, sales=typed_sales_csv(spark, folder))


PRODUCT_CATEGORY_COUNTS_QUERY = "SELECT _c1 AS prod_category, COUNT(*) AS products FROM {src} GROUP BY _c1"


def product_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products per category, by SQL straight over the product CSV files (no table)."""
    return sql_over_path(spark, "csv", _family(folder, "products_*"), PRODUCT_CATEGORY_COUNTS_QUERY)


def landing_file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with a 1-based index by name and its physical line count."""
    return file_line_counts(spark, folder)


def landing_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file read as one record and exploded back into numbered lines."""
    return scan_whole_files(spark, folder, as_lines=True)


NO_CUSTOMER_DAY = "0000-00-00"


def load_daily_sales(spark: SparkSession, folder: str, table: str, txn_dt: str) -> DataFrame:
    """Append the landed sales to one day of the transaction table and read that day back.

    Sales without a customer are set aside under the day ``0000-00-00``.  Only the asked day's
    files are read.
    """
    sales = typed_sales_csv(spark, folder)
    day = F.when(F.col("cust_id2").isNull(), NO_CUSTOMER_DAY).otherwise(txn_dt)
    rows = sales.select(*[F.col(c).alias(n) for c, n in zip(TYPED_SALES, ("txn_id", "cust_id", "prod_id", "qty", "amount"))],
                        day.alias("txn_dt"))
    table_append(rows, table, ["txn_dt"])
    return spark.table(table).where(F.col("txn_dt") == txn_dt)


DEVICE_FIELDS = "device_id bigint, cca3 string, temp bigint, timestamp bigint"


def device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, devices, mean temperature and period per country of a folder of JSON device readings."""
    use_utc(spark)
    readings = scan_json_typed(spark, folder, DEVICE_FIELDS)
    return readings.groupBy("cca3").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"), F.avg("temp").alias("mean_temp"),
        F.timestamp_seconds(F.min("timestamp")).alias("first_reading"), F.timestamp_seconds(F.max("timestamp")).alias("last_reading"))


def survey_outcome_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, their ages and how many of them say yes, per occupation.

    Quotes stand around whole lines and around texts, sometimes stray, and never belong to a value.
    Lines with more or fewer fields than the survey has questions do not count.
    """
    lines = read_lines(spark, _family(folder, "bank_*")).where(~F.col("line").startswith(BANK_HEADER_PREFIX))
    fields = F.split(F.translate(F.rtrim("line", F.lit("\r")), '"', ""), ";", -1)
    survey = (lines.select(fields.alias("f")).where(F.size("f") == len(BANK_SURVEY))
              .select(F.col("f")[0].try_cast("int").alias("age"), F.col("f")[1].alias("job"), F.element_at("f", -1).alias("y")))
    yes = F.count(F.when(F.col("y") == "yes", 1))
    return survey.groupBy("job").agg(
        F.count(F.lit(1)).alias("respondents"), yes.alias("yes"), (yes / F.count(F.lit(1))).alias("rate"),
        F.min("age").alias("min_age"), F.avg("age").alias("mean_age"), F.max("age").alias("max_age"))


def publish_sales_messages(spark: SparkSession, folder: str, log_path: str,
                           topic: str = "short_sales") -> DataFrame:
    """Publish parsed short-sale rows as keyed, comma-joined messages; read them back."""
    types = {**TYPED_SALES, "amt2": "decimal(18,2)"}
    sales = scan_csv_typed(spark, _family(folder, "typed_sales_*"), types)
    value = comma_joined("txn_id2", "cust_id2", "prod_id2", "qty2", "amt2")
    publish_messages(sales, topic, F.col("cust_id2"), value, path=log_path)
    log = spark.read.parquet(log_path).where(F.col("topic") == topic)
    return log.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
