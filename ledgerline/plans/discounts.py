"""Discount-offer reports: applied rates per customer, per tumbling window, and time buckets.

The offer file is all text.  A flag is derived from loosely written booleans, and event
times are epoch milliseconds kept only when they are whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import boolean_flag
from ..operators.aggregates import flag_rate_by_key, mean_of_window_rates, tumbling_rate
from ..session import use_utc
from ..tables import read_table

WHOLE_NUMBER = r"^-?[0-9]+$"


def epoch_millis(col: str) -> Column:
    """The text as epoch milliseconds when it is a whole number, else null."""
    return F.when(F.col(col).rlike(WHOLE_NUMBER), F.col(col).try_cast("bigint"))


def discount_rate_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: offers, applied offers, the applied share and percentage."""
    events = read_table(spark, base_dir, "discount_events")
    return flag_rate_by_key(events, ["cust_id"], boolean_flag("disc_applied"))


_FLAG_SQL = """CASE WHEN lower(trim(disc_applied)) IN ('true', 't', 'yes', 'y', '1') THEN 1 ELSE 0 END"""

DISCOUNT_RATE_BY_CUSTOMER_SQL = f"""
SELECT cust_id, COUNT(*) AS events, CAST(SUM({_FLAG_SQL}) AS BIGINT) AS applied,
       SUM({_FLAG_SQL}) / COUNT(*) AS mean, 100.0 * SUM({_FLAG_SQL}) / COUNT(*) AS percent
FROM discount_events GROUP BY cust_id
"""


def timed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers with a whole-number epoch-millisecond time, as ``ts`` and 0/1 ``flag``."""
    events = read_table(spark, base_dir, "discount_events")
    ms = epoch_millis("txn_ts")
    return (events.where(ms.isNotNull())
            .select("cust_id", F.timestamp_millis(ms).alias("ts"),
                    boolean_flag("disc_applied").alias("flag")))


def tumbling_discount_rate(spark: SparkSession, base_dir: str, width: str = "10 seconds") -> DataFrame:
    """Applied-offer rate per customer and epoch-aligned ``[start, start + width)`` window."""
    use_utc(spark)
    return tumbling_rate(timed_events(spark, base_dir), ["cust_id"], "ts", "flag", width)


_WINDOWS_SQL = f"""
WITH t AS (SELECT cust_id, CAST(txn_ts AS BIGINT) AS ms, {_FLAG_SQL} AS flag
           FROM discount_events WHERE regexp_full_match(txn_ts, '-?[0-9]+')),
w AS (SELECT cust_id, ms - (((ms % 10000) + 10000) % 10000) AS start_ms, COUNT(*) AS events,
             CAST(SUM(flag) AS BIGINT) AS applied
      FROM t GROUP BY 1, 2)
"""

TUMBLING_DISCOUNT_RATE_SQL = _WINDOWS_SQL + """
SELECT cust_id, make_timestamp(start_ms * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((start_ms + 10000) * 1000)::TIMESTAMPTZ AS window_end,
       events, applied, 100.0 * applied / events AS percent
FROM w
"""


def mean_of_window_rates_report(spark: SparkSession, base_dir: str, width: str = "10 seconds") -> DataFrame:
    """Per customer: events, window count and the unweighted mean of window percentages."""
    windowed = tumbling_discount_rate(spark, base_dir, width)
    return mean_of_window_rates(windowed, ["cust_id"])


MEAN_OF_WINDOW_RATES_SQL = _WINDOWS_SQL + """
SELECT cust_id, CAST(SUM(events) AS BIGINT) AS events, COUNT(*) AS windows,
       AVG(100.0 * applied / events) AS mean_percent
FROM w GROUP BY cust_id
"""


def discount_time_buckets(spark: SparkSession, base_dir: str, seconds: int = 9) -> DataFrame:
    """Each timed offer with its time floored to a ``seconds``-wide bucket (exact integers)."""
    use_utc(spark)
    events = read_table(spark, base_dir, "discount_events")
    ms = epoch_millis("txn_ts")
    width = seconds * 1000
    return (events.where(ms.isNotNull())
            .select("txn_id", ms.alias("txn_ms"))
            .withColumn("bucket_ms", F.col("txn_ms") - F.pmod(F.col("txn_ms"), F.lit(width)))
            .withColumn("bucket_ts", F.timestamp_millis("bucket_ms")))


DISCOUNT_TIME_BUCKETS_SQL = """
WITH t AS (SELECT txn_id, CAST(txn_ts AS BIGINT) AS txn_ms FROM discount_events
           WHERE regexp_full_match(txn_ts, '-?[0-9]+'))
SELECT txn_id, txn_ms, txn_ms - (((txn_ms % 9000) + 9000) % 9000) AS bucket_ms,
       make_timestamp((txn_ms - (((txn_ms % 9000) + 9000) % 9000)) * 1000)::TIMESTAMPTZ AS bucket_ts
FROM t
"""
