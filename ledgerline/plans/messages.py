"""Batch reports over the message log: bounded reads, JSON paths and parsed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.requests import is_json_object
from ..operators.messages import parse_sales
from ..session import scratch_path
from ..sinks.files import write_json_lines
from ..sources.messages import messages_of, topic_range
from ..tables import read_table


def topic_range_read(spark: SparkSession, base_dir: str, topic: str = "sales", partition: int = 0,
                     start_offset: int | None = None, end_offset: int | None = None) -> DataFrame:
    """Messages of one topic partition in ``[start_offset, end_offset)`` decoded as text."""
    log = read_table(spark, base_dir, "message_log")
    return topic_range(log, topic, partition, start_offset, end_offset)


TOPIC_RANGE_READ_SQL = """
SELECT "offset", decode(value) AS text FROM message_log
WHERE topic = 'sales' AND "partition" = 0
"""

DEVICE_PATHS = {"device_id": "$.device_id", "device_type": "$.device_type",
                "cca3": "$.cca3", "temp": "$.temp"}


def device_json_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named values pulled from raw device JSON by path; null when missing or invalid."""
    devices = messages_of(read_table(spark, base_dir, "message_log"), "devices")
    return devices.select("partition", "offset",
                          *[F.when(is_json_object("text"), F.get_json_object("text", p)).alias(n) for n, p in DEVICE_PATHS.items()])


DEVICE_JSON_PATHS_SQL = """
WITH d AS (SELECT "partition", "offset", decode(value) AS v FROM message_log
           WHERE topic = 'devices')
SELECT "partition", "offset",
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.device_id') END AS device_id,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.device_type') END AS device_type,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.cca3') END AS cca3,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.temp') END AS temp
FROM d
"""

SALES_OUTPUT = ["partition", "offset", "txn_no", "txn_dt", "mem_num", "store_id", "sku_id",
                "qty", "paid", "reason", "strict_valid", "loose_valid"]


def parsed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales message parsed and validated."""
    sales = messages_of(read_table(spark, base_dir, "message_log"), "sales")
    return (parse_sales(sales).withColumn("paid", F.col("paid").cast("decimal(38,2)"))
            .select(*SALES_OUTPUT, "text"))


def parse_sales_messages(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Sales messages as typed rows with the first failing rule; invalid ones quarantined.

    The quarantine holds partition, offset, payload and reason of each invalid message
    as JSON lines under ``quarantine`` (a fresh folder below the checkpoint root when
    not given).
    """
    parsed = parsed_sales(spark, base_dir)
    target = quarantine or scratch_path(spark, "sales-quarantine")
    write_json_lines(parsed.where(F.col("reason").isNotNull())
                     .select("partition", "offset", "text", "reason"), target)
    return parsed.select(*SALES_OUTPUT)


PARSE_SALES_MESSAGES_SQL = r"""
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM message_log
           WHERE topic = 'sales'),
s AS (SELECT *, string_split(regexp_replace(v, ',+$', ''), ',') AS f FROM m),
r AS (SELECT *, CASE
        WHEN v IS NULL THEN 'null'
        WHEN len(f) <> 7 THEN 'fields'
        WHEN NOT COALESCE(regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS HUGEINT) > 0, false) THEN 'qty'
        WHEN NOT COALESCE(regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'paid'
        WHEN length(f[1]) <= 3 THEN 'short_id'
        WHEN length(f[2]) <= 9 THEN 'short_date' END AS reason FROM s)
SELECT "partition", "offset",
       CASE WHEN reason IS NULL THEN f[1] END AS txn_no,
       CASE WHEN reason IS NULL THEN f[2] END AS txn_dt,
       CASE WHEN reason IS NULL THEN f[3] END AS mem_num,
       CASE WHEN reason IS NULL THEN f[4] END AS store_id,
       CASE WHEN reason IS NULL THEN f[5] END AS sku_id,
       CASE WHEN reason IS NULL THEN CAST(f[6] AS BIGINT) END AS qty,
       CASE WHEN reason IS NULL THEN CAST(f[7] AS DECIMAL(38,2)) END AS paid,
       reason, reason IS NULL AS strict_valid,
       reason IS NULL OR reason IN ('short_id', 'short_date') AS loose_valid
FROM r
"""
