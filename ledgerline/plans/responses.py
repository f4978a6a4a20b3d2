"""Response reports and jobs over ``response_staging``.

Jobs that keep state (history, audit log) write catalog tables into a database the
caller names; when none is given a fresh database is created below the checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..jobs import catalog
from ..jobs import responses as rs
from ..session import scratch_path, use_utc
from ..tables import read_table
from .requests import DEFAULT_RUN_TS, run_stamp

RESPONSE_PREFIX = "response_"


def staging_table(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    staging = read_table(spark, base_dir, "response_staging")
    return staging.withColumn("process_ts", staging["process_ts"].cast("timestamp"))


def response_channel_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest merchant and rounded metric maxima per request, range, audience and channel."""
    return rs.channel_metrics(staging_table(spark, base_dir))


_ROUND_SQL = {c: f"CAST(round(CAST(MAX({c}) AS DECIMAL(38,12)), {p}) AS DOUBLE) AS {c}"
              for c, (_, p) in rs.METRICS.items()}

RESPONSE_CHANNEL_METRICS_SQL = f"""
SELECT request_id, description, start_date, end_date, audience_id, card_present_ind AS channel,
       MAX(merchant_id) AS merchants, 'SUCCESS' AS status_code,
       {', '.join(_ROUND_SQL.values())}, 'SAMPLE' AS std_dev_type
FROM response_staging
GROUP BY request_id, description, start_date, end_date, audience_id, card_present_ind
"""


def response_documents(spark: SparkSession, base_dir: str, prefix: str = RESPONSE_PREFIX,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One nested JSON response document per request with its file name."""
    metrics = rs.channel_metrics(staging_table(spark, base_dir))
    return rs.response_documents(metrics, prefix, run_stamp(run_ts))


def _database(spark: SparkSession, database: str | None) -> str:
    if database:
        return catalog.create_database(spark, database)
    name = f"ledgerline_{uuid.uuid4().hex[:10]}"
    return catalog.create_database(spark, name, scratch_path(spark, "warehouse"))


def response_history_append(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Merge staging into the response history (skipping rows already there); the history."""
    db = _database(spark, database)
    history = f"{db}.response_history"
    rs.append_new_rows(staging_table(spark, base_dir), history)
    return spark.table(history)


RESPONSE_HISTORY_APPEND_SQL = """
SELECT DISTINCT * REPLACE (process_ts::TIMESTAMPTZ AS process_ts) FROM response_staging
"""


def generate_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       database: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                       prefix: str = RESPONSE_PREFIX) -> DataFrame:
    """Run the response job; one row per written file with its kind and line count."""
    db = _database(spark, database)
    target = out_dir or scratch_path(spark, "responses")
    files = rs.generate_responses(staging_table(spark, base_dir), target, f"{db}.response_history",
                                  f"{db}.run_log", run_ts, run_stamp(run_ts), prefix)
    return rs.written_files(spark, target, files)


GENERATE_RESPONSES_SQL = """
SELECT 'response_' || request_id || '_2027_01_01_00_00_00.json' AS file_name, 'response' AS kind,
       CAST(1 AS BIGINT) AS lines
FROM (SELECT DISTINCT request_id FROM response_staging) r
UNION ALL
SELECT 'response_2027_01_01_00_00_00.tag', 'manifest', COUNT(DISTINCT request_id) FROM response_staging
"""
