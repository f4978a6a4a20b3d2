"""Reports of the request load: gate, flattened requests, audiences and member matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs import requests as rq
from ..operators.nested import flatten_structs
from ..session import scratch_path, use_utc
from ..sinks.files import read_named_csv, write_json_lines, write_named_csv
from ..tables import read_table

DEFAULT_RUN_TS = "2027-01-01 00:00:00"


def run_stamp(run_ts: str) -> str:
    """``yyyy_MM_dd_HH_mm_ss`` of a run timestamp, used in report and response names."""
    return dt.datetime.fromisoformat(run_ts).strftime("%Y_%m_%d_%H_%M_%S")


def gated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.gate_request_lines(read_table(spark, base_dir, "request_files"))


def accepted_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return gated_lines(spark, base_dir).where("accepted")


def request_json_gate(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every request line marked accepted or rejected with a reason; rejects quarantined."""
    gated = gated_lines(spark, base_dir)
    target = quarantine or scratch_path(spark, "request-quarantine")
    write_json_lines(gated.where(~F.col("accepted"))
                     .select("line_id", "folder", "file_name", "body", "reason"), target)
    return gated.select("line_id", "file_name", "accepted", "reason")


_GATED_SQL = """
WITH g0 AS (SELECT line_id, folder, file_name, arrived_at,
                   CASE WHEN json_valid(trim(body)) THEN body END AS body FROM request_files),
g AS (SELECT *, COALESCE(json_type(trim(body)) = 'OBJECT', false) AS ok FROM g0),
fo AS (SELECT file_name, bool_and(ok) AS fok FROM g GROUP BY file_name),
gg AS (SELECT g.*, fo.fok, CASE WHEN NOT g.ok THEN 'invalid_json' WHEN NOT fo.fok THEN 'file_rejected' END AS reason
       FROM g JOIN fo USING (file_name)),
acc AS (SELECT line_id, folder, file_name, body,
               COALESCE(json_extract_string(body, '$.requestId'), json_extract_string(body, '$.requestid'),
                        json_extract_string(body, '$.id')) AS request_id
        FROM gg WHERE reason IS NULL)
"""

REQUEST_JSON_GATE_SQL = _GATED_SQL + """
SELECT line_id, file_name, reason IS NULL AS accepted, reason FROM gg
"""


def measurement_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.parse_measurement(accepted_lines(spark, base_dir))


def control_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.parse_control(accepted_lines(spark, base_dir))


def request_date_ranges(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One row per accepted measurement line and date range, with metric flags."""
    use_utc(spark)
    return rq.date_range_rows(measurement_requests(spark, base_dir), F.lit(run_ts).cast("timestamp"))


_FLAG_COLUMNS_SQL = ",\n".join(
    f"       CASE WHEN list_contains(metrics, '{m}') THEN 'Y' ELSE '' END AS {c}"
    for c, m in rq.METRIC_FLAGS.items())

REQUEST_DATE_RANGES_SQL = _GATED_SQL + """,
m AS (SELECT line_id, request_id,
             from_json(json_extract(body, '$.dateRanges'),
                       '[{"description":"VARCHAR","startDate":"VARCHAR","endDate":"VARCHAR"}]') AS drs,
             from_json(json_extract(body, '$.metrics'), '["VARCHAR"]') AS metrics
      FROM acc WHERE folder = 'incoming/measurement'),
d AS (SELECT line_id, request_id, metrics, unnest(drs) AS dr FROM m)
SELECT line_id, request_id, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS process_ts,
       dr.description AS description, dr.startDate AS start_date, dr.endDate AS end_date,
       DATE '2027-01-01' AS request_date,
""" + _FLAG_COLUMNS_SQL + """
FROM d
"""


def request_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted measurement line and merchant, with the joined merchant list."""
    return rq.merchant_rows(measurement_requests(spark, base_dir))


REQUEST_MERCHANTS_SQL = _GATED_SQL + """,
m AS (SELECT line_id, request_id, from_json(json_extract(body, '$.merchants'), '["VARCHAR"]') AS ms
      FROM acc WHERE folder = 'incoming/measurement')
SELECT line_id, request_id, array_to_string(ms, ',') AS merchants, unnest(ms) AS merchant_id
FROM m WHERE len(ms) > 0
"""


def request_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per declared audience of any accepted request."""
    accepted = accepted_lines(spark, base_dir)
    return rq.audience_rows(rq.parse_measurement(accepted), rq.parse_control(accepted))


_AUDIENCES_SQL = _GATED_SQL + """,
au AS (SELECT line_id, CASE WHEN folder = 'incoming/measurement' THEN 'measurement' ELSE 'control_group' END AS kind,
              request_id, folder,
              unnest(from_json(json_extract(body, '$.audiences'),
                               '[{"id":"VARCHAR","uri":"VARCHAR","source":"VARCHAR","count":"BIGINT"}]')) AS a
       FROM acc),
aud AS (SELECT line_id, kind, request_id, a.id AS audience_id, a.uri AS uri,
               CASE WHEN kind = 'measurement' THEN a.source END AS source, a.count AS declared_count
        FROM au),
mem AS (SELECT line_id, file_name, trim(member_hash, ' ' || chr(13)) AS member FROM member_lines
        WHERE trim(member_hash, ' ' || chr(13)) <> '')
"""

REQUEST_AUDIENCES_SQL = _AUDIENCES_SQL + "SELECT * FROM aud"


def audience_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted member lines matched to measurement audiences declaring their file."""
    audiences = rq.measurement_audience_rows(measurement_requests(spark, base_dir))
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    return rq.match_members(members, audiences)


_MATCHED_SQL = _AUDIENCES_SQL + """,
matched AS (SELECT mem.line_id, mem.file_name, aud.request_id, aud.audience_id, mem.member,
                   '' AS impression_window
            FROM mem LEFT JOIN (SELECT * FROM aud WHERE kind = 'measurement') aud ON aud.uri = mem.file_name)
"""

AUDIENCE_MEMBERS_SQL = _MATCHED_SQL + "SELECT * FROM matched"


def audience_undeclared_files(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Delivered member files that no measurement request declares, written as a CSV report.

    The report is computed once, written as one file, and returned from that file.
    """
    audiences = rq.measurement_audience_rows(measurement_requests(spark, base_dir))
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    report = rq.undeclared_files(members, audiences)
    folder = out_dir or scratch_path(spark, "reports")
    path = write_named_csv(report, folder, f"undeclared_files_{run_stamp(run_ts)}.csv")
    return read_named_csv(spark, path, "file_name string, aud_count bigint, file_rows bigint")


AUDIENCE_UNDECLARED_FILES_SQL = _MATCHED_SQL + """
SELECT file_name, CAST(0 AS BIGINT) AS aud_count, COUNT(*) AS file_rows FROM mem
WHERE file_name NOT IN (SELECT uri FROM aud WHERE kind = 'measurement' AND request_id IS NOT NULL
                        AND uri IS NOT NULL)
GROUP BY file_name
"""


def audience_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Member rows per request and delivered file, written as a CSV report (returned from it)."""
    audiences = rq.measurement_audience_rows(measurement_requests(spark, base_dir))
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    report = rq.member_summary(members, audiences)
    folder = out_dir or scratch_path(spark, "reports")
    path = write_named_csv(report, folder, f"audience_summary_{run_stamp(run_ts)}.csv")
    return read_named_csv(spark, path, "request_id string, file_name string, aud_count bigint, file_rows bigint")


AUDIENCE_SUMMARY_SQL = _MATCHED_SQL + """
SELECT request_id, file_name, COUNT(request_id) AS aud_count, COUNT(*) AS file_rows FROM matched
GROUP BY request_id, file_name
"""


def audience_distinct_members_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members (trimmed, lower-cased) per delivered file, exact line count.

    A HyperLogLog++ sketch per file is merged across tasks, so a file holding a large
    share of all lines never gathers its members in one place.
    """
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    return members.groupBy("file_name").agg(
        F.approx_count_distinct(F.lower("member"), rsd).alias("members_approx"),
        F.count(F.lit(1)).alias("lines"))


def audience_members_by_source(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct members (trimmed, lower-cased), matched lines and files per
    declared audience source of measurement requests (a missing source is its own group).

    Member lines are reduced per file first: a line count and a HyperLogLog sketch of
    its members.  Only those per-file rows meet the (source, file) pairs, and the
    sketches of a source's files are merged, so no member line is repeated per source
    and a shared file holding a large share of all lines is summarised by many tasks.
    """
    audiences = rq.measurement_audience_rows(measurement_requests(spark, base_dir))
    sources = audiences.select("source", F.col("uri").alias("file_name")).distinct()
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    per_file = members.groupBy("file_name").agg(
        F.hll_sketch_agg(F.lower("member"), lg_config_k).alias("_ll_sketch"),
        F.count(F.lit(1)).alias("_ll_lines"))
    matched = per_file.join(sources, "file_name")
    return matched.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_ll_sketch")).alias("members_approx"),
        F.sum("_ll_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("files"))


def control_group_requests(spark: SparkSession, base_dir: str, process_date: str = DEFAULT_RUN_TS[:10]
                           ) -> DataFrame:
    """One row per accepted control-group line and merchant with period bounds."""
    return rq.control_request_rows(control_requests(spark, base_dir), F.lit(process_date).cast("date"))


CONTROL_GROUP_REQUESTS_SQL = _GATED_SQL + """,
c AS (SELECT line_id, json_extract_string(body, '$.id') AS id,
             json_extract_string(body, '$.mediaPeriod.startDate') AS mp_start_date,
             json_extract_string(body, '$.mediaPeriod.endDate') AS mp_end_date,
             json_extract_string(body, '$.testPeriod.startDate') AS tp_start_date,
             json_extract_string(body, '$.testPeriod.endDate') AS tp_end_date,
             from_json(json_extract(body, '$.merchants'), '["VARCHAR"]') AS ms
      FROM acc WHERE folder = 'incoming/control_group')
SELECT line_id, id, mp_start_date, mp_end_date, tp_start_date, tp_end_date, unnest(ms) AS merchant_id,
       DATE '2027-01-01' AS process_date
FROM c
"""


def _control_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.control_audience_rows(control_requests(spark, base_dir))


def control_group_missing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files declared by control-group requests that were never delivered or are empty."""
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    return rq.missing_control_files(_control_audiences(spark, base_dir), members)


CONTROL_GROUP_MISSING_FILES_SQL = _AUDIENCES_SQL + """
SELECT DISTINCT request_id AS id, audience_id, uri, CAST(0 AS BIGINT) AS aud_count
FROM aud WHERE kind = 'control_group'
  AND NOT EXISTS (SELECT 1 FROM mem WHERE mem.file_name = aud.uri)
"""


def control_group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted member lines per control-group request and declared file."""
    members = rq.counted_members(read_table(spark, base_dir, "member_lines"))
    return rq.control_summary(_control_audiences(spark, base_dir), members)


CONTROL_GROUP_SUMMARY_SQL = _AUDIENCES_SQL + """
SELECT d.id, d.uri, CAST(COALESCE(c.n, 0) AS BIGINT) AS aud_count
FROM (SELECT DISTINCT request_id AS id, uri FROM aud WHERE kind = 'control_group') d
LEFT JOIN (SELECT file_name, COUNT(*) AS n FROM mem GROUP BY file_name) c ON c.file_name = d.uri
"""


def flatten_control_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed control-group requests with every struct leaf as a column; arrays whole."""
    control = control_requests(spark, base_dir)
    return flatten_structs(control.select("line_id", *[F.col(f"r.{f}").alias(f) for f in
                                                      ["id", "mediaPeriod", "testPeriod", "merchants", "audiences"]]))


def retype_request_date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed measurement requests with date-range bounds retyped to dates in place."""
    return rq.retyped_date_ranges(measurement_requests(spark, base_dir))


def distinct_load_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct UTC landing dates of request lines with the number of lines per date."""
    use_utc(spark)
    files = read_table(spark, base_dir, "request_files")
    return files.groupBy(F.to_date("arrived_at").alias("load_date")).agg(F.count(F.lit(1)).alias("lines"))


DISTINCT_LOAD_DATES_SQL = """
SELECT CAST(arrived_at AS DATE) AS load_date, COUNT(*) AS lines FROM request_files GROUP BY 1
"""
