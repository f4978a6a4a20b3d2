"""Reports over service call spans: daily counts, recent spans, busiest endpoints,
error rates, busy periods per host and an Avro round trip.

Span times are epoch integers; calendar days are derived arithmetically in UTC, and the
recency filter is turned into a bound on the raw column so the Parquet scan prunes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date_of_micros
from ..operators.aggregates import flag_rate_by_key, tumbling_rate
from ..operators.intervals import interval_concurrency, interval_group_ids, interval_merge
from ..operators.ranking import top_n_per_group
from ..operators.sequences import prefix_aggregate
from ..session import scratch_path, use_utc
from ..sources.avro import read_avro, write_avro
from ..tables import read_table

MICROS_PER_DAY = 86_400_000_000
DEFAULT_AS_OF = "2026-12-31"


def endpoint_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile and longest duration of each endpoint's calls, as durations that occurred.

    Calls are counted per duration first, and the counts run up along the durations over many tasks, so an
    endpoint with a third of all calls is no special case.
    """
    calls = (read_table(spark, base_dir, "spans").where("duration >= 0 and endpoint_id is not null")
             .groupBy("endpoint_id", "duration").agg(F.count(F.lit(1)).alias("n")))
    running = prefix_aggregate(calls, ["endpoint_id"], ["duration"], F.col("n"), "so_far").checkpoint()
    total = running.groupBy("endpoint_id").agg(F.sum("n").alias("calls"))
    reached = {f"p{p}": F.min(F.when(F.col("so_far") * 100 >= F.col("calls") * p, F.col("duration"))) for p in (50, 95, 99)}
    return (running.join(total, "endpoint_id").groupBy("endpoint_id", "calls")
            .agg(*[least.alias(name) for name, least in reached.items()], F.max("duration").alias("longest")))


ENDPOINT_LATENCY_SQL = """
SELECT endpoint_id, COUNT(*) AS calls, quantile_disc(duration, 0.5) AS p50, quantile_disc(duration, 0.95) AS p95,
       quantile_disc(duration, 0.99) AS p99, MAX(duration) AS longest FROM spans WHERE duration >= 0 GROUP BY 1
"""


def daily_span_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans per UTC day and endpoint, repeated rows included."""
    spans = read_table(spark, base_dir, "spans")
    return (spans.groupBy(utc_date_of_micros("span_created_at").alias("span_day"), "endpoint_id")
            .agg(F.count(F.lit(1)).alias("spans")))


DAILY_SPAN_COUNTS_SQL = """
SELECT CAST(make_timestamp(span_created_at) AS DATE) AS span_day, endpoint_id, COUNT(*) AS spans
FROM spans GROUP BY 1, 2
"""


def recent_filter(as_of: str, days: int) -> Column:
    """``as_of - day(span_created_at) < days`` as a bound on the raw microsecond column."""
    first_day = dt.date.fromisoformat(as_of) - dt.timedelta(days=days - 1)
    bound = (first_day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return F.col("span_created_at") >= F.lit(bound)


def recent_spans(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                 days: int = 15) -> DataFrame:
    """Spans younger than ``days`` calendar days as of ``as_of``; future spans pass."""
    return read_table(spark, base_dir, "spans").where(recent_filter(as_of, days))


RECENT_SPANS_SQL = """
SELECT * FROM spans
WHERE DATE '2026-12-31' - CAST(make_timestamp(span_created_at) AS DATE) < 15
"""


def busiest_endpoints_per_day(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                              days: int = 15, n: int = 10) -> DataFrame:
    """Per day, the ``n`` busiest endpoints among recent spans with their three ranks."""
    spans = read_table(spark, base_dir, "spans").where(recent_filter(as_of, days))
    daily = (spans.groupBy(utc_date_of_micros("span_created_at").alias("span_day"), "endpoint_id")
             .agg(F.count(F.lit(1)).alias("spans")))
    ranked = top_n_per_group(daily, ["span_day"], [F.col("spans").desc(), F.col("endpoint_id").asc()],
                             n, rank_order=[F.col("spans").desc()])
    return ranked.select("span_day", "endpoint_id", "spans", "rnk", "dense", "rn")


BUSIEST_ENDPOINTS_PER_DAY_SQL = """
WITH d AS (
  SELECT CAST(make_timestamp(span_created_at) AS DATE) AS span_day, endpoint_id, COUNT(*) AS spans
  FROM spans WHERE DATE '2026-12-31' - CAST(make_timestamp(span_created_at) AS DATE) < 15
  GROUP BY 1, 2),
r AS (
  SELECT span_day, endpoint_id, spans,
         CAST(RANK() OVER (PARTITION BY span_day ORDER BY spans DESC) AS INTEGER) AS rnk,
         CAST(DENSE_RANK() OVER (PARTITION BY span_day ORDER BY spans DESC) AS INTEGER) AS dense,
         CAST(ROW_NUMBER() OVER (PARTITION BY span_day ORDER BY spans DESC, endpoint_id) AS INTEGER) AS rn
  FROM d)
SELECT * FROM r WHERE rn <= 10
"""


def span_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One closed interval per span: host, start and end in microseconds."""
    spans = read_table(spark, base_dir, "spans")
    return (spans.where(F.col("duration").isNotNull() & (F.col("duration") >= 0))
            .select("host_id", F.col("span_created_at").alias("start_us"),
                    (F.col("span_created_at") + F.col("duration") * 1000).alias("end_us")))


def span_interval_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal busy periods per host: overlapping or touching span intervals merged."""
    use_utc(spark)
    return interval_merge(span_intervals(spark, base_dir), "host_id", "start_us", "end_us")


_INTERVALS_SQL = """
WITH iv AS (SELECT host_id, span_created_at AS start_us, span_created_at + duration * 1000 AS end_us
            FROM spans WHERE duration IS NOT NULL AND duration >= 0),
m AS (SELECT *, MAX(end_us) OVER (PARTITION BY host_id ORDER BY start_us, end_us
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM iv),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR start_us > prev_end THEN 1 ELSE 0 END AS opens FROM m),
g AS (SELECT *, SUM(opens) OVER (PARTITION BY host_id ORDER BY start_us, end_us, opens DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f),
p AS (SELECT host_id, k, MIN(start_us) AS start_us, MAX(end_us) AS end_us, COUNT(*) AS spans
      FROM g GROUP BY host_id, k)
"""

SPAN_INTERVAL_MERGE_SQL = _INTERVALS_SQL + "SELECT host_id, start_us, end_us, spans FROM p"

SPAN_INTERVAL_GROUP_IDS_SQL = _INTERVALS_SQL + """,
n AS (SELECT host_id, k, ROW_NUMBER() OVER (ORDER BY host_id, start_us) AS group_id FROM p)
SELECT g.host_id, g.start_us, g.end_us, n.group_id FROM g JOIN n ON n.host_id = g.host_id AND n.k = g.k
"""


def span_interval_group_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each span interval labelled with its busy period, numbered across all hosts."""
    labelled = interval_group_ids(span_intervals(spark, base_dir), "host_id", "start_us", "end_us")
    return labelled.select("host_id", "start_us", "end_us", "group_id")


def span_interval_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and interval endpoint, the number of span intervals still open."""
    return interval_concurrency(span_intervals(spark, base_dir), "host_id", "start_us", "end_us",
                                point="point_us")


SPAN_INTERVAL_CONCURRENCY_SQL = """
WITH iv AS (SELECT host_id, span_created_at AS start_us, span_created_at + duration * 1000 AS end_us
            FROM spans WHERE duration IS NOT NULL AND duration >= 0),
e AS (SELECT host_id, start_us AS point_us, 1 AS d FROM iv UNION ALL
      SELECT host_id, end_us AS point_us, -1 AS d FROM iv),
n AS (SELECT host_id, point_us, SUM(d) AS net FROM e GROUP BY 1, 2)
SELECT host_id, point_us,
       CAST(SUM(net) OVER (PARTITION BY host_id ORDER BY point_us) AS BIGINT) AS open
FROM n
"""


def spans_avro_round_trip(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write spans as Avro, read them back renamed by position, with typed times."""
    use_utc(spark)
    spans = read_table(spark, base_dir, "spans")
    names = spans.columns
    target = path or scratch_path(spark, "spans-avro")
    write_avro(spans, target)
    back = read_avro(spark, target, names)
    return back.withColumns({
        "created_at": F.timestamp_micros("span_created_at"),
        "created_date": utc_date_of_micros("span_created_at"),
        "row_created_at": F.timestamp_millis("row_create_ts"),
    })


SPANS_AVRO_ROUND_TRIP_SQL = """
SELECT *, make_timestamp(span_created_at)::TIMESTAMPTZ AS created_at,
       CAST(make_timestamp(span_created_at) AS DATE) AS created_date,
       make_timestamp(row_create_ts * 1000)::TIMESTAMPTZ AS row_created_at
FROM spans
"""


def error_rate_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint: spans, spans with an error, the error share and percentage."""
    spans = read_table(spark, base_dir, "spans")
    return flag_rate_by_key(spans, ["endpoint_id"], F.col("error_occurred").cast("int"),
                            count="spans", total="errors", mean="error_rate", percent="error_percent")


ERROR_RATE_BY_ENDPOINT_SQL = """
SELECT endpoint_id, COUNT(*) AS spans, CAST(SUM(CAST(error_occurred AS INTEGER)) AS BIGINT) AS errors,
       SUM(CAST(error_occurred AS INTEGER)) / COUNT(*) AS error_rate,
       100.0 * SUM(CAST(error_occurred AS INTEGER)) / COUNT(*) AS error_percent
FROM spans GROUP BY endpoint_id
"""


def hourly_error_rate_by_endpoint(spark: SparkSession, base_dir: str, width: str = "1 hour") -> DataFrame:
    """Per endpoint and epoch-aligned window of span creation time: spans, errors, percent."""
    use_utc(spark)
    spans = read_table(spark, base_dir, "spans").select(
        "endpoint_id", F.timestamp_micros("span_created_at").alias("ts"),
        F.col("error_occurred").cast("int").alias("flag"))
    return tumbling_rate(spans, ["endpoint_id"], "ts", "flag", width, count="spans", total="errors",
                         percent="error_percent")


HOURLY_ERROR_RATE_BY_ENDPOINT_SQL = """
WITH t AS (SELECT endpoint_id, span_created_at - (((span_created_at % 3600000000) + 3600000000) % 3600000000) AS w,
                  CAST(error_occurred AS INTEGER) AS flag FROM spans)
SELECT endpoint_id, make_timestamp(w)::TIMESTAMPTZ AS window_start,
       make_timestamp(w + 3600000000)::TIMESTAMPTZ AS window_end, COUNT(*) AS spans,
       CAST(SUM(flag) AS BIGINT) AS errors, 100.0 * SUM(flag) / COUNT(*) AS error_percent
FROM t GROUP BY endpoint_id, w
"""
