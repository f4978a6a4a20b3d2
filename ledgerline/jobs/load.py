"""Whole load jobs for landed requests.

Measurement load: gate the request files, **append** the request, merchant and audience
tables and the member table (partitioned by process date), write the undeclared-file and
summary reports as single named CSV files, and log every step.

Control-group load: gate, **overwrite the run date's partition** of three tables (a rerun
for the same date leaves them unchanged) and write the missing-file and summary reports.

Member lines are stored once, however many requests declare their file.  The audiences that
requests ask for are views, which join the stored lines with the declared files.

Row counts per target come from ``Observation`` metrics collected while writing, so no
target is computed twice.  Reports and the rows of the views are counted from per-file line
counts and declaration counts, never from the joined member rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc
from ..sinks.files import write_json_lines, write_named_csv
from ..sources.files import scan_lines_with_filename
from . import catalog
from . import requests as rq


_written = catalog.written_rows


class _Steps:
    """Record every step: status 0 with the row count, or status 1 and re-raise.

    The run log is appended once, by :meth:`flush`, also when a step failed; inputs
    shared by several steps are persisted for the run and released there.
    """

    def __init__(self, spark: SparkSession, audit_table: str, job: str, run_ts: str):
        self.spark, self.audit_table, self.job, self.run_ts = spark, audit_table, job, run_ts
        self.counts: list[tuple[str, int]] = []
        self.log: list[tuple[str, str, str, int, str]] = []
        self.kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist an input several steps read (the parsed request lines) until flush."""
        df = df.persist()
        self.kept.append(df)
        return df

    def run(self, step: str, target: str, fn: Callable[[], int]) -> int:
        try:
            rows = fn()
        except Exception as exc:
            self.log.append((self.job, step, target, 1, str(exc)))
            raise
        self.log.append((self.job, step, target, 0, f"{rows} rows"))
        self.counts.append((step, rows))
        return rows

    def flush(self) -> None:
        try:
            catalog.audit_rows(self.spark, self.audit_table, self.log, self.run_ts)
        finally:
            for df in self.kept:
                df.unpersist()
            self.kept, self.log = [], []

    def result(self) -> DataFrame:
        return self.spark.createDataFrame(self.counts, "target string, rows bigint")


def _gate(request_lines: DataFrame, folder: str, quarantine: str) -> DataFrame:
    gated = rq.gate_request_lines(request_lines.where(F.col("folder") == folder))
    write_json_lines(gated.where(~F.col("accepted")).select("line_id", "folder", "file_name", "body", "reason"),
                     quarantine)
    return gated.where("accepted")


def load_measurement(request_lines: DataFrame, member_lines: DataFrame, database: str, run_ts: str,
                     report_dir: str, quarantine: str, stamp: str) -> DataFrame:
    """Load measurement requests; returns ``(target, rows)`` per written target."""
    use_utc(request_lines.sparkSession)
    steps = _Steps(request_lines.sparkSession, f"{database}.run_log", "load_measurement_requests", run_ts)
    try:
        _load_measurement(steps, request_lines, member_lines, database, run_ts, report_dir, quarantine, stamp)
    finally:
        steps.flush()
    return steps.result()


def _load_measurement(steps: _Steps, request_lines: DataFrame, member_lines: DataFrame, database: str,
                      run_ts: str, report_dir: str, quarantine: str, stamp: str) -> _Steps:
    ts = F.lit(run_ts).cast("timestamp")
    stamp_cols = {"process_ts": ts, "create_ts": ts}
    accepted = _gate(request_lines, rq.MEASUREMENT_FOLDER, quarantine)
    measurement = steps.keep(rq.parse_measurement(accepted))

    request = (rq.date_range_rows(measurement, ts).withColumn("create_ts", ts)
               .select("request_id", "process_ts", "create_ts", "description", "start_date", "end_date",
                       "request_date", *rq.METRIC_FLAGS))
    merchants = (rq.merchant_rows(measurement).withColumns(stamp_cols)
                 .select("request_id", "process_ts", "create_ts", "merchants", "merchant_id"))
    audiences = rq.measurement_audience_rows(measurement)
    load_id = F.lit(uuid.uuid4().hex).alias("load_id")  # a view must not join the lines of one run with another's files
    request_audience = (audiences.withColumns(stamp_cols)
                        .select("request_id", "process_ts", "create_ts", "audience_id", "uri", "source",
                                F.col("declared_count").alias("count"), load_id))
    members = rq.counted_members(member_lines, strip=rq.WHITE_SPACE)
    stored = members.withColumns(stamp_cols).select(
        "process_ts", "create_ts", "file_name", F.col("member").alias("member_hash"), load_id, F.to_date(ts).alias("process_date"))

    for name, df in [("request", request), ("request_merchant", merchants), ("request_audience", request_audience)]:
        table = f"{database}.{name}"
        steps.run(name, table, lambda df=df, table=table: _written(df, lambda d: catalog.table_append(d, table)))

    per_file = steps.keep(rq.lines_per_file(members))
    undeclared = rq.undeclared_files(members, audiences, per_file)
    summary = rq.member_summary(members, audiences, per_file)

    def store_members() -> int:
        catalog.table_append(stored, f"{database}.audience_member", ["process_date"])
        steps.spark.sql(AUDIENCE_VIEW.format(db=database))
        return _total(summary, "file_rows")

    steps.run("audience", f"{database}.audience", store_members)
    steps.run("undeclared_report", f"undeclared_files_{stamp}.csv", lambda: _written(
        undeclared, lambda d: write_named_csv(d, report_dir, f"undeclared_files_{stamp}.csv")))
    steps.run("summary_report", f"audience_summary_{stamp}.csv", lambda: _written(
        summary, lambda d: write_named_csv(d, report_dir, f"audience_summary_{stamp}.csv")))
    return steps


AUDIENCE_VIEW = """
CREATE VIEW IF NOT EXISTS {db}.audience AS
SELECT a.request_id, m.process_ts, m.create_ts, a.audience_id, m.file_name, m.member_hash, '' AS impression_window,
       m.process_date
FROM {db}.audience_member m LEFT JOIN {db}.request_audience a ON a.load_id = m.load_id AND a.uri = m.file_name
"""

CONTROL_AUDIENCE_VIEW = """
CREATE VIEW IF NOT EXISTS {db}.control_audience AS
SELECT a.id, a.audience_id, m.member_hash, m.process_date
FROM {db}.control_member m
JOIN (SELECT id, uri, process_date, min(audience_id) AS audience_id FROM {db}.control_request_audience
      GROUP BY id, uri, process_date) a ON a.process_date = m.process_date AND a.uri = m.file_name
"""


def _total(counts: DataFrame, column: str) -> int:
    return int(counts.agg(F.sum(column)).first()[0] or 0)


MEMBER_FILES_JOB = "load_member_files"


def load_member_files(spark: SparkSession, folder: str, table: str, process_date: str, run_ts: str, audit_table: str) -> int:
    """Append the members listed in a folder of gzip files to one day of the member table.

    Every line is stored once under its file's name; other days stay as they are.  A gzip file is read by
    one task, large ones first, and its lines are then spread over the tasks that write.
    """
    day = {"process_date": process_date}
    try:
        lines = scan_lines_with_filename(spark, folder, "member_hash").withColumn("line_id", F.lit(None).cast("bigint"))
        members = rq.counted_members(lines).select("file_name", "member")
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} (file_name string, member string, process_date date) USING parquet "
                      "PARTITIONED BY (process_date)")
        rows = _written(members.hint("rebalance"), lambda d: catalog.table_insert_partition(d, table, day))
    except Exception as error:
        catalog.audit(spark, audit_table, MEMBER_FILES_JOB, "members", table, 1, str(error), run_ts)
        raise
    catalog.audit(spark, audit_table, MEMBER_FILES_JOB, "members", table, 0, f"{rows} rows", run_ts)
    return rows


def load_control_group(request_lines: DataFrame, member_lines: DataFrame, database: str,
                       process_date: str, report_dir: str, quarantine: str, stamp: str,
                       run_ts: str) -> DataFrame:
    """Load control-group requests, replacing only ``process_date`` in three tables."""
    use_utc(request_lines.sparkSession)
    steps = _Steps(request_lines.sparkSession, f"{database}.run_log", "load_control_group_requests", run_ts)
    try:
        _load_control_group(steps, request_lines, member_lines, database, process_date, report_dir,
                            quarantine, stamp)
    finally:
        steps.flush()
    return steps.result()


def _load_control_group(steps: _Steps, request_lines: DataFrame, member_lines: DataFrame, database: str,
                        process_date: str, report_dir: str, quarantine: str, stamp: str) -> _Steps:
    day = F.lit(process_date).cast("date")
    accepted = _gate(request_lines, rq.CONTROL_GROUP_FOLDER, quarantine)
    control = steps.keep(rq.parse_control(accepted))
    requests = rq.control_request_rows(control, day).drop("line_id")
    audiences = rq.control_audience_rows(control)
    request_audience = audiences.select(F.col("request_id").alias("id"), "audience_id", "uri",
                                        F.col("declared_count").alias("count"), day.alias("process_date"))
    members = rq.counted_members(member_lines)
    declared = audiences.select(F.col("uri").alias("file_name")).distinct()
    stored = (members.join(declared, "file_name", "left_semi")
              .select("file_name", F.col("member").alias("member_hash"), day.alias("process_date")))
    partition = {"process_date": process_date}

    for name, df in [("control_request", requests), ("control_request_audience", request_audience)]:
        table = f"{database}.{name}"
        steps.run(name, table, lambda df=df, table=table:
                  _written(df, lambda d: catalog.table_replace_partition(d, table, partition)))

    per_file = steps.keep(rq.lines_per_file(members))
    missing = rq.missing_control_files(audiences, members, per_file)
    summary = rq.control_summary(audiences, members, per_file)

    def store_members() -> int:
        catalog.table_replace_partition(stored, f"{database}.control_member", partition)
        steps.spark.sql(CONTROL_AUDIENCE_VIEW.format(db=database))
        return _total(summary, "aud_count")

    steps.run("control_audience", f"{database}.control_audience", store_members)
    steps.run("missing_report", f"control_missing_files_{stamp}.csv", lambda: _written(
        missing, lambda d: write_named_csv(d, report_dir, f"control_missing_files_{stamp}.csv")))
    steps.run("summary_report", f"control_summary_{stamp}.csv", lambda: _written(
        summary, lambda d: write_named_csv(d, report_dir, f"control_summary_{stamp}.csv")))
    return steps
