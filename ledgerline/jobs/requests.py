"""Measurement and control-group requests: gate, flatten, and match audience members.

A request arrives as one JSON object per line of a request file.  A file with any line
that is not a JSON object is rejected whole.  Accepted lines are flattened into request,
merchant and audience rows, and delivered member lines are matched to declared audience
files by name.

Member files are the largest input and one shared file may hold a large share of all
lines.  Member lines are therefore only ever joined against declared audiences (one row
per request and audience) or pre-aggregated per file before a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.nested import membership_flags, retype_array_fields

MEASUREMENT_FOLDER = "incoming/measurement"
CONTROL_GROUP_FOLDER = "incoming/control_group"

# Output flag column -> metric name as written in a request, in response order.
METRIC_FLAGS = {
    "transaction_amount": "transactionAmount",
    "transaction_count": "transactionCount",
    "matched_ids_count": "matchedIdsCount",
    "transactor_count": "transactorCount",
    "stddev_spend_txn": "stdDevSpendByTxn",
    "stddev_spend_transactor": "stdDevSpendByTransactor",
    "stddev_txncnt_transactor": "stdDevTxnCntByTransactor",
}

MEASUREMENT_SCHEMA = (
    "dateRanges array<struct<description:string,startDate:string,endDate:string>>, "
    "metrics array<string>, merchants array<string>, "
    "audiences array<struct<id:string,uri:string,source:string,count:bigint>>")

CONTROL_SCHEMA = (
    "id string, mediaPeriod struct<startDate:string,endDate:string>, "
    "testPeriod struct<startDate:string,endDate:string>, merchants array<string>, "
    "audiences array<struct<id:string,uri:string,count:bigint>>")


def is_json_object(body: str | Column) -> Column:
    """True when the text (surrounding white space allowed) is one JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    # Nothing stands before or after it if it fits into an array and into an object: no text closes both.
    in_array = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), b, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(b).isNotNull() & in_array & in_object, F.lit(False))


def gate_request_lines(lines: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to each request line.

    ``invalid_json`` marks a line that is not a JSON object, ``file_rejected`` a valid
    line of a file holding an invalid one.  Validity per file is a grouped aggregate
    joined back by file name, so no file's lines are gathered in one task.
    """
    checked = lines.withColumn("_ll_ok", is_json_object("body"))
    files = checked.groupBy("file_name").agg(F.bool_and("_ll_ok").alias("_ll_file_ok"))
    gated = checked.join(files, "file_name")
    reason = (F.when(~F.col("_ll_ok"), "invalid_json")
              .when(~F.col("_ll_file_ok"), "file_rejected"))
    return (gated.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_ll_ok", "_ll_file_ok"))


def request_id(*names: str, body: str = "body") -> Column:
    """The first of the named fields that a request has."""
    return F.coalesce(*(F.get_json_object(body, f"$.{name}") for name in names))


def parse_measurement(accepted: DataFrame) -> DataFrame:
    """Accepted measurement lines with ``request_id`` and the parsed request ``r``."""
    return (accepted.where(F.col("folder") == MEASUREMENT_FOLDER)
            .select("line_id", "file_name", "body", request_id("requestId", "requestid").alias("request_id"),
                    F.from_json("body", MEASUREMENT_SCHEMA).alias("r")))


def parse_control(accepted: DataFrame) -> DataFrame:
    """Accepted control-group lines with the parsed request ``r``."""
    return (accepted.where(F.col("folder") == CONTROL_GROUP_FOLDER)
            .select("line_id", "file_name", "body", F.from_json("body", CONTROL_SCHEMA).alias("r"),
                    request_id("requestId", "requestid", "id").alias("request_id")))


def date_range_rows(measurement: DataFrame, run_ts: Column) -> DataFrame:
    """One row per request line and date range with the seven metric flags."""
    flags = membership_flags("r.metrics", METRIC_FLAGS)
    exploded = measurement.select("line_id", "request_id", "r", F.explode("r.dateRanges").alias("dr"))
    return exploded.select(
        "line_id", "request_id", run_ts.alias("process_ts"),
        F.col("dr.description").alias("description"), F.col("dr.startDate").alias("start_date"),
        F.col("dr.endDate").alias("end_date"), F.to_date(run_ts).alias("request_date"),
        *[c.alias(n) for n, c in flags.items()])


def merchant_rows(measurement: DataFrame) -> DataFrame:
    """One row per request line and merchant, with the comma-joined merchant list."""
    return measurement.select("line_id", "request_id",
                              F.array_join("r.merchants", ",").alias("merchants"),
                              F.explode("r.merchants").alias("merchant_id"))


def measurement_audience_rows(measurement: DataFrame) -> DataFrame:
    """One row per audience declared by a measurement request line."""
    m = measurement.select("line_id", F.lit("measurement").alias("kind"), "request_id",
                           F.explode("r.audiences").alias("a"))
    return m.select("line_id", "kind", "request_id", F.col("a.id").alias("audience_id"),
                    F.col("a.uri").alias("uri"), F.col("a.source").alias("source"),
                    F.col("a.count").alias("declared_count"))


def control_audience_rows(control: DataFrame) -> DataFrame:
    """One row per audience declared by a control-group request line (no source)."""
    c = control.select("line_id", F.lit("control_group").alias("kind"),
                       "request_id", F.explode("r.audiences").alias("a"))
    return c.select("line_id", "kind", "request_id", F.col("a.id").alias("audience_id"),
                    F.col("a.uri").alias("uri"), F.lit(None).cast("string").alias("source"),
                    F.col("a.count").alias("declared_count"))


def audience_rows(measurement: DataFrame, control: DataFrame) -> DataFrame:
    """One row per declared audience of either kind of request."""
    return measurement_audience_rows(measurement).unionByName(control_audience_rows(control))


MEMBER_TRIM = " \r"
WHITE_SPACE = " \t\n\r\f\v"


def counted_members(member_lines: DataFrame, strip: str = MEMBER_TRIM) -> DataFrame:
    """Member lines whose hash is non-empty after trimming ``strip`` characters (by
    default spaces and carriage returns) from both ends; ``member`` is the trimmed hash."""
    member = F.btrim(F.col("member_hash"), F.lit(strip))
    return (member_lines.withColumn("member", member).where(F.col("member") != "")
            .select("line_id", "file_name", "member"))


def match_members(members: DataFrame, audiences: DataFrame) -> DataFrame:
    """Each counted line with every audience declaring its file; unmatched lines keep null ids.

    A left join on file name: the audience side has one row per declared audience, so
    Spark broadcasts it when small; otherwise adaptive execution splits a hot file.
    A file's lines are stored together, and each gives a row per audience.  They are dealt
    out first, so that no task makes all rows of a file that very many audiences declare.
    """
    declared = audiences.select(F.col("uri").alias("_ll_uri"), "request_id", "audience_id")
    members = members.repartition("line_id", "member")
    joined = members.join(declared, members.file_name == declared._ll_uri, "left")
    return joined.select("line_id", "file_name", "request_id", "audience_id", "member",
                         F.lit("").alias("impression_window"))


def undeclared_files(members: DataFrame, audiences: DataFrame,
                     per_file: DataFrame | None = None) -> DataFrame:
    """Delivered files that no request with an id declares, with their counted lines.

    Works on per-file line counts (pass ``per_file`` to share them between reports), so
    the member lines are aggregated once and never repeated per declaring audience.
    """
    declared = (audiences.where(F.col("request_id").isNotNull() & F.col("uri").isNotNull())
                .select(F.col("uri").alias("file_name")).distinct())
    per_file = per_file if per_file is not None else lines_per_file(members)
    return (per_file.join(declared, "file_name", "left_anti")
            .select("file_name", F.lit(0).cast("bigint").alias("aud_count"),
                    F.col("lines").alias("file_rows")))


def member_summary(members: DataFrame, audiences: DataFrame,
                   per_file: DataFrame | None = None) -> DataFrame:
    """Matched member rows per request and delivered file, as the member match yields them.

    A file declared ``k`` times by a request gives ``k`` rows per line; a delivered file
    that no audience declares forms the null-request group with one row per line, which
    counts 0 in ``aud_count``.  Computed from per-file line counts and per-request
    declaration counts, without forming the matched rows.
    """
    per_file = per_file if per_file is not None else lines_per_file(members)
    declared = audiences.groupBy("request_id", F.col("uri").alias("file_name")).agg(
        F.count(F.lit(1)).alias("_ll_k"))
    matched = declared.join(per_file, "file_name").select(
        "request_id", "file_name", (F.col("_ll_k") * F.col("lines")).alias("file_rows"))
    any_audience = audiences.select(F.col("uri").alias("file_name")).distinct()
    unmatched = per_file.join(any_audience, "file_name", "left_anti").select(
        F.lit(None).cast("string").alias("request_id"), "file_name", F.col("lines").alias("file_rows"))
    rows = matched.unionByName(unmatched)
    aud = F.when(F.col("request_id").isNotNull(), F.col("file_rows")).otherwise(F.lit(0))
    return rows.select("request_id", "file_name", aud.cast("bigint").alias("aud_count"),
                       F.col("file_rows").cast("bigint").alias("file_rows"))


def lines_per_file(members: DataFrame) -> DataFrame:
    """Counted member lines per file, aggregated before any join."""
    return members.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def control_request_rows(control: DataFrame, process_date: Column) -> DataFrame:
    """One row per control-group request line and merchant with both period bounds."""
    return control.select(
        "line_id", F.col("r.id").alias("id"),
        F.col("r.mediaPeriod.startDate").alias("mp_start_date"),
        F.col("r.mediaPeriod.endDate").alias("mp_end_date"),
        F.col("r.testPeriod.startDate").alias("tp_start_date"),
        F.col("r.testPeriod.endDate").alias("tp_end_date"),
        F.explode("r.merchants").alias("merchant_id"), process_date.alias("process_date"))


def missing_control_files(control_audiences: DataFrame, members: DataFrame,
                          per_file: DataFrame | None = None) -> DataFrame:
    """Declared control-group files with no counted member line."""
    files = per_file if per_file is not None else members
    delivered = files.select(F.col("file_name").alias("_ll_f")).distinct()
    declared = control_audiences.select(F.col("request_id").alias("id"), "audience_id", "uri").distinct()
    missing = declared.join(delivered, declared.uri == delivered._ll_f, "left_anti")
    return missing.withColumn("aud_count", F.lit(0).cast("bigint"))


def control_summary(control_audiences: DataFrame, members: DataFrame,
                    per_file: DataFrame | None = None) -> DataFrame:
    """Counted lines per distinct declared (request, file); a file counts once per request."""
    declared = control_audiences.select(F.col("request_id").alias("id"), "uri").distinct()
    counts = per_file if per_file is not None else lines_per_file(members)
    joined = declared.join(counts, declared.uri == counts.file_name, "left")
    return joined.select("id", "uri", F.coalesce("lines", F.lit(0)).cast("bigint").alias("aud_count"))


def retyped_date_ranges(measurement: DataFrame) -> DataFrame:
    """Date ranges with ``startDate`` and ``endDate`` as dates (null unless yyyy-MM-dd)."""
    def as_date(c: Column) -> Column:
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))

    ranges = retype_array_fields("r.dateRanges", {"startDate": as_date, "endDate": as_date})
    return measurement.select("line_id", "request_id", ranges.alias("date_ranges"))
