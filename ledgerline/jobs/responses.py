"""Response side of the measurement service: metrics per channel, nested documents,
response files with a manifest, and the staging-to-history merge.

Documents are built with three stacked aggregations (channel -> audience -> date range
-> request) and serialised with ``to_json`` on the executors; each document is written
to its own file by one task, so bodies never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir, use_utc
from ..sinks.files import write_file_per_key, write_lines_file
from . import catalog

GROUP_KEYS = ["request_id", "description", "start_date", "end_date", "audience_id", "card_present_ind"]

# Metric column -> (name in a response document, decimal places in a response).
METRICS = {
    "transaction_amount": ("transactionAmount", 2),
    "transaction_count": ("transactionCount", 0),
    "matched_ids_count": ("matchedIdsCount", 0),
    "transactor_count": ("transactorCount", 0),
    "stddev_spend_transactor": ("stdDevSpendByTransactor", 4),
    "stddev_txncnt_transactor": ("stdDevTxnCntByTransactor", 4),
    "stddev_spend_txn": ("stdDevSpendByTxn", 4),
}

STATUS_CODE = "SUCCESS"
STD_DEV_TYPE = "SAMPLE"
EMPTY_STAGING_MESSAGE = "No output data to generate output"


def channel_metrics(staging: DataFrame) -> DataFrame:
    """Per request, date range, audience and channel: the greatest merchant id and the
    maximum of each metric, rounded half up for the response."""
    aggs = [F.max("merchant_id").alias("merchants")]
    aggs += [F.round(F.max(c), places).alias(c) for c, (_, places) in METRICS.items()]
    grouped = staging.groupBy(*GROUP_KEYS).agg(*aggs)
    return grouped.select(
        *GROUP_KEYS[:5], F.col("card_present_ind").alias("channel"), "merchants",
        F.lit(STATUS_CODE).alias("status_code"), *METRICS.keys(),
        F.lit(STD_DEV_TYPE).alias("std_dev_type"))


def response_documents(metrics: DataFrame, prefix: str, stamp: str) -> DataFrame:
    """One ``(request_id, filename, json)`` row per request from channel metrics.

    The metrics are hash-partitioned by request once; every nesting level groups by keys
    that begin with the request id, so none of them shuffles again.
    """
    metrics = metrics.repartition("request_id")
    metric = F.struct(F.col("channel"), F.col("status_code").alias("statusCode"),
                      *[F.col(c).alias(name) for c, (name, _) in METRICS.items()],
                      F.col("std_dev_type").alias("stdDevType"))
    per_audience = (metrics.groupBy("request_id", "description", "start_date", "end_date", "audience_id")
                    .agg(F.sort_array(F.collect_set("merchants")).alias("merchants"),
                         F.sort_array(F.collect_list(metric), asc=False).alias("metrics")))
    keyed = F.struct(F.col("audience_id").alias("_k"), F.col("merchants"),
                     F.col("audience_id").alias("audienceId"), F.col("metrics"))
    per_range = (per_audience.groupBy("request_id", "description", "start_date", "end_date")
                 .agg(F.sort_array(F.collect_list(keyed)).alias("_ll_aud")))
    audiences = F.transform("_ll_aud", lambda a: F.struct(a["merchants"].alias("merchants"),
                                                            a["audienceId"].alias("audienceId"),
                                                            a["metrics"].alias("metrics")))
    result = F.struct(F.struct(F.col("description"), F.col("start_date").alias("startDate"),
                               F.col("end_date").alias("endDate")).alias("dateRange"),
                      audiences.alias("dateRangeResults"))
    per_request = (per_range.groupBy("request_id")
                   .agg(F.sort_array(F.collect_list(result), asc=False).alias("results")))
    doc = F.struct(F.col("request_id").alias("requestId"), F.col("results"))
    return per_request.select(
        "request_id",
        F.concat(F.lit(prefix), F.col("request_id"), F.lit(f"_{stamp}.json")).alias("filename"),
        F.to_json(doc).alias("json"))


def append_new_rows(staging: DataFrame, history_table: str) -> int:
    """Append staging rows not yet in the history (all columns, nulls equal).

    Repeated staging rows collapse to one, and a rerun appends nothing.  Staging is
    left untouched.  The new rows are frozen with a checkpoint and counted; the append
    is verified by the number of rows the write itself reports, so the history is
    scanned once (for the anti join) and never re-counted.
    """
    spark = staging.sparkSession
    distinct = staging.distinct()
    if not spark.catalog.tableExists(history_table):
        distinct.limit(0).write.format("parquet").saveAsTable(history_table)
    history = spark.table(history_table)
    cond = [distinct[c].eqNullSafe(history[c]) for c in staging.columns]
    ensure_rdd_checkpoint_dir(spark)
    new_rows = distinct.join(history, cond, "left_anti").checkpoint(eager=True)
    added = new_rows.count()
    written = catalog.written_rows(new_rows, lambda d: catalog.table_append(d, history_table))
    if written != added:
        raise RuntimeError(f"history append not verified: {written} rows written, {added} expected")
    return added


def generate_responses(staging: DataFrame, out_dir: str, history_table: str, audit_table: str,
                       run_ts: str, stamp: str, prefix: str = "response_",
                       job: str = "generate_responses") -> list[tuple[str, str]]:
    """Write one response file per request and a manifest, then merge staging into history.

    Empty staging writes nothing, leaves history unchanged and logs a failure row.
    Returns ``(file_name, kind)`` for each written file, the manifest last.
    """
    spark = staging.sparkSession
    use_utc(spark)
    if staging.isEmpty():
        catalog.audit(spark, audit_table, job, "responses", out_dir, 1, EMPTY_STAGING_MESSAGE, run_ts)
        return []
    log: list[tuple[str, str, str, int, str]] = []
    try:
        docs = response_documents(channel_metrics(staging), prefix, stamp)
        names = write_file_per_key(docs, "filename", "json", out_dir)
        log.append((job, "responses", out_dir, 0, f"{len(names)} files"))
        manifest = f"{prefix}{stamp}.tag"
        write_lines_file(spark, f"{out_dir.rstrip('/')}/{manifest}", names)
        log.append((job, "manifest", manifest, 0, ""))
        added = append_new_rows(staging, history_table)
        log.append((job, "history", history_table, 0, f"{added} rows"))
    except Exception as exc:
        log.append((job, "failed", out_dir, 1, str(exc)))
        raise
    finally:
        catalog.audit_rows(spark, audit_table, log, run_ts)
    return [(n, "response") for n in names] + [(manifest, "manifest")]


def written_files(spark: SparkSession, out_dir: str, files: list[tuple[str, str]]) -> DataFrame:
    """The written files read back: name, kind and physical line count."""
    kinds = spark.createDataFrame(files, "file_name string, kind string")
    if not files:
        return kinds.withColumn("lines", F.lit(0).cast("bigint"))
    lines = (spark.read.text(out_dir.rstrip("/") + "/*")
             .select(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    return kinds.join(lines, "file_name", "left").select(
        "file_name", "kind", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
