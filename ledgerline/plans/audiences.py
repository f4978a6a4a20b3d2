"""Whether the audiences that requests declare have arrived, how large they are and how much they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs import requests as rq
from ..session import ensure_rdd_checkpoint_dir
from ..tables import read_table
from .requests import _AUDIENCES_SQL, accepted_lines, gated_lines, request_audiences


def delivery_check(audiences: DataFrame, member_lines: DataFrame) -> DataFrame:
    """Each declared audience once, with the lines its file really holds and the difference.

    Lines are counted per file first, so they never meet the declarations one by one.
    """
    declared = audiences.select("kind", "request_id", "audience_id", "uri", "declared_count").distinct()
    per_file = rq.lines_per_file(rq.counted_members(member_lines)).withColumnRenamed("file_name", "uri")
    found = declared.join(per_file, "uri", "left").withColumn("delivered", F.coalesce("lines", F.lit(0)).cast("bigint"))
    return found.select("kind", "request_id", "audience_id", "uri", "declared_count", "delivered",
                        (F.col("delivered") - F.col("declared_count")).alias("difference"))


def audience_delivery_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against delivered members of every audience file that a request names."""
    return delivery_check(request_audiences(spark, base_dir), read_table(spark, base_dir, "member_lines"))


AUDIENCE_DELIVERY_CHECK_SQL = _AUDIENCES_SQL + """
SELECT d.*, COALESCE(n, 0) AS delivered, COALESCE(n, 0) - declared_count AS difference
FROM (SELECT DISTINCT kind, request_id, audience_id, uri, declared_count FROM aud) d
LEFT JOIN (SELECT file_name, COUNT(*) AS n FROM mem GROUP BY 1) m ON m.file_name = d.uri
"""


def file_overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``members_a``, ``members_b`` and ``shared`` for each distinct pair of files ``uri_a`` and ``uri_b``.

    ``members`` holds each member of a file once.  The members of a pair's smaller file are looked up in
    the larger one, under file and member together: a file that everyone shares is neither gathered in one
    task nor sent along for each small file that is compared with it.
    """
    pairs = pairs.select("uri_a", "uri_b").distinct()
    sizes = members.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        own = sizes.select(F.col("file_name").alias(f"uri_{side}"), F.col("n").alias(f"members_{side}"))
        pairs = pairs.join(own, f"uri_{side}", "left").na.fill(0, [f"members_{side}"])
    a_first = F.col("members_a") <= F.col("members_b")
    asked = pairs.select("uri_a", "uri_b", F.when(a_first, F.col("uri_a")).otherwise(F.col("uri_b")).alias("file_name"),
                         F.when(a_first, F.col("uri_b")).otherwise(F.col("uri_a")).alias("larger"))
    larger = members.withColumnRenamed("file_name", "larger")
    shared = (asked.join(members, "file_name").join(larger, ["larger", "member"])
              .groupBy("uri_a", "uri_b").agg(F.count(F.lit(1)).alias("shared")))
    return pairs.join(shared, ["uri_a", "uri_b"], "left").na.fill(0, ["shared"])


def audience_overlap(audiences: DataFrame, member_lines: DataFrame) -> DataFrame:
    """How many members each two audience files of a request share; repeats and upper case do not matter."""
    declared = audiences.where("request_id is not null and uri is not null").select("kind", "request_id", "uri").distinct()
    pairs = (declared.withColumnRenamed("uri", "uri_a").join(declared.withColumnRenamed("uri", "uri_b"), ["kind", "request_id"])
             .where("uri_a < uri_b"))
    wanted = declared.select(F.col("uri").alias("file_name")).distinct()
    ensure_rdd_checkpoint_dir(member_lines.sparkSession)
    members = (rq.counted_members(member_lines).join(wanted, "file_name", "left_semi")
               .select("file_name", F.lower("member").alias("member")).distinct().checkpoint())
    return (pairs.join(file_overlaps(pairs, members), ["uri_a", "uri_b"])
            .select("kind", "request_id", "uri_a", "uri_b", "members_a", "members_b", "shared"))


def request_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared members of the audiences within each request, whose spend is measured more than once."""
    return audience_overlap(request_audiences(spark, base_dir), read_table(spark, base_dir, "member_lines"))


REQUEST_AUDIENCE_OVERLAP_SQL = _AUDIENCES_SQL + """,
d AS (SELECT DISTINCT kind, request_id, uri FROM aud WHERE request_id IS NOT NULL AND uri IS NOT NULL),
m AS (SELECT DISTINCT file_name, lower(member) AS member FROM mem),
n AS (SELECT file_name, COUNT(*) AS n FROM m GROUP BY 1),
p AS (SELECT a.kind, a.request_id, a.uri AS uri_a, b.uri AS uri_b FROM d a
      JOIN d b ON a.kind = b.kind AND a.request_id = b.request_id AND a.uri < b.uri),
s AS (SELECT uri_a, uri_b, COUNT(*) AS shared FROM (SELECT DISTINCT uri_a, uri_b FROM p) q
      JOIN m x ON x.file_name = uri_a JOIN m y ON y.file_name = uri_b AND y.member = x.member GROUP BY 1, 2)
SELECT kind, request_id, uri_a, uri_b, COALESCE(na.n, 0) AS members_a, COALESCE(nb.n, 0) AS members_b,
       COALESCE(shared, 0) AS shared
FROM p LEFT JOIN n na ON na.file_name = uri_a LEFT JOIN n nb ON nb.file_name = uri_b LEFT JOIN s USING (uri_a, uri_b)
"""


def request_states(gated: DataFrame, member_lines: DataFrame, measured_ids: DataFrame) -> DataFrame:
    """Where each landed request file stands: rejected, measured, waiting for audience files, or ready.

    ``gated`` are all request lines after the gate, ``measured_ids`` the ids that have results (``request_id``).
    ``missing`` lists the declared audience files that have not arrived.
    """
    key = ["folder", "file_name"]
    accepted = gated.where("accepted")
    lines = [parsed.select(F.lit(folder).alias("folder"), "file_name", "request_id", F.col("r.audiences.uri").alias("uris"))
             for folder, parsed in ((rq.MEASUREMENT_FOLDER, rq.parse_measurement(accepted)),
                                    (rq.CONTROL_GROUP_FOLDER, rq.parse_control(accepted)))]
    lines = lines[0].unionByName(lines[1])
    known = measured_ids.select("request_id").where("request_id is not null").distinct().withColumn("has_results", F.lit(True))
    measured = (lines.select(*key, "request_id").join(known, "request_id", "left")
                .groupBy(*key).agg(F.bool_and(F.coalesce("has_results", F.lit(False))).alias("measured")))
    delivered = (rq.counted_members(member_lines).select(F.col("file_name").alias("uri")).distinct()
                 .withColumn("arrived", F.lit(True)))
    uris = (lines.select(*key, F.explode("uris").alias("uri")).where("uri is not null").distinct().join(delivered, "uri", "left")
            .groupBy(*key).agg(F.count(F.lit(1)).alias("declared"),
                               F.sort_array(F.collect_list(F.when(F.col("arrived").isNull(), F.col("uri")))).alias("missing")))
    files = gated.groupBy(*key).agg(F.min("arrived_at").alias("arrived_at"), F.bool_and("accepted").alias("accepted"))
    none = F.array().cast("array<string>")
    state = (F.when(~F.col("accepted"), "rejected").when(F.col("measured"), "measured")
             .when(F.size(F.coalesce("missing", none)) > 0, "waiting").otherwise("ready"))
    return files.join(measured, key, "left").join(uris, key, "left").select(
        *key, "arrived_at", F.when(F.col("accepted"), F.coalesce("declared", F.lit(0))).cast("bigint").alias("declared"),
        F.when(F.col("accepted"), F.coalesce("missing", none)).alias("missing"), state.alias("state"))


def track_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state of every landed request file."""
    return request_states(gated_lines(spark, base_dir), read_table(spark, base_dir, "member_lines"),
                          read_table(spark, base_dir, "response_staging"))


TRACK_REQUESTS_SQL = _AUDIENCES_SQL + """,
f AS (SELECT folder, file_name, MIN(arrived_at) AS arrived_at, bool_and(reason IS NULL) AS ok FROM gg GROUP BY 1, 2),
m AS (SELECT folder, file_name, bool_and(COALESCE(request_id IN (SELECT request_id FROM response_staging), false)) AS done
      FROM acc GROUP BY 1, 2),
u AS (SELECT DISTINCT folder, file_name, aud.uri FROM aud JOIN acc USING (line_id) WHERE aud.uri IS NOT NULL),
w AS (SELECT folder, file_name, COUNT(*) AS declared,
             list_sort(COALESCE(list(uri) FILTER (WHERE uri NOT IN (SELECT file_name FROM mem)), [])) AS missing
      FROM u GROUP BY 1, 2)
SELECT folder, file_name, arrived_at, CASE WHEN ok THEN COALESCE(declared, 0) END AS declared,
       CASE WHEN ok THEN COALESCE(missing, []) END AS missing,
       CASE WHEN NOT ok THEN 'rejected' WHEN done THEN 'measured' WHEN len(missing) > 0 THEN 'waiting' ELSE 'ready' END AS state
FROM f LEFT JOIN m USING (folder, file_name) LEFT JOIN w USING (folder, file_name)
"""
