import json

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import requests as rq
from ledgerline.operators.nested import flatten_structs
from ledgerline.plans import requests
from oracle import assert_same, duck_rows

CASES = [
    (requests.request_json_gate, requests.REQUEST_JSON_GATE_SQL),
    (requests.request_date_ranges, requests.REQUEST_DATE_RANGES_SQL),
    (requests.request_merchants, requests.REQUEST_MERCHANTS_SQL),
    (requests.request_audiences, requests.REQUEST_AUDIENCES_SQL),
    (requests.audience_members, requests.AUDIENCE_MEMBERS_SQL),
    (requests.audience_undeclared_files, requests.AUDIENCE_UNDECLARED_FILES_SQL),
    (requests.audience_summary, requests.AUDIENCE_SUMMARY_SQL),
    (requests.control_group_requests, requests.CONTROL_GROUP_REQUESTS_SQL),
    (requests.control_group_missing_files, requests.CONTROL_GROUP_MISSING_FILES_SQL),
    (requests.control_group_summary, requests.CONTROL_GROUP_SUMMARY_SQL),
    (requests.distinct_load_dates, requests.DISTINCT_LOAD_DATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_approx_members_within_bound(spark, sf001):
    approx = {r.file_name: (r.members_approx, r.lines)
              for r in requests.audience_distinct_members_approx(spark, sf001).collect()}
    members = rq.counted_members(spark.read.parquet(f"{sf001}/member_lines.parquet"))
    exact = {r.file_name: (r.n, r.lines) for r in members.groupBy("file_name").agg(
        F.countDistinct(F.lower("member")).alias("n"), F.count("*").alias("lines")).collect()}
    assert approx.keys() == exact.keys()
    for f, (n, lines) in exact.items():
        assert approx[f][1] == lines
        if n >= 1000:
            assert abs(approx[f][0] - n) <= 0.05 * n


def test_gate_small_case(spark):
    # made-up request lines for the test: one file with a truncated line
    rows = [(1, "incoming/measurement", "a.jsn", ' {"requestId": "r1"} '),
            (2, "incoming/measurement", "b.jsn", '{"requestId": "r2"}'),
            (3, "incoming/measurement", "b.jsn", '{"requestId": "r3", "dateRanges": ['),
            (4, "incoming/measurement", "c.jsn", '[1, 2]')]
    df = spark.createDataFrame(rows, "line_id long, folder string, file_name string, body string")
    got = sorted((r.line_id, r.accepted, r.reason) for r in rq.gate_request_lines(df).collect())
    assert got == [(1, True, None), (2, False, "file_rejected"), (3, False, "invalid_json"),
                   (4, False, "invalid_json")]


def test_flatten_and_retype_shapes(spark, sf001):
    flat = requests.flatten_control_requests(spark, sf001)
    assert flat.columns == ["line_id", "id", "mediaPeriod_startDate", "mediaPeriod_endDate",
                            "testPeriod_startDate", "testPeriod_endDate", "merchants", "audiences"]
    assert flat.schema["audiences"].dataType.simpleString() == "array<struct<id:string,uri:string,count:bigint>>"
    retyped = requests.retype_request_date_ranges(spark, sf001)
    assert retyped.schema["date_ranges"].dataType.simpleString() == (
        "array<struct<description:string,startDate:date,endDate:date>>")
    assert retyped.count() == requests.measurement_requests(spark, sf001).count()


def test_flatten_and_retype_values(spark, sf001):
    bodies = {r.line_id: json.loads(r.body) for r in requests.request_json_gate(spark, sf001).where("accepted").select("line_id")
              .join(spark.read.parquet(f"{sf001}/request_files.parquet"), "line_id").collect()}
    flat = requests.flatten_control_requests(spark, sf001).collect()
    retyped = requests.retype_request_date_ranges(spark, sf001).collect()
    assert {r.line_id for r in [*flat, *retyped]} == set(bodies) and len(flat) + len(retyped) == len(bodies)
    for r in flat:
        body = bodies[r.line_id]
        assert [r.id, r.mediaPeriod_startDate, r.mediaPeriod_endDate, r.testPeriod_startDate, r.testPeriod_endDate] == [
            body["id"], *(body[p][d] for p in ("mediaPeriod", "testPeriod") for d in ("startDate", "endDate"))]
        assert r.merchants == body["merchants"]
        assert [a.asDict() for a in r.audiences] == [{k: a.get(k) for k in ("id", "uri", "count")} for a in body["audiences"]]
    for r in retyped:
        assert [(d.description, str(d.startDate), str(d.endDate)) for d in r.date_ranges] == [
            (d["description"], d["startDate"], d["endDate"]) for d in bodies[r.line_id]["dateRanges"]]


def test_flatten_collision_raises(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_structs(df)


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_members_by_source_within_bound(spark, request, base):
    d = request.getfixturevalue(base)
    got = {r.source: r for r in requests.audience_members_by_source(spark, d).collect()}
    _, rows = duck_rows(requests._AUDIENCES_SQL + """,
        s AS (SELECT DISTINCT source, uri FROM aud WHERE kind = 'measurement')
        SELECT s.source, COUNT(DISTINCT lower(mem.member)), COUNT(*), COUNT(DISTINCT mem.file_name)
        FROM mem JOIN s ON s.uri = mem.file_name GROUP BY s.source""", d)
    assert set(got) == {r[0] for r in rows}
    for source, distinct, lines, files in rows:
        assert got[source].lines == lines and got[source].files == files
        assert abs(got[source].members_approx - distinct) <= max(0.05 * distinct, 0)


def test_member_reports_equal_grouped_matches(spark):
    # made-up audiences and member lines for the test
    audiences = spark.createDataFrame(
        [("r1", "A1", "x.gz"), ("r1", "A2", "x.gz"), ("r2", "A1", "x.gz"), ("r2", "A2", "w.gz"),
         (None, "A9", "y.gz")], "request_id string, audience_id string, uri string")
    members = spark.createDataFrame(
        [(1, "x.gz", "m1"), (2, "x.gz", "m2"), (3, "y.gz", "m3"), (4, "z.gz", "m4"), (5, "z.gz", "m4")],
        "line_id long, file_name string, member string")
    matched = rq.match_members(members, audiences)
    want = {(r.request_id, r.file_name): (r.a, r.n) for r in matched.groupBy("request_id", "file_name").agg(
        F.count("request_id").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.request_id, r.file_name): (r.aud_count, r.file_rows)
           for r in rq.member_summary(members, audiences).collect()}
    assert got == want
    undeclared = {r.file_name: (r.aud_count, r.file_rows) for r in rq.undeclared_files(members, audiences).collect()}
    assert undeclared == {"y.gz": (0, 1), "z.gz": (0, 2)}


def test_lines_of_a_shared_file_are_matched_by_many_tasks(spark):
    # made-up lines, all in one file and read by one task, and the audiences that declare it
    members = spark.range(0, 200_000, 1, 1).select(
        F.col("id").alias("line_id"), F.lit("x.gz").alias("file_name"), F.sha2(F.col("id").cast("string"), 256).alias("member"))
    audiences = spark.range(10).select(F.lit("r1").alias("request_id"), F.col("id").cast("string").alias("audience_id"),
                                       F.lit("x.gz").alias("uri"))
    matched = rq.match_members(members, audiences)
    per_task = [r["count"] for r in matched.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2_000_000
    assert max(per_task) < 0.75 * sum(per_task)
