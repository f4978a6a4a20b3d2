"""Audience deliveries, overlaps and request states, on whole tables and on small made-up ones."""

import gzip

import pytest

from ledgerline.jobs import load
from ledgerline.plans import audiences
from oracle import assert_same


@pytest.mark.parametrize("report, sql", [
    (audiences.audience_delivery_check, audiences.AUDIENCE_DELIVERY_CHECK_SQL),
    (audiences.request_audience_overlap, audiences.REQUEST_AUDIENCE_OVERLAP_SQL),
    (audiences.track_requests, audiences.TRACK_REQUESTS_SQL)])
def test_reports_match_sql(spark, sf001, odd_dir, report, sql):
    for folder in (odd_dir, sf001):
        assert_same(report(spark, folder), sql, folder)


def test_overlap_ignores_case_and_repeats(spark):
    declared = spark.createDataFrame([("measurement", "R1", u) for u in ("a", "b", "late", "a")] + [("measurement", None, "b")],
                                     "kind string, request_id string, uri string")
    lines = spark.createDataFrame([("a", "X1"), ("a", "x1 \r"), ("a", "y2"), ("b", " x1"), ("b", ""), ("c", "y2")],
                                  "file_name string, member_hash string").selectExpr("0L as line_id", "*")
    found = {tuple(r)[2:] for r in audiences.audience_overlap(declared, lines).collect()}
    assert found == {("a", "b", 2, 1, 1), ("a", "late", 2, 0, 0), ("b", "late", 1, 0, 0)}


def test_member_files_join_one_day_and_leave_the_others(spark, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name, text in (("aud_1.gz", "aa\n bb \r\n\naa\n"), ("aud 2+x.gz", "cc"), ("empty.gz", "")):
        with gzip.open(folder / name, "wt", newline="") as out:
            out.write(text)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS member_days LOCATION '{tmp_path}/wh'")
    for day in ("2026-12-30", "2026-12-31", "2026-12-31"):
        load.load_member_files(spark, str(folder), "member_days.member", day, "2027-01-01 00:00:00", "member_days.log")
    rows = [("aud 2+x.gz", "cc"), ("aud_1.gz", "aa"), ("aud_1.gz", "aa"), ("aud_1.gz", "bb")]
    day = lambda d: sorted((r.file_name, r.member) for r in spark.table("member_days.member").where(f"process_date = '{d}'").collect())
    assert day("2026-12-30") == rows and day("2026-12-31") == sorted(rows * 2)
    with pytest.raises(Exception):
        load.load_member_files(spark, f"{tmp_path}/nowhere", "member_days.member", "2026-12-31", "2027-01-01 00:00:00", "member_days.log")
    assert [r.status for r in spark.table("member_days.log").orderBy("status").collect()] == [0, 0, 0, 1]
