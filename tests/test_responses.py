import json

import pytest

from ledgerline.jobs import responses as rs
from ledgerline.plans import responses
from oracle import assert_same


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_channel_metrics_match_sql(spark, request, base):
    d = request.getfixturevalue(base)
    assert_same(responses.response_channel_metrics(spark, d), responses.RESPONSE_CHANNEL_METRICS_SQL, d)


def test_history_append_is_idempotent(spark, sf001):
    db = "hist_test_db"
    first = responses.response_history_append(spark, sf001, database=db)
    assert_same(first, responses.RESPONSE_HISTORY_APPEND_SQL, sf001)
    second = responses.response_history_append(spark, sf001, database=db)
    assert second.count() == first.count()


def test_documents_parse_back(spark, sf001):
    docs = responses.response_documents(spark, sf001, run_ts="2026-12-01 08:09:10")
    metrics = responses.response_channel_metrics(spark, sf001).collect()
    rows = docs.collect()
    assert len(rows) == len({m.request_id for m in metrics})
    for row in rows:
        assert row.filename == f"response_{row.request_id}_2026_12_01_08_09_10.json"
        doc = json.loads(row.json)
        assert doc["requestId"] == row.request_id
        ranges = [json.dumps(r, sort_keys=False) for r in doc["results"]]
        assert len(ranges) == len({(m.description, m.start_date, m.end_date) for m in metrics
                                   if m.request_id == row.request_id})
        for r in doc["results"]:
            ids = [a["audienceId"] for a in r["dateRangeResults"]]
            assert ids == sorted(ids)
            for a in r["dateRangeResults"]:
                chans = [m.get("channel") for m in a["metrics"]]
                want = [m for m in metrics if m.request_id == row.request_id
                        and m.description == r["dateRange"].get("description")
                        and m.start_date == r["dateRange"].get("startDate")
                        and m.audience_id == a["audienceId"] and m.end_date == r["dateRange"].get("endDate")]
                assert len(chans) == len(want)
                assert a["merchants"] == sorted({m.merchants for m in want if m.merchants is not None})


def test_generate_responses_job(spark, sf001, scratch):
    out = responses.generate_responses(spark, sf001, out_dir=f"{scratch}/out", database="gen_test_db")
    assert_same(out, responses.GENERATE_RESPONSES_SQL, sf001)
    manifest = [r.value for r in spark.read.text(f"{scratch}/out/response_2027_01_01_00_00_00.tag").collect()]
    assert sorted(manifest) == sorted(r.file_name for r in out.where("kind = 'response'").collect())
    hist = spark.table("gen_test_db.response_history").count()
    responses.generate_responses(spark, sf001, out_dir=f"{scratch}/out2", database="gen_test_db")
    assert spark.table("gen_test_db.response_history").count() == hist
    log = spark.table("gen_test_db.run_log").where("status = 0").count()
    assert log >= 6


def test_empty_staging_logs_failure(spark, sf001, scratch):
    staging = responses.staging_table(spark, sf001).limit(0)
    files = rs.generate_responses(staging, f"{scratch}/empty", "default.h_empty", "default.log_empty",
                                  "2027-01-01 00:00:00", "2027_01_01_00_00_00")
    assert files == []
    log = spark.table("default.log_empty").collect()
    assert [(r.status, r.message) for r in log] == [(1, rs.EMPTY_STAGING_MESSAGE)]
    assert not spark.catalog.tableExists("default.h_empty")
