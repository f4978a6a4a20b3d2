import json

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import cells, messages
from oracle import assert_same

CASES = [
    (messages.topic_range_read, messages.TOPIC_RANGE_READ_SQL),
    (messages.device_json_paths, messages.DEVICE_JSON_PATHS_SQL),
    (messages.parse_sales_messages, messages.PARSE_SALES_MESSAGES_SQL),
    (cells.cells_to_rows, cells.CELLS_TO_ROWS_SQL),
    (cells.rows_to_cells, cells.ROWS_TO_CELLS_SQL),
    (cells.contact_email_flag, cells.CONTACT_EMAIL_FLAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_quarantine_written(spark, sf001, scratch):
    out = messages.parse_sales_messages(spark, sf001, quarantine=f"{scratch}/q")
    bad = out.where(F.col("reason").isNotNull()).count()
    assert spark.read.json(f"{scratch}/q").count() == bad > 0


def test_nested_documents_round_trip(spark, sf001, scratch):
    docs = cells.nested_customer_documents(spark, sf001, out_dir=scratch, run_ts="2026-12-01T10:00:00")
    got = {r.row_key: json.loads(r.json) for r in docs.collect()}
    raw = spark.read.parquet(f"{sf001}/customer_cells.parquet").collect()
    want = {}
    for r in raw:
        doc = want.setdefault(r.row_key, {"id": r.row_key})
        if r.qualifier in cells.DOCUMENT_SHAPE.get(r.family, []):
            doc.setdefault(r.family, {})[r.qualifier] = r.value
    assert got == want
