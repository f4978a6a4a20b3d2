from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_index, rank_by_value
from ledgerline.plans import orders
from oracle import assert_same

CASES = [
    (orders.top_orders, orders.TOP_ORDER_TOTALS_SQL),
    (orders.order_totals_over, orders.ORDER_TOTALS_OVER_THOUSAND_SQL),
    (orders.orders_without_items, orders.ORDERS_WITHOUT_ITEMS_SQL),
    (orders.order_item_grand_total, orders.ORDER_ITEM_GRAND_TOTAL_SQL),
    (orders.order_records_by_date, orders.ORDER_RECORDS_BY_DATE_SQL),
    (orders.running_revenue_by_status, orders.RUNNING_REVENUE_BY_STATUS_SQL),
    (orders.global_order_index, orders.GLOBAL_ORDER_INDEX_SQL),
    (orders.latest_orders, orders.LATEST_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_reports_match_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_order_reports_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_top_orders_schema(spark, sf001):
    df = orders.top_orders(spark, sf001)
    assert df.schema.simpleString() == (
        "struct<rn:int,order_id:bigint,order_date:string,order_status:string,total:decimal(18,2)>")
    assert [r.rn for r in df.orderBy("rn").collect()] == list(range(1, 11))


def test_threshold_is_strict(spark):
    o = spark.createDataFrame([(1, "d", "A"), (2, "d", "B")], "order_id long, order_date string, order_status string")
    i = spark.createDataFrame([(1, 1, 1, 1000.0), (2, 2, 1, 1000.01)],
                              "order_item_id long, order_item_order_id long, order_item_quantity int, order_item_subtotal double")
    out = orders.order_totals(i, o).where(F.col("total") > 1000).collect()
    assert [(r.order_id, r.total) for r in out] == [(2, Decimal("1000.01"))]


def test_global_index_matches_plain_window(spark):
    rows = [(i % 7, i) for i in range(300)] + [(None, 1000), (3, 2000)]
    df = spark.createDataFrame(rows, "v int, id int")
    got = {r.id: r.position for r in global_index(df, [F.col("v").asc_nulls_last(), "id"]).collect()}
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {r[1]: i + 1 for i, r in enumerate(want)}


def test_rank_by_value_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 7.0), ("c", 7.0), ("d", 4.0)], "id string, price double")
    out = rank_by_value(df, "price", tiebreak=["id"], rank="rnk", dense="dense", row_number="rn")
    got = sorted((r.id, r.rnk, r.dense, r.rn) for r in out.collect())
    assert got == [("a", 1, 1, 1), ("b", 2, 2, 2), ("c", 2, 2, 3), ("d", 4, 3, 4)]


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_added_order_reports(spark, request, base, tmp_path):
    d = request.getfixturevalue(base)
    assert_same(orders.clean_order_text(spark, d), orders.CLEAN_ORDER_TEXT_SQL, d)
    out = orders.order_status_counts(spark, d, out_dir=str(tmp_path))
    assert_same(out, orders.ORDER_STATUS_COUNTS_SQL, d)
    assert len(spark.read.option("header", True).csv(str(tmp_path / "order_status_counts.csv")).collect()) == out.count()
