"""Physical-plan checks: built-in expressions only, filters at the scan, and no
single-partition exchange of rows that were not reduced first."""

import re

import pytest

from ledgerline.plans import cells, discounts, items, messages, orders, products, requests, responses, spans, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")

QUERIES = [orders.top_orders, orders.order_totals_over, orders.running_revenue_by_status,
           orders.global_order_index, items.items_per_category, products.rank_products_by_price,
           products.top_distinct_prices, products.product_name_ngrams, words.word_count_top,
           spans.busiest_endpoints_per_day, spans.span_interval_merge, spans.span_interval_concurrency,
           discounts.tumbling_discount_rate, messages.device_json_paths, cells.contact_email_flag,
           requests.audience_members, requests.audience_distinct_members_approx,
           responses.response_channel_metrics, responses.response_documents]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str):
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) > depth:
                    yield nxt.strip(" :+-")
                    break


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_unreduced_single_partition(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for child in _single_partition_children(plan):
        assert re.match(r"(HashAggregate|ObjectHashAggregate|SortAggregate|TakeOrderedAndProject|"
                        r"GlobalLimit|LocalLimit|AQEShuffleRead|ShuffleQueryStage|Scan ExistingRDD|"
                        r"Project|Sort|Window)", child), child


def test_recency_bound_reaches_the_scan(spark, sf001):
    plan = _plan(spans.recent_spans(spark, sf001, as_of="2026-12-31", days=15))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(span_created_at", plan), plan


def test_file_family_and_topic_filters_reach_the_scan(spark, sf001):
    assert "StringStartsWith(file_name,products_)" in _plan(products.products_with_field_count(spark, sf001))
    assert "EqualTo(topic,devices)" in _plan(messages.device_json_paths(spark, sf001))


def test_projection_is_pruned(spark, sf001):
    plan = _plan(orders.order_totals_over(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert all("order_date" not in s for s in scans), scans
    assert any("ReadSchema: struct<order_item_order_id:bigint,order_item_subtotal:double>" in s for s in scans)
