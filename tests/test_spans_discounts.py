import random

import pytest

from ledgerline.operators.intervals import interval_concurrency, interval_group_ids, interval_merge
from ledgerline.plans import discounts, spans
from oracle import assert_same

CASES = [
    (spans.daily_span_counts, spans.DAILY_SPAN_COUNTS_SQL),
    (spans.recent_spans, spans.RECENT_SPANS_SQL),
    (spans.busiest_endpoints_per_day, spans.BUSIEST_ENDPOINTS_PER_DAY_SQL),
    (spans.span_interval_merge, spans.SPAN_INTERVAL_MERGE_SQL),
    (spans.span_interval_group_ids, spans.SPAN_INTERVAL_GROUP_IDS_SQL),
    (spans.span_interval_concurrency, spans.SPAN_INTERVAL_CONCURRENCY_SQL),
    (spans.spans_avro_round_trip, spans.SPANS_AVRO_ROUND_TRIP_SQL),
    (discounts.discount_rate_by_customer, discounts.DISCOUNT_RATE_BY_CUSTOMER_SQL),
    (discounts.tumbling_discount_rate, discounts.TUMBLING_DISCOUNT_RATE_SQL),
    (discounts.mean_of_window_rates_report, discounts.MEAN_OF_WINDOW_RATES_SQL),
    (discounts.discount_time_buckets, discounts.DISCOUNT_TIME_BUCKETS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_interval_small_case(spark):
    rows = [("a", 1, 9), ("a", 2, 3), ("a", 9, 11), ("a", 12, 12), ("a", 14, 15), ("b", 2, 4)]
    df = spark.createDataFrame(rows, "k string, s int, e int")
    merged = sorted(tuple(r) for r in interval_merge(df, "k", "s", "e", count="n").collect())
    assert merged == [("a", 1, 11, 3), ("a", 12, 12, 1), ("a", 14, 15, 1), ("b", 2, 4, 1)]
    ids = sorted((r.k, r.s, r.group_id) for r in interval_group_ids(df, "k", "s", "e").collect())
    assert [i for _, _, i in ids] == [1, 1, 1, 2, 3, 4]


def _brute_force(rows):
    out = {}
    for key in {r[0] for r in rows}:
        ivs = sorted((s, e) for k, s, e in rows if k == key)
        periods = []
        for s, e in ivs:
            if periods and s <= periods[-1][1]:
                periods[-1][1] = max(periods[-1][1], e)
                periods[-1][2] += 1
            else:
                periods.append([s, e, 1])
        out[key] = [tuple(p) for p in periods]
    return out


def test_interval_merge_against_brute_force(spark):
    rng = random.Random(7)
    # one hot key with most intervals, plus duplicates and zero-length intervals
    rows = []
    for _ in range(600):
        k = "hot" if rng.random() < 0.6 else rng.choice("abcdef")
        s = rng.randint(0, 2000)
        rows.append((k, s, s + rng.choice([0, 0, 1, 3, 10, 40])))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = {}
    for r in interval_merge(df, "k", "s", "e", count="n").collect():
        got.setdefault(r.k, []).append((r.s, r.e, r.n))
    assert {k: sorted(v) for k, v in got.items()} == _brute_force(rows)
    conc = {(r.k, r.point): r.open for r in interval_concurrency(df, "k", "s", "e").collect()}
    for (k, p), n in list(conc.items())[:200]:
        want = sum(1 for kk, s, e in rows if kk == k and s <= p) - sum(1 for kk, s, e in rows if kk == k and e <= p)
        assert n == want


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_error_rates(spark, request, base):
    d = request.getfixturevalue(base)
    assert_same(spans.error_rate_by_endpoint(spark, d), spans.ERROR_RATE_BY_ENDPOINT_SQL, d)
    assert_same(spans.hourly_error_rate_by_endpoint(spark, d), spans.HOURLY_ERROR_RATE_BY_ENDPOINT_SQL, d)


def test_endpoint_latency(spark, sf001, odd_dir):
    for folder in (odd_dir, sf001):
        assert_same(spans.endpoint_latency(spark, folder), spans.ENDPOINT_LATENCY_SQL, folder)
