"""Interval joins and counts against comparing every pair."""

import datetime as dt
import random

from ledgerline.operators.intervals import count_contained, join_containing
from ledgerline.plans import deliveries
from oracle import assert_same


def test_containment_join_matches_every_pair(spark):
    rng = random.Random(6)
    def some(n, longest):
        rows = [(i, rng.choice("ab"), s := rng.randrange(-3000, 3000), s + rng.randrange(longest)) for i in range(n)]
        return rows + [(n, None, 0, 9), (n + 1, "a", None, 9), (n + 2, "a", 5, None), (n + 3, "a", 9, 5), (n + 4, "a", 7, 7)]
    inner, outer = some(300, 40), some(300, 400) + [(999, "a", -10**12, 10**12)]  # one very long interval
    held = join_containing(spark.createDataFrame(inner, "i int, k string, s bigint, e bigint"),
                           spark.createDataFrame(outer, "o int, k string, s2 bigint, e2 bigint"), ("s", "e"), ("s2", "e2"), keys=["k"])
    found = [(r.i, r.o) for r in held.collect()]
    whole = lambda rows: [r for r in rows if None not in r and r[2] <= r[3]]
    expected = {(i, o) for i, k, s, e in whole(inner) for o, k2, s2, e2 in whole(outer) if k == k2 and s2 <= s and e <= e2}
    assert len(found) == len(set(found)) and set(found) == expected


def test_containment_join_of_dates_and_empty_tables(spark):
    day = lambda n: dt.date(1960, 1, 1) + dt.timedelta(days=n)
    days = spark.createDataFrame([(day(n),) for n in range(0, 9000, 7)], "d date")
    years = spark.createDataFrame([(y, dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(1961, 1975)], "y int, a date, b date")
    found = join_containing(days, years, ("d", "d"), ("a", "b")).collect()
    assert {r.d: r.y for r in found} == {day(n): day(n).year for n in range(0, 9000, 7) if 1961 <= day(n).year < 1975}
    assert join_containing(days, years.where("y < 0"), ("d", "d"), ("a", "b")).count() == 0


def test_counts_of_contained_intervals(spark):
    rng = random.Random(7)
    rows = [(rng.choice("aaaaaab"), s := rng.randrange(60), s + rng.randrange(50)) for _ in range(400)] + [("c", 1, 2), (None, 1, 2)]
    found = count_contained(spark.createDataFrame(rows, "k string, s int, e int"), "k", "s", "e").collect()
    expected = {(k, s, e): sum(k == k2 and s2 > s and e2 < e for k2, s2, e2 in rows) for k, s, e in rows if k}
    assert {(r.k, r.s, r.e): r.contained for r in found} == expected and len(found) == len(expected)


def test_counts_are_the_same_in_keys_of_few_and_of_many_intervals(spark):
    rng = random.Random(8)
    rows = [(k, s := rng.randrange(90), s + rng.randrange(50)) for k, n in (("a", 200), ("b", 12), ("c", 1)) for _ in range(n)]
    expected = {(k, s, e): sum(k == k2 and s2 > s and e2 < e for k2, s2, e2 in rows) for k, s, e in rows}
    for crowd in (0, 20, 1000):
        found = count_contained(spark.createDataFrame(rows, "k string, s int, e int"), "k", "s", "e", crowd=crowd).collect()
        assert {(r.k, r.s, r.e): r.contained for r in found} == expected and len(found) == len(expected)


def test_counts_of_odd_intervals_and_of_none(spark):
    rows = [("a", 1, 9), ("a", 1, 9), ("a", 2, 8), ("a", 2, 8), ("a", 3, 3), ("a", 9, 3), ("a", None, 9), ("a", 1, None), (None, 2, 8), ("b", 4, 5)]
    intervals = spark.createDataFrame(rows, "k string, s int, e int")
    for crowd in (0, 2, 1000):
        found = sorted(tuple(r) for r in count_contained(intervals, "k", "s", "e", crowd=crowd).collect())
        assert found == [("a", 1, 9, 3), ("a", 2, 8, 1), ("a", 3, 3, 0), ("b", 4, 5, 0)]
        assert count_contained(intervals.where("false"), "k", "s", "e", crowd=crowd).count() == 0


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_compared_intervals_are_shuffled_once(spark):
    rows = spark.range(3000).selectExpr("id % 50 as k", "id as s", "id + id % 700 as e")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _final_plan(count_contained(rows, "k", "s", "e"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert plan.count("+- Exchange hashpartitioning(k") == 1 and "ReusedExchange" in plan, plan


def test_overtaken_lines_read_their_tables_once(spark, sf001):
    assert "parquet" not in _final_plan(deliveries.overtaken_order_lines(spark, sf001))  # only waits that are already joined


def test_overtaken_lines_match_sql(spark, sf001, odd_dir):
    for folder in (odd_dir, sf001):
        assert_same(deliveries.overtaken_order_lines(spark, folder), deliveries.OVERTAKEN_ORDER_LINES_SQL, folder)
