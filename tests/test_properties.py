"""Property checks of the distributed rank, position and running-aggregate operators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import running_sum
from ledgerline.operators.ranking import global_index, rank_by_value
from ledgerline.operators.sequences import prefix_aggregate, range_tagged

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 10**6)),
                  min_size=1, max_size=60, unique_by=lambda t: t[1])


@settings(**SETTINGS)
@given(rows=values)
def test_ranks_match_a_plain_computation(spark, rows):
    df = spark.createDataFrame(rows, "v int, id int")
    got = {r.id: (r.rnk, r.dense, r.rn) for r in
           rank_by_value(df, "v", tiebreak=["id"], rank="rnk", dense="dense", row_number="rn").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    distinct = []
    for v, _ in ordered:
        if not distinct or distinct[-1] != v:
            distinct.append(v)
    want = {}
    for pos, (v, i) in enumerate(ordered, start=1):
        first = next(p for p, (w, _) in enumerate(ordered, start=1) if w == v)
        want[i] = (first, distinct.index(v) + 1, pos)
    assert got == want


@settings(**SETTINGS)
@given(rows=values)
def test_positions_are_a_permutation_in_order(spark, rows):
    df = spark.createDataFrame(rows, "v int, id int")
    got = sorted((r.position, r.v, r.id) for r in global_index(df, [F.col("v").asc_nulls_last(), "id"]).collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(v, i) for _, v, i in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@settings(**SETTINGS)
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50),
                               st.integers(-5, 5)), min_size=1, max_size=80))
def test_running_sum_and_max_match_a_plain_scan(spark, rows):
    keyed = [(k, o, v, i) for i, (k, o, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "k string, o int, v int, i int")
    s = {r.i: r.s for r in prefix_aggregate(df, ["k"], ["o", "i"], F.col("v"), "s", how="sum").collect()}
    m = {r.i: r.m for r in prefix_aggregate(df, ["k"], ["o", "i"], F.col("v"), "m", how="max",
                                            inclusive=False).collect()}
    for k, o, v, i in keyed:
        before = [w for kk, oo, w, ii in keyed if kk == k and (oo, ii) < (o, i)]
        assert s[i] == sum(before) + v
        assert m[i] == (max(before) if before else None)


def test_hot_key_is_spread_over_partitions(spark):
    # made-up rows for the test: one key holds nine tenths of them
    df = spark.range(20000).select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
                                   F.col("id").alias("o"))
    tagged = range_tagged(df, [F.col("k"), F.col("o")], partitions=8)
    parts = tagged.where("k = 'hot'").select("_ll_part").distinct().count()
    assert parts >= 6


@settings(**SETTINGS)
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 6),
                               st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60))
def test_distributed_running_sum_equals_the_window(spark, rows):
    df = spark.createDataFrame([(k, o, v, i) for i, (k, o, v) in enumerate(rows)], "k string, o int, v int, i int")
    plain = {r.i: r.s for r in running_sum(df, ["k"], "o", "v", "s").collect()}
    spread = {r.i: r.s for r in running_sum(df, ["k"], "o", "v", "s", distributed=True).collect()}
    assert plain == spread
