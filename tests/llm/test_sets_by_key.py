"""Rows kept in buckets by key, and near duplicates found through them."""

import pytest

from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.staging import staged_by_key


@pytest.fixture()
def no_broadcast(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_joins_shuffle_only_the_other_table(no_broadcast):
    spark = no_broadcast
    rows = spark.range(200).selectExpr("if(id < 3, null, id div 2) as key", "id as value")
    tables = {t.name for t in spark.catalog.listTables()}
    kept = staged_by_key(rows, "key", "rows-by-key")
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert sorted(kept.collect(), key=lambda r: r.value) == rows.orderBy("value").collect()
    other = spark.range(50).selectExpr("id as key", "id * 2 as twice")
    joined = kept.join(other, "key", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == 200 and joined.where("twice is not null").count() == 97
    assert staged_by_key(rows.where("false"), "key", "no-rows").join(other, "key").count() == 0


def test_near_duplicates_among_odd_rows(no_broadcast):
    """Texts are made up of numbered words: two differ in their last word, one row comes twice, some have no words."""
    words = [f"word{n}" for n in range(40)]
    text, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(1, text), (2, near), (2, near), (3, None), (4, ""), (5, "nothing like the others at all")]
    docs = no_broadcast.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.id, r.size, r.component, r.links) for r in near_duplicates(docs).collect())
    assert found == [(1, 36, 1, 2), (2, 36, 1, 2), (2, 36, 1, 2), (3, 0, 3, 0), (4, 0, 4, 0), (5, 2, 5, 0)]
