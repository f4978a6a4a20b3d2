import pytest

from ledgerline.functions.text import char_ngrams, field_count, normalize_text
from ledgerline.plans import items, products, words
from oracle import assert_same

CASES = [
    (products.product_field_count_profile, products.PRODUCT_FIELD_COUNT_PROFILE_SQL),
    (products.products_with_field_count, products.PRODUCTS_WITH_SIX_FIELDS_SQL),
    (products.rank_products_by_price, products.RANK_PRODUCTS_BY_PRICE_SQL),
    (products.top_distinct_prices, products.TOP_TEN_DISTINCT_PRICES_SQL),
    (products.product_names_per_category, products.PRODUCT_NAMES_PER_CATEGORY_SQL),
    (products.product_name_ngrams, products.PRODUCT_NAME_TRIGRAMS_SQL),
    (products.rank_words_by_length, products.RANK_WORDS_BY_LENGTH_SQL),
    (words.word_count_top, words.TOP_TEN_WORDS_SQL),
    (words.rank_words_by_frequency, words.WORDS_BY_FREQUENCY_SQL),
    (items.items_per_category, items.ITEMS_PER_CATEGORY_SQL),
    (items.items_with_category_names, items.ITEMS_WITH_CATEGORY_NAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_field_count_rules(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), ("a,b",)], "line string")
    assert [r[0] for r in df.select(field_count("line")).collect()] == [3, 1, 2]


def test_ngrams_small_cases(spark):
    df = spark.createDataFrame([(1, "up to"), (2, "hi"), (3, ""), (4, None)], "id int, t string")
    got = sorted((r.id, r.pos, r.ngram) for r in char_ngrams(df, "t", 3).collect())
    assert got == [(1, 1, "up_"), (1, 2, "p_t"), (1, 3, "_to"), (2, 1, "hi")]


def test_normalize_text(spark):
    df = spark.createDataFrame([("Héllo, World!  42",)], "t string")
    assert df.select(normalize_text("t")).first()[0] == "hllo world  42"
