"""Word statistics over document text.

Documents are split into lines, normalised and split into words entirely with built-in
expressions; counting is a ``groupBy`` with map-side partial counts, so frequent words
never gather their occurrences in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_text
from ..operators.ranking import dense_rank_of_value, top_n_numbered
from ..tables import read_table


def normalized_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of every line: lower-cased, reduced to ASCII letters, digits and spaces.

    Normalising whole documents while keeping newlines, then splitting on space or
    newline, yields exactly the words of normalising each line on its own (words never
    cross a line, and blank lines give no words) with one expression per document.
    """
    norm = normalize_text(text, keep=" \n")
    words = docs.select(F.explode(F.split(norm, r"[ \n]", -1)).alias("word"))
    return words.where(F.col("word") != "")


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each normalised word over all document lines."""
    docs = read_table(spark, base_dir, "documents").select("text")
    return normalized_words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word, numbered 1..k."""
    top = top_n_numbered(word_counts(spark, base_dir), [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("rn", "word", "count")


_WORDS_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
n AS (SELECT regexp_replace(lower(line), '[^a-z0-9 ]', '', 'g') AS norm FROM l WHERE trim(line) <> ''),
w AS (SELECT unnest(string_split(norm, ' ')) AS word FROM n),
c AS (SELECT word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY word)
"""

TOP_TEN_WORDS_SQL = _WORDS_SQL + """
SELECT CAST(rn AS INTEGER) AS rn, word, count FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY count DESC, word) AS rn, word, count FROM c) s
WHERE rn <= 10
"""


def rank_words_by_frequency(spark: SparkSession, base_dir: str, max_rank: int | None = None) -> DataFrame:
    """Every word with its count and dense rank by count (most frequent first)."""
    ranked = dense_rank_of_value(word_counts(spark, base_dir), "count", descending=True, name="dense")
    if max_rank is not None:
        ranked = ranked.where(F.col("dense") <= max_rank)
    return ranked.select("word", "count", "dense")


WORDS_BY_FREQUENCY_SQL = _WORDS_SQL + """
SELECT word, count, CAST(DENSE_RANK() OVER (ORDER BY count DESC) AS INTEGER) AS dense FROM c
"""
