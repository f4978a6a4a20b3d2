"""Exact deduplication with frequent texts taken out of the shuffle.

Texts are equal when they are identical without white space.  A few texts (licences, error
pages, empty documents) may make up a large part of a crawl; grouping by digest would send
each to a single task.  A Misra-Gries pass finds every digest that could be that frequent, an
exact count confirms them, and their winners are joined by broadcast, so their copies are
settled where they are read.  Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .membership import mark_likely
from .staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest the row that stays: longest text, then smallest id, then first row read."""
    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"),
                          F.col("id"), F.col("row")))
    return (rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("digest", "group_size", F.col("best.id").alias("keep_id"),
                    F.col("best.row").alias("keep_row")))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                support: float = 0.001) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``length``.

    ``support`` is the share of all rows from which a text counts as frequent.  At most
    ``1 / support`` digests can reach it, which bounds what is broadcast.  A null text counts
    as empty.  Of rows that repeat the same id and text exactly one is kept, and a null id is
    kept only where the whole group has none.  An empty table gives an empty result.
    """
    text = F.col(text_column)
    rows = staged(docs.select(F.col(id_column).alias("id"), F.unhex(text_digest(text)).alias("digest"),
                              F.length(F.coalesce(text, F.lit(""))).alias("length"))
                  .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    candidates = (rows.freqItems(["digest"], support)
                  .select(F.explode("digest_freqItems").alias("digest")))
    frequent = staged(_winners(rows.join(F.broadcast(candidates), "digest", "left_semi")),
                      "frequent-texts")
    settled = rows.join(F.broadcast(frequent), "digest")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    shuffled = others.join(_winners(others), "digest")
    return (settled.unionByName(shuffled)
            .select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "digest", "length"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that :func:`find_copies` keeps, with all their columns."""
    def row_name(row_id: Column, digest: Column, length: Column) -> Column:
        return F.unhex(F.sha2(F.concat_ws("/", digest, length, row_id).cast("binary"), 256))

    found = staged(find_copies(docs, id_column, text_column)
                   .select("kept", row_name(F.col("id").cast("string"), F.lower(F.hex("digest")), F.col("length"))
                           .alias("_row_name")), "kept-rows")
    text = F.col(text_column)
    named = docs.withColumn("_row_name", row_name(F.col(id_column).cast("string"), text_digest(text),
                                                  F.length(F.coalesce(text, F.lit("")))))
    # A row whose name no dropped row has is the only one of that name, and stays where it is.
    marked = mark_likely(named, found.where("not kept"), "_row_name")
    doubtful = (marked.where("_likely").join(found.where("kept"), "_row_name", "left_semi")
                .dropDuplicates(["_row_name"]))
    return marked.where("not _likely").unionByName(doubtful).drop("_row_name", "_likely")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stands for each document's text, how many share it, and which stay."""
    found = find_copies(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


#: Expected rows of :func:`document_copies`.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
