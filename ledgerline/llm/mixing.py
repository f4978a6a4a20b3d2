"""Mixing sources to target weights by repeating or thinning their documents.

Every source has a target in words.  Its rate, target over size, says how often its documents
appear: the whole part in full, and once more for documents whose hash-seeded draw falls below
the fraction.  The cut-off of the draws is set per source from a histogram of words by draw, so
that also a source of few or very uneven documents comes out at its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_index
from ..tables import read_table
from .staging import staged

DRAW_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _draw(id_column: str, seed: int) -> Column:
    """Histogram bin, 0 to DRAW_BINS - 1, of a document's hash-seeded draw."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(DRAW_BINS))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order with null last.  They share the total
    size by weight; one that would pass ``max_repeats`` times its size stops there, and the
    others share the excess.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ranked = global_index(sources, [F.col("source").isNull(), F.col("source")])
    weighed = staged(ranked.select("source", "source_size", turn.cast("double").alias("weight"),
                                   (F.col("source_size") * float(max_repeats)).alias("most")),
                     "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, -1
    while total:
        full = F.col("weight") * level > F.col("most")
        now, used, weight = weighed.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if now == stopped or not weight:
            break
        level, stopped = (total - used) / weight, now
    return weighed.select("source", "source_size",
                          F.least(F.col("weight") * level, F.col("most")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0, seed: int = 17,
             id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target`` and ``_copies`` added.

    Null and empty texts have size 0; a null source is a source of its own; rows that repeat an
    id are drawn alike.  Sources without words have target 0 and their documents no copies.
    """
    size = word_count(F.col(text_column))
    by_draw = staged(docs.groupBy(F.col(source_column).alias("source"),
                                  _draw(id_column, seed).alias("draw"))
                     .agg(F.sum(size).alias("words")), "words-by-draw")
    targets = source_targets(by_draw.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_repeats)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0,
                                                F.col("target") / F.col("source_size")).otherwise(0.0))
    in_order = Window.partitionBy("source").orderBy("draw")
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    upto = F.sum("words").over(in_order)
    # A bin is drawn when taking it brings the source nearer to its target than leaving it.
    cut = (by_draw.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")))
           .withColumn("drawn", upto - F.col("words") / 2.0 < wanted)
           .groupBy("source", "source_size", "target", "rate")
           .agg(F.coalesce(F.max(F.when(F.col("drawn"), F.col("draw"))), F.lit(-1)).alias("cut")))
    cut = staged(cut.select(*(F.col(c).alias(f"_{c}") for c in cut.columns)), "source-rates")
    copies = F.floor("_rate") + (_draw(id_column, seed) <= F.col("_cut")).cast("bigint")
    return (docs.join(cut, docs[source_column].eqNullSafe(cut["_source"]))
            .withColumn("_size", size)
            .withColumn("_copies", copies)
            .drop("_source", "_rate", "_cut"))


def mix_documents(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0,
                  seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks for."""
    planned = plan_mix(docs, weights, max_repeats, seed)
    return (planned.where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighing 5, 2 and 1 in turn."""
    planned = plan_mix(read_table(spark, sf_dir, "documents"), weights=(5, 2, 1))
    return planned.select("doc_id", F.col("_size").alias("size"),
                          F.col("_source_size").alias("source_size"),
                          F.col("_target").alias("target"),
                          (F.col("_size") * F.col("_copies")).alias("taken"))
