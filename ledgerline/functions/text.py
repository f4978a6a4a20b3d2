"""Text column expressions.  All are JVM-side built-ins, so they stay in generated code."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: str | Column, keep: str = " ") -> Column:
    """Lower-case, then delete every character but ASCII letters, digits and ``keep``
    (spaces by default; add a newline to normalise whole documents line by line)."""
    return F.regexp_replace(F.lower(_c(col)), "[^a-z0-9" + _quote(keep) + "]", "")


def clean_currency(col: str | Column) -> Column:
    """Remove dollar signs and thousands commas; the result stays text ('$1,2.5' -> '12.5')."""
    return F.regexp_replace(_c(col), r"[$,]", "")


def strip_trailing(col: str | Column, sep: str = ",") -> Column:
    """Drop a run of trailing separators (a trailing comma adds no field)."""
    return F.regexp_replace(_c(col), "(?:" + _quote(sep) + ")+$", "")


def split_fields(col: str | Column, sep: str = ",") -> Column:
    """Split on ``sep`` with no quote handling; inner empty fields are kept."""
    return F.split(_c(col), _quote(sep), -1)


def field_count(col: str | Column, sep: str = ",") -> Column:
    """Number of fields after dropping trailing separators; an empty line has one."""
    return F.size(split_fields(strip_trailing(col, sep), sep))


def path_basename(col: str | Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_c(col), "/", -1)


def contains_flag(col: str | Column, needle: str = "@") -> Column:
    """'Y' when the text holds ``needle``, otherwise 'N' (null included)."""
    return F.when(F.coalesce(F.instr(_c(col), needle) > 0, F.lit(False)), "Y").otherwise("N")


def boolean_flag(col: str | Column,
                 true_words: tuple[str, ...] = ("true", "t", "yes", "y", "1")) -> Column:
    """1 when the trimmed, case-folded text is a true word, else 0 (null and junk give 0)."""
    return F.when(F.lower(F.trim(_c(col))).isin(list(true_words)), 1).otherwise(0)


def unquote(col: str | Column, quote: str = '"') -> Column:
    """Remove one pair of enclosing quotes, if both ends carry one."""
    c = _c(col)
    q = _quote(quote)
    return F.regexp_replace(c, f"^{q}(.*){q}$", "$1")


def slice_fields(col: str | Column, left: int = 1, right: int = 1) -> Column:
    """Drop ``left`` characters from the start and ``right`` from the end (e.g. wrapping quotes)."""
    c = _c(col)
    return F.substring(c, F.lit(left + 1), F.greatest(F.length(c) - left - right, F.lit(0)))


def split_first(col: str | Column, sep: str) -> tuple[Column, Column]:
    """Split a fused pair at the first ``sep``: (before, after); no separator gives (text, null)."""
    c = _c(col)
    at = F.instr(c, sep)
    before = F.when(at > 0, F.substring(c, F.lit(1), at - 1)).otherwise(c)
    after = F.when(at > 0, F.substring(c, at + len(sep), F.length(c)))
    return before, after


def explode_words(df: DataFrame, text: str | Column, out: str = "word",
                  keep_empty: bool = False) -> DataFrame:
    """One row per token of ``text`` split on a single space."""
    exploded = df.withColumn(out, F.explode(F.split(_c(text), " ", -1)))
    return exploded if keep_empty else exploded.where(F.col(out) != "")


def explode_lines(df: DataFrame, text: str | Column, out: str = "line",
                  position: str | None = None) -> DataFrame:
    """One row per newline-separated line of ``text`` (optionally with its 1-based number)."""
    if position:
        return (df.select("*", F.posexplode(F.split(_c(text), "\n", -1)).alias("_ll_pos", out))
                .withColumn(position, (F.col("_ll_pos") + 1).cast("int")).drop("_ll_pos"))
    return df.withColumn(out, F.explode(F.split(_c(text), "\n", -1)))


def char_ngrams(df: DataFrame, text: str | Column, n: int = 3, out: str = "ngram",
                position: str = "pos") -> DataFrame:
    """Sliding character n-grams, spaces shown as '_', with 1-based positions.

    A non-empty text shorter than ``n`` yields itself once; an empty or null text yields
    nothing.  Lengths and positions count code points.
    """
    shown = F.translate(_c(text), " ", "_")
    last = F.greatest(F.length(shown) - n + 1, F.lit(1))
    with_text = df.withColumn("_ll_text", shown).where(F.length("_ll_text") > 0)
    return (with_text.withColumn(position, F.explode(F.sequence(F.lit(1), last.cast("int"))))
            .withColumn(out, F.substring(F.col("_ll_text"), F.col(position), F.lit(n)))
            .withColumn(position, F.col(position).cast("int"))
            .drop("_ll_text"))


def _quote(s: str) -> str:
    return re.escape(s)
