"""Aligning the tokens that two tokenizers make of the same text.

Tokens of both sides are intervals of bytes.  For each token's start ``merge_asof`` finds the other
side's token that covers it; both directions together are all overlaps.  Positions count on from one
document of a portion to the next, so a start only ever finds tokens of its own document.

How many documents hold a pair of ids linked is counted by Spark from the portions' distinct pairs.  The
counts go back to the portions, not to the driver: a pair that all documents have moves once per
portion.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .packing import SPLIT
from .slicing import byte_slices
from .staging import staged
from .workers import map_batches, share_package, type_name

PORTION = 4 << 20  # bytes of text aligned together


class Tokenizer(NamedTuple):
    encode: Callable[[list[str]], list]  # the ids of each text, with a space before it
    pieces: list[bytes]  # the bytes of each id


@lru_cache(maxsize=2)
def byte_level(path: str) -> Tokenizer:
    """The byte-level tokenizer whose ranks are in the file ``path``; it has no special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece
    return Tokenizer(lambda texts: [encoding.encode_to_numpy(" " + text) for text in texts], pieces)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Tokenizer:
    """The piece tokenizer in the file ``path``, which adds the space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(len(model))]
    pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


class Aligned(NamedTuple):
    """What the texts of a portion have, by text, and the linked id pairs of each."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    pairs: np.ndarray  # distinct pairs of the portion: id of a * ids of b + id of b
    text: np.ndarray  # with the next two: which text holds which pair, linked how many times
    pair: np.ndarray
    times: np.ndarray


def _tokens(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    """Ids of each text; none where the tokens' bytes are not those of the text."""
    found = tokenizer.encode(texts)
    whole = (b"".join(map(tokenizer.pieces.__getitem__, ids if isinstance(ids, list) else ids.tolist())) for ids in found)
    return [np.asarray(ids if text and joined == b" " + text.encode() else [], np.int64)
            for ids, joined, text in zip(found, whole, texts)]


@lru_cache(maxsize=1)
def _numerals(size: int) -> list[str]:
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def align_texts(texts: list[str], one: Tokenizer, other: Tokenizer) -> Aligned:
    a, b = _tokens(one, texts), _tokens(other, texts)
    both = [len(x) > 0 and len(y) > 0 for x, y in zip(a, b)]
    a, b = ([ids if right else ids[:0] for ids, right in zip(side, both)] for side in (a, b))
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    size_a, size_b = (np.array([len(p) for p in t.pieces]) for t in (one, other))
    end_a, end_b = np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b])
    start_a, start_b = end_a - size_a[ids_a], end_b - size_b[ids_b]

    left = pd.DataFrame({"start": start_a, "a": np.arange(len(ids_a))})
    right = pd.DataFrame({"start": start_b, "b": np.arange(len(ids_b))})
    links = pd.concat([pd.merge_asof(left, right, on="start"), pd.merge_asof(right, left, on="start")])
    link_a, link_b = (links[c].to_numpy(np.int64) for c in "ab")
    once = np.arange(len(links)) < len(ids_a)  # equal starts are found from both sides
    once |= start_a[link_a] != start_b[link_b]
    link_a, link_b = link_a[once], link_b[once]

    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    many = max(len(one.pieces), len(other.pieces))
    numerals, order = _numerals(many), np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a + many * (end_a == cuts[group_a])
    order[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = ids_b + 2 * many * (end_b == cuts[group_b])
    borders = np.append(0, np.cumsum(n_a + n_b)).tolist()
    groups = ["".join(map(numerals.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(borders, borders[1:])]
    last_a = np.append(0, np.cumsum(n_a))
    ends = np.append(0, end_a)[last_a]
    n_groups = np.diff(np.searchsorted(cuts, ends, "right"))

    text = np.repeat(np.arange(len(texts)), n_a)[link_a]
    width = len(one.pieces) * len(other.pieces)
    held, times = np.unique(text * width + ids_a[link_a] * len(other.pieces) + ids_b[link_b], return_counts=True)
    pairs, pair = np.unique(held % width, return_inverse=True)
    return Aligned(n_a, n_b, n_groups, np.bincount(text, minlength=len(texts)), groups, pairs, held // width, pair, times)


def align_tokens(docs: DataFrame, one_path: str, other_path: str, id_column: str = "doc_id", text_column: str = "text",
                 portion_bytes: int = PORTION) -> DataFrame:
    """How the tokens of two vocabularies overlap in each row's text.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and the piece tokenizer.  Where tokens of both end
    together, ``groups`` are cut: ``a1,a2|b1;a3|b2,b3`` lists the ids on both sides.  ``n_links`` counts the pairs of
    tokens that overlap.  Null and empty texts, and texts that the tokens do not give back exactly, have no
    tokens.  The other columns, for ``count_links``, hold the linked pairs of ids: ``pairs`` and ``times`` per text,
    as places in the list of distinct pairs that the first text of each ``portion`` has.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_level(one_path), sentence_pieces(other_path)
        portion = TaskContext.get().partitionId() << 33
        for batch in batches:
            for own in byte_slices(batch, 1, portion_bytes):
                found = align_texts([text or "" for text in own.column(1).to_pylist()], one, other)
                cut = np.searchsorted(found.text, np.arange(len(own) + 1)).tolist()
                packed = [pa.array([values[x:y].astype("<u4").tobytes() for x, y in zip(cut, cut[1:])], pa.binary())
                          for values in (found.pair, found.times)]
                first = lambda values: pa.array([values, *[None] * (len(own) - 1)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *(pa.array(v, pa.int64()) for v in found[:4]), pa.array(found.groups, pa.string()),
                     pa.array([portion] * len(own), pa.int64()), *packed, first(found.pairs), first(np.bincount(found.pair))],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "portion", "pairs", "times", "distinct", "held"])
                portion += 1

    return map_batches(rows, align, f"id {type_name(rows, 'id')}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "portion long, pairs binary, times binary, distinct array<long>, held array<long>")


def count_links(aligned: DataFrame, other_ids: int) -> DataFrame:
    """``aligned`` (a written table) with how common each text's links are in the whole table.

    The count of a pair of ids is the number of rows that hold it linked.  ``count_sum`` adds up the counts of
    a row's links, and ``n_best`` counts the links whose count is the highest that their first id has.
    ``other_ids`` is the size of the second vocabulary.
    """
    pairs = (aligned.where("distinct is not null")
             .select("portion", F.posexplode(F.arrays_zip("distinct", "held")).alias("place", "pair"))
             .select("portion", "place", F.col("pair.distinct").alias("pair"), F.col("pair.held").alias("held")))
    counts = staged(pairs.groupBy("pair").agg(F.sum("held").alias("count"))
                    .withColumn("first_id", F.expr(f"pair div {other_ids}")), "pair-counts")
    highest = counts.groupBy("first_id").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "first_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = pairs.join(known, "pair").select(F.col("portion").alias("of_portion"), "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("portion", "pairs", "times", "distinct", "held")]

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        count = found["count"].to_numpy()
        best = found["best"].to_numpy()
        sums = []
        for places, times in zip(texts["pairs"].to_pylist(), texts["times"].to_pylist()):
            places, times = np.frombuffer(places, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(times[best[places]].sum()), int((times * count[places]).sum())))
        out = texts.select(kept)
        for i, name in enumerate(("n_best", "count_sum")):
            out = out.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
        return out

    share_package(aligned.sparkSession)
    schema = ", ".join(f"{c} {type_name(aligned, c)}" for c in kept)
    return (aligned.drop("distinct", "held").groupBy("portion").cogroup(back.groupBy("of_portion"))
            .applyInArrow(add_up, f"{schema}, n_best long, count_sum long"))


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut the documents, with a digest of the aligned groups."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return count_links(aligned, len(sentence_pieces(pieces).pieces)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
