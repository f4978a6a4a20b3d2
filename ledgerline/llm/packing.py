"""Packing examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of loss-bearing tokens.  Filling it
is vector bin packing: of the examples that still fit, the one goes in whose demands point most
in the direction of the room that is left (the largest dot product).  What then stays free is
filled by cutting the next example, so full sequences have no padding.

Every task packs the rows it reads, so nothing is shuffled.  The last, partly filled sequence of
a task is cut into lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .workers import map_batches, type_name

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the vocabulary has as one id of its own.
SPECIAL = {"<|endoftext|>": 50256}
END_OF_TEXT = 1
WAITING = 512  # examples a task holds back to choose from


@lru_cache(maxsize=2)
def encoder(path: str):
    """Gives a text's ids, by the byte-level tokenizer whose ranks are in the file ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return partial(encoding.encode, allowed_special="all")


class Packer:
    """Packs the examples of one task.  An example is its row number, its ids, and how many of
    the first ids bear no loss."""

    def __init__(self, tokens: int, segments: int, loss: int):
        self.room = np.array([tokens, segments, loss], float)
        self.waiting: list[tuple[tuple, np.ndarray, int, int]] = []  # key, ids, start, no loss before
        self.need = np.empty((0, 3))
        self.done: list[list[tuple[tuple, int, np.ndarray]]] = []

    def add(self, key: tuple, ids: np.ndarray, prompt: int) -> None:
        size = int(min(self.room[0], self.room[2]))
        start = 0
        while len(ids) - start >= size:  # fills a sequence alone
            self.done.append([(key, start, ids[start:start + size])])
            start += size
        if start < len(ids):
            self._wait(key, ids, start, prompt)

    def _wait(self, key: tuple, ids: np.ndarray, start: int, prompt: int) -> None:
        self.waiting.append((key, ids, start, prompt))
        self.need = np.append(self.need, [[len(ids) - start, 1, len(ids) - max(start, prompt)]], axis=0)

    def _take(self, at: int) -> tuple[tuple, np.ndarray, int, int]:
        """Remove an example; the last one moves into its place."""
        taken, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at], self.need[at] = last, self.need[-1]
        self.need = self.need[:-1]
        return taken

    def fill_one(self) -> None:
        """Close one sequence from the examples that wait."""
        left, sequence = self.room.copy(), []
        while self.waiting:
            score = np.where((self.need <= left).all(axis=1), self.need @ (left / self.room ** 2), -1)
            best = int(score.argmax())
            if score[best] < 0:
                break
            left -= self.need[best]
            key, ids, start, _ = self._take(best)
            sequence.append((key, start, ids[start:]))
        gap = int(min(left[0], left[2]))
        if self.waiting and gap and left[1] >= 1:  # none fits whole: cut the longest
            key, ids, start, prompt = self._take(int(self.need[:, 0].argmax()))
            sequence.append((key, start, ids[start:start + gap]))
            self._wait(key, ids, start + gap, prompt)
        self.done.append(sequence)

    def finish(self) -> None:
        while self.waiting:
            self.fill_one()
        if self.done and sum(len(ids) for _, _, ids in self.done[-1]) < self.room[0]:
            self.done += _powers_of_two(self.done.pop())

    def packed(self) -> list[list[tuple[tuple, int, np.ndarray]]]:
        done, self.done = self.done, []
        return done


def _powers_of_two(sequence: list) -> list[list]:
    """A sequence as several whose lengths are powers of two."""
    length, out, pieces = sum(len(ids) for _, _, ids in sequence), [], sequence[::-1]
    while length:
        size = 1 << (length.bit_length() - 1)
        length -= size
        out.append([])
        while size:
            key, start, ids = pieces.pop()
            out[-1].append((key, start, ids[:size]))
            if len(ids) > size:
                pieces.append((key, start + size, ids[size:]))
            size -= min(size, len(ids))
    return out


def pack_examples(docs: DataFrame, ranks_path: str, tokens: int = 2048, segments: int = 256,
                  loss_tokens: int | None = None, id_column: str = "doc_id", text_column: str = "text",
                  prompt_column: str | None = None) -> DataFrame:
    """One row per piece of an example: ``id``, ``start``, ``ids``, ``n_ids``, ``sequence_id``, ``offset``.

    An example is its prompt's ids (which bear no loss; optional), its text's ids and one end id.
    ``ids`` are little-endian unsigned 32-bit numbers, ``start`` counts the example's ids before
    the piece, ``offset`` those of the sequence, ``n_ids`` is the whole example's length.  Null
    texts and prompts count as empty, and repeated rows are packed each.
    """
    limits = (tokens, segments, loss_tokens or tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(ranks_path), Packer(*limits)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), WAITING):
                part = batch.slice(at, WAITING)
                for name, text, prompt in zip(*(part.column(i).to_pylist() for i in range(3))):
                    before = encode(prompt) if prompt else []
                    ids = np.array([*before, *encode(text or ""), END_OF_TEXT], "<u4")
                    packer.add((name, len(ids)), ids, len(before))
                while len(packer.waiting) > WAITING:
                    packer.fill_one()
                sequences = packer.packed()
                yield _rows(sequences, number, part.column(0).type)
                number += len(sequences)
                kind = part.column(0).type
        if packer.waiting or packer.done:
            packer.finish()
            yield _rows(packer.packed(), number, kind)

    prompt = F.col(prompt_column) if prompt_column else F.lit(None).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), prompt.alias("prompt"))
    return map_batches(rows, pack, f"id {type_name(rows, 'id')}, start long, ids binary, "
                                   "n_ids long, sequence_id long, offset long")


def _rows(sequences: list, number: int, kind: pa.DataType) -> pa.RecordBatch:
    columns: tuple[list, ...] = ([], [], [], [], [], [])
    for n, sequence in enumerate(sequences, number):
        offset = 0
        for (name, total), start, ids in sequence:
            for column, value in zip(columns, (name, start, ids.tobytes(), total, n, offset)):
                column.append(value)
            offset += len(ids)
    types = (kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["id", "start", "ids", "n_ids", "sequence_id", "offset"])


def training_pieces(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with its token ids."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_examples(docs, path).withColumnRenamed("id", "doc_id")


def packed_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The pieces of :func:`training_pieces` with a checksum in place of their ids."""
    return training_pieces(docs, ranks_path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), F.col("n_ids").alias("doc_tokens"), "sequence_id", "offset")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed_documents(read_table(spark, sf_dir, "documents"))
