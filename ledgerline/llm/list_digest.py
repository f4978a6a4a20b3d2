"""Digests of lists that are too long for one machine's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workers import map_batches

PIECE = 50_000  # numbers joined in one row


def sha256_of_lists(members: DataFrame, group: str, number: str) -> DataFrame:
    """``group`` (binary) and ``digest``: the SHA-256 of its numbers, ascending and joined by commas.

    The numbers of all groups are sorted over all tasks, which join them to long pieces.  A
    digest can only be taken in order, so the pieces of a group then stream through one task,
    which holds one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, numbers = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, begin = [], 0
            for at in range(1, len(groups) + 1):
                if at == len(groups) or groups[at] != groups[begin] or at - begin == PIECE:
                    rows.append((groups[begin], numbers[begin], ",".join(map(str, numbers[begin:at]))))
                    begin = at
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.binary(), pa.int64(), pa.string()))], ["grouped", "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name == current:
                    state.update(b",")
                else:
                    done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                state.update(piece.encode())
            yield _pairs(done)
        yield _pairs([(current, state.hexdigest())])

    def _pairs(rows: list[tuple]) -> pa.RecordBatch:
        rows = [r for r in rows if r[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["grouped", "digest"])

    numbers = members.select(F.col(group).alias("grouped"), F.col(number).cast("bigint").alias("number"))
    pieces = map_batches(numbers.repartitionByRange("grouped", "number").sortWithinPartitions("grouped", "number"),
                         join, "grouped binary, first long, piece string")
    return (map_batches(pieces.repartition("grouped").sortWithinPartitions("grouped", "first"), digest,
                        "grouped binary, digest string").withColumnRenamed("grouped", group))
