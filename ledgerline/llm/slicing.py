"""Handling texts in portions of bounded size, however long single texts are."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\r\x0b\f"


def byte_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """A batch cut where the texts of a column reach ``size`` bytes; a longer text comes alone."""
    begin, held = 0, 0
    for at, length in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
        if held and held + length > size:
            yield batch.slice(begin, at - begin)
            begin, held = at, 0
        held += length
    if begin < len(batch):
        yield batch.slice(begin)


def pieces(text: bytes, size: int) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes that end between words."""
    begin = 0
    while begin < len(text):
        end = begin + size
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[begin:end]
        begin = end
