"""Vectorised 64-bit hashes of words and of word shingles over Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z unless told otherwise.  Everything works on the UTF-8 bytes of a whole batch, so
no Python string is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
_BYTE_VALUE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_EXACT_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word in order, and per text the offsets of its words among them."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.take(_IS_WORD, data, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    word_offsets = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), word_offsets
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = (_BYTE_VALUE if fold_case else _EXACT_VALUE)[data[starts[0]:]] * powers[place]
    values[~inside[starts[0]:-1]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), word_offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; one without words none.
    """
    words, offsets = word_hashes(texts)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * factors[k]
    rolled = mixed(rolled)
    sets = []
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if last - first >= width:
            own = np.sort(rolled[first:last - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif last > first:
            whole = (words[first:last] * factors[:last - first]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole + np.uint64(last - first)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
