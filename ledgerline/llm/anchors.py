"""Content-defined anchors: where equal long strings of different texts are sure to meet.

Every window of ``length`` bytes chooses the smallest hash among its ``GRAM``-byte pieces.
Equal windows choose the same piece, so grouping by it brings all equal windows together while
only about one position in 170 has to be moved.  Neighbouring windows that choose the same
piece form one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .wordhash import mixed

GRAM = 64
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


class Segments(NamedTuple):
    """Runs of windows that share an anchor, as arrays with one entry per run."""

    doc: np.ndarray  # index of the text
    start: np.ndarray  # first window's first byte, counted within the text
    windows: np.ndarray  # how many windows, each starting one byte later
    left: np.ndarray  # hash of the anchor with the bytes before it; 0 where the run begins later than they do
    right: np.ndarray  # hash of the anchor with the bytes after it; 0 where the run ends before they do
    content: np.ndarray  # hash of all bytes that the windows cover


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Segments of all texts in ``data`` that are at least ``length`` bytes long."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - length + 1, 0)
    total = int(counts.sum())
    if not total:
        return Segments(*(np.empty(0, t) for t in (int, int, int, np.uint64, np.uint64, np.uint64)))
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    prefix = np.append(np.uint64(0), np.cumsum(_VALUE[data] * powers))
    inverse = np.cumprod(np.full(len(data) + 1, _UNBASE, np.uint64))

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((prefix[end] - prefix[start]) * inverse[start])

    place = np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    grams = mixed((prefix[GRAM:] - prefix[:-GRAM]) * inverse[:len(place)])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | place  # equal hashes: the first wins
    span, width = 1, length - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    doc = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    window = np.arange(total) - np.repeat(first - offsets[:-1], counts)
    anchor = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
    windows = np.diff(np.append(begins, total))
    start, anchor, doc = window[begins], anchor[begins], doc[begins]
    half = (length - GRAM) // 2  # every window reaches this far to one side of its anchor
    before, after, end = anchor - half, anchor + GRAM + half, start + windows + length - 1
    # Bytes outside the run don't count: runs with equal content then have equal sides as well.
    left = np.where(before >= start, hashed(np.maximum(before, 0), anchor + GRAM), 0)
    right = np.where(after <= end, hashed(anchor, np.minimum(after, len(data))), 0)
    content = hashed(start, end) ^ windows.astype(np.uint64)
    return Segments(doc, start - offsets[doc], windows, left, right, content)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes in ``data``, in order."""
    prefix = np.append(np.uint64(0), np.cumsum(_VALUE[data] * np.cumprod(np.full(len(data), _BASE, np.uint64))))
    inverse = np.cumprod(np.full(max(0, len(data) - length + 1), _UNBASE, np.uint64))
    return mixed((prefix[length:] - prefix[:-length]) * inverse)
