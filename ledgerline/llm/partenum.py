"""PartEnum signatures: similar sets share at least one, most other sets none.

Sets with a Jaccard similarity of at least ``NEAR`` / 100 differ in few elements, so when the
elements' domain is partitioned into enough groups, some group holds at most one difference.  Every
group is cut into three parts, and a signature is made of each two of them: one difference
spoils one part only, so a signature remains that both sets have.  How many groups are needed
depends on the sizes; sets are therefore compared in size bands, each set in the band that
begins at or below its size and in the one before.

Parts without elements say nothing and give no signature.  A third more groups than differences
can spoil make up for them: two similar sets would be missed only if their differences fell two
by two into all other groups, which for ``LEAST_GROUPS`` groups has a chance below one in 10^9.
Smaller sets cannot fill their parts.  Their signatures are their first elements in hash
order, as many as similar sets cannot all have apart, which never misses.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from .wordhash import mixed

NEAR = 75
LEAST_GROUPS = 24
_PAIRS = np.array([[0, 1], [0, 2], [1, 2]])


class Band(NamedTuple):
    number: int
    groups: int


@lru_cache(maxsize=None)
def _edges(most: int) -> list[int]:
    """Where bands begin: a partner of a set in one band is in the same or a neighbouring band."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * 100 // NEAR + 1)
    return [*edges, edges[-1] * 100 // NEAR + 1, (edges[-1] * 100 // NEAR + 1) * 100 // NEAR + 1]


def bands(size: int) -> list[Band]:
    """The bands in which a set of ``size`` elements is compared."""
    edges = _edges(1 << size.bit_length())
    own = int(np.searchsorted(edges, size, "right")) - 1
    found = []
    for number in {own, max(own - 1, 0)}:
        sizes = edges[number + 1] - 1 + edges[number + 2] - 1  # of the largest pair
        differences = sizes * (100 - NEAR) // (100 + NEAR)
        needed = differences // 2 + 1
        found.append(Band(number, needed + -(-needed // 3)))
    return found


def enough(size: int | np.ndarray) -> int | np.ndarray:
    """So many first elements, in any order common to all sets, that similar sets share one."""
    return size - -(-size * NEAR // 100) + 1


def signatures(elements: np.ndarray) -> np.ndarray:
    """Signatures of a set, given as its sorted hashed elements."""
    found = []
    for band in bands(len(elements)):
        name = np.uint64(band.number << 40)
        if band.groups < LEAST_GROUPS:
            found.append(mixed(elements[:enough(len(elements))] ^ mixed(np.array([name + np.uint64(1)], np.uint64))))
            continue
        spread = mixed(elements + np.uint64(band.number + 1))
        part = (spread % np.uint64(3 * band.groups)).astype(np.int64)
        low = np.bincount(part, (spread & np.uint64(0xFFFFFFFF)).astype(float), 3 * band.groups)
        high = np.bincount(part, (spread >> np.uint64(32)).astype(float), 3 * band.groups)
        total = mixed((low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))).reshape(-1, 3))
        filled = np.bincount(part, minlength=3 * band.groups).reshape(-1, 3)[:, _PAIRS].any(axis=2)
        places = np.arange(3 * band.groups, dtype=np.uint64).reshape(-1, 3)
        both = mixed(total[:, _PAIRS[:, 0]] + np.uint64(3) * total[:, _PAIRS[:, 1]] + mixed(places + name))
        found.append(both[filled])
    return np.concatenate(found)
