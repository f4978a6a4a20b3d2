"""Which sets near-duplicate detection ties together before it compares them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm import near_dedup
from ledgerline.llm.wordhash import mixed


def _table(batch):
    return pa.Table.from_batches([batch])


def test_signatures_with_an_equal_half_tie_nothing():
    sets = [(1, np.array([7 << 32], np.uint64)), (2, np.array([(7 << 32) + (5 << 24)], np.uint64))]
    assert near_dedup._tie(_table(near_dedup._packed(sets, 1, near_dedup.SIGNATURE_BYTES))).num_rows == 0


def test_a_common_passage_does_not_tie_pairs_of_copies():
    shingles = mixed(np.arange(400, dtype=np.uint64))
    passage, pairs = shingles[:30], {1: shingles[30:90], 2: shingles[30:90], 3: shingles[100:160], 4: shingles[100:160]}
    sets = [(key, np.concatenate([passage, own, shingles[200 + key:201 + key]])) for key, own in pairs.items()]
    rated = near_dedup._rate(_table(near_dedup._packed(sets, 1, near_dedup.SIGNATURE_BYTES)), 1)
    rare = near_dedup._choose_rarest(rated)
    hashes = [np.frombuffer(own, np.uint64) for own in rare["elements"].to_pylist()]
    tied = near_dedup._tie(_table(near_dedup._packed(list(zip(rare["key"].to_pylist(), hashes)), 1, near_dedup.SIGNATURE_BYTES)))
    assert sorted(zip(tied["a"].to_pylist(), tied["b"].to_pylist())) == [(2, 1), (4, 3)]


def test_dealing_shingles_to_more_parts_takes_little_more_room():
    sets = [(key, mixed(np.arange(key * 300, key * 300 + 300, dtype=np.uint64))) for key in range(1, 257)]

    def room(parts):
        rows = near_dedup._sliced(sets, parts)
        return sum(len(pa.compress(b"".join(c.to_pylist()), "lz4")) for c in rows.columns[2:])

    assert room(600) < 1.6 * room(10)


def test_shared_shingles_are_counted_over_all_parts():
    shingles = mixed(np.arange(900, dtype=np.uint64))
    slices = [near_dedup._sliced(sets, 7) for sets in (
        [(1, shingles[:300]), (2, shingles[200:500])], [(3, shingles[450:600]), (4, shingles[700:])])]
    dealt = pa.Table.from_batches(slices)
    counted = [near_dedup._count_shared(dealt.filter(pc.equal(dealt["part"], part)), 1) for part in range(7)]
    summed = near_dedup._add_up(pa.concat_tables(counted))
    assert dict(zip(summed["key"].to_pylist(), summed["shared"].to_pylist())) == {1: 100, 2: 150, 3: 50}
