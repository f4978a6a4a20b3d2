"""Near duplicates: a Jaccard join of word-shingle sets by PartEnum signatures.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more.  All links count, also within groups of thousands of copies, but none is ever listed with
all others of its group:

1. Texts with equal sets are one set from here on.
2. A set can only have a similar one if three quarters of its shingles occur in other sets.  The
   shingles' hashes are counted in packed form; most documents of a corpus leave here.
3. Sets that share a PartEnum signature are tied to one of them.  The connected components
   are clusters outside of which no set has a similar one.  A few signatures of each set go first and
   tie most sets of a cluster; for all others the cluster then counts as one set.
4. Passages that many texts share would tie these clusters together.  They are split by the
   sets' rarest shingles, of which similar sets have one in common too.  How many sets hold a
   shingle is counted exactly: by rough counts, passages pass for rare once the corpus is large.
5. Within a cluster all sets are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .components import connected_components
from .membership import mark_likely
from .partenum import NEAR, enough, signatures
from .staging import staged, staged_by_key
from .wordhash import mixed, shingle_sets
from .workers import map_batches, share_package, type_name

WORDS = 5
SLICE = 512  # documents handled at a time in a task
BLOCK = 1500  # sets of a cluster compared at a time
SHINGLE_BYTES = 4  # of a shingle's hash, to count those that sets share: one match by chance decides nothing
FIRST = 3  # hashes by which sets are tied before all others
SIGNATURE_BYTES = 5  # of a signature: one match by chance ties two sets, and many would tie all large ones together
RATED_BYTES = 6  # of a shingle's hash after a byte for how common it is
COMMON = 48  # sets from which a shingle is counted by matrix product


def _key(elements: np.ndarray) -> int:
    """A name for a set: 63 bits, never negative."""
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little") >> 1


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            sets = shingle_sets(batch.column(1).slice(at, SLICE), WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, SLICE), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_key(s) for s in sets], pa.int64())], ["id", "size", "key"])


def _split(counts: np.ndarray) -> bytes:
    """Counts as bytes, those of equal weight side by side: the high ones are nearly all 0 and compress to nothing."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _joined(counts: bytes) -> np.ndarray:
    """The counts that ``_split`` made bytes of."""
    return np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _sliced(sets: list[tuple[int, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Hashes of some sets dealt out by value, with a count for each set in every part.

    The sets are known by their place in the slice, and only one part is told their keys.  With keys in every
    part, a large corpus would shuffle more keys than hashes, as a set has few shingles in each of many parts.
    """
    keys = np.array([key for key, _ in sets], np.int64)
    values = np.concatenate([v for _, v in sets])
    part = (values % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    values, part = values[order], part[order]
    owner = np.repeat(np.arange(len(sets)), [len(v) for _, v in sets])[order]
    short = values.view(np.uint8).reshape(-1, 8)[:, 8 - SHINGLE_BYTES:]
    rows = [(int(part[first]), _key(keys), b"" if row else keys.tobytes(),
             _split(np.bincount(owner[first:last], minlength=len(keys))), short[first:last].tobytes())
            for row, first, last in zip(*_runs(part))]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
        (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["part", "slice", "keys", "counts", "hashes"])


def _packed(sets: list[tuple[int, np.ndarray]], parts: int, width: int) -> pa.RecordBatch:
    """Hashes of some sets dealt out by value."""
    values = np.concatenate([v for _, v in sets])
    owner = np.repeat(np.arange(len(sets)), [len(v) for _, v in sets])
    return _dealt(np.array([key for key, _ in sets], np.int64), owner, values, (values % np.uint64(parts)).astype(np.int64), width)


def _dealt(keys: np.ndarray, owner: np.ndarray, values: np.ndarray, part: np.ndarray, width: int) -> pa.RecordBatch:
    """Per part the keys of sets, how many hashes each has there, and the hashes.  ``owner`` is a place in ``keys``.

    Of the hashes only the upper ``width`` bytes are kept.  A chance match only lets a set stay longer, or ties
    two sets that are then compared in vain.
    """
    order = np.lexsort((owner, part))
    values, owner, part = values[order], owner[order], part[order]
    rows = []
    for _, first, last in zip(*_runs(part)):
        own, counts = np.unique(owner[first:last], return_counts=True)
        short = values[first:last].view(np.uint8).reshape(-1, 8)[:, 8 - width:]
        rows.append((int(part[first]), keys[own].tobytes(), _split(counts), short.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                       *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                                      ["part", "keys", "counts", "hashes"])


def _runs(values: np.ndarray) -> tuple[range, list[int], list[int]]:
    """Numbers, starts and ends of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[:len(values)]
    return range(len(starts)), starts.tolist(), np.append(starts[1:], len(values)).tolist()


PACKED = "part int, keys binary, counts binary, hashes binary"
SLICED = "part int, slice long, keys binary, counts binary"


def _unpacked(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a part, sorted, with the keys of their sets.  ``width`` is that of ``_dealt``."""
    cut = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, width)
    hashes = np.zeros((len(cut), 4 if width <= 4 else 8), np.uint8)
    hashes[:, :width] = cut
    hashes = hashes.view("<u4" if width <= 4 else "<u8").ravel()
    counts = np.concatenate([_joined(c) for c in table["counts"].to_pylist()])
    owner = np.repeat(np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64), counts)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owner[order]


def _count_shared(table: pa.Table, parts: int) -> pa.Table:
    """How many shingles of each set also occur in another set, dealt out by slice."""
    counts = [_joined(c) for c in table["counts"].to_pylist()]
    ends = np.cumsum([len(c) for c in counts])
    owner = np.repeat(np.arange(ends[-1]), np.concatenate(counts))
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), "<u4")
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.bincount(owner[order[np.append(same, False) | np.append(False, same)]], minlength=ends[-1])
    return pa.table({"part": pa.array([name % parts for name in table["slice"].to_pylist()], pa.int32()), "slice": table["slice"],
                     "keys": table["keys"], "counts": pa.array([_split(c) for c in np.split(shared, ends[:-1])], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """The sum of each set's counts, for sets that share any shingle."""
    keys: dict[int, bytes] = {}
    sums: dict[int, np.ndarray] = {}
    for name, own, counts in zip(*(table[c].to_pylist() for c in ("slice", "keys", "counts"))):
        keys[name] = own or keys.get(name, b"")
        sums[name] = sums.get(name, 0) + _joined(counts).astype(np.int64)
    shared = np.concatenate(list(sums.values()))
    return pa.table({"key": np.frombuffer(b"".join(keys.values()), np.int64)[shared > 0], "shared": shared[shared > 0]})


def _rate(table: pa.Table, parts: int) -> pa.Table:
    """The shingles of this part that several sets hold, dealt out by the sets' keys.

    The first byte of each says how common it is, so that a set's rarest shingles are its smallest values.
    A value of 0 stands for a shingle that no other set holds.
    """
    hashes, owner = _unpacked(table, SIGNATURE_BYTES)
    _, starts, ends = _runs(hashes)
    held = np.subtract(ends, starts)
    names = mixed((hashes[starts] << np.uint64(24)) | np.uint64(table["part"][0].as_py())) >> np.uint64(8)
    names |= (np.log2(held).astype(np.uint64) + np.uint64(1)) << np.uint64(56)
    names[held == 1] = 0
    keys, place = np.unique(owner, return_inverse=True)
    return pa.Table.from_batches([_dealt(keys, place, np.repeat(names, held), keys[place] % parts, RATED_BYTES)])


def _choose_rarest(table: pa.Table) -> pa.Table:
    """The rarest shingles of each set, as many as similar sets cannot all have apart.

    A set that shares too few of its shingles has no similar one and is left out.
    """
    values, owner = _unpacked(table, RATED_BYTES)
    keys, place = np.unique(owner, return_inverse=True)
    order = np.argsort(place, kind="stable")  # the values stay in order within each set
    values, place = values[order], place[order]
    sizes = np.bincount(place, minlength=len(keys))
    shared = np.bincount(place, values > 0, len(keys))
    wanted = np.where(shared * 100 >= sizes * NEAR, enough(sizes), 0)
    within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    use = (within < wanted[place]) & (values > 0)
    values, place = mixed(values[use]), place[use]
    _, starts, ends = _runs(place)
    return pa.table({"key": pa.array(keys[place[starts]], pa.int64()),
                     "elements": pa.array([values[first:last].tobytes() for first, last in zip(starts, ends)], pa.binary())})


def _first(hashes: np.ndarray) -> np.ndarray:
    """A few of a set's hashes, chosen so that sets with mostly equal hashes tend to choose the same."""
    salts = mixed(np.arange(1, FIRST + 1, dtype=np.uint64))
    return np.unique(hashes[[int(mixed(hashes ^ salt).argmin()) for salt in salts]])


def _united(names: list[int], hashes: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """The hashes of sets that count as one, each once."""
    held: dict[int, list[np.ndarray]] = {}
    for name, own in zip(names, hashes):
        held.setdefault(name, []).append(own)
    return [(name, own[0] if len(own) == 1 else np.unique(np.concatenate(own))) for name, own in held.items()]


def _tie(table: pa.Table) -> pa.Table:
    """Tie each set to the smallest one that it reaches over signatures of this part."""
    hashes, owner = _unpacked(table, SIGNATURE_BYTES)
    keys, place = np.unique(owner, return_inverse=True)
    _, starts, ends = _runs(hashes)
    root = np.arange(len(keys))
    while starts:
        least = np.repeat(np.minimum.reduceat(root[place], starts), np.subtract(ends, starts))
        nearer = root.copy()
        np.minimum.at(nearer, place, least)
        nearer = nearer[nearer]
        if (nearer == root).all():
            break
        root = nearer
    moved = root != np.arange(len(keys))
    return pa.table({"a": keys[moved], "b": keys[root[moved]]})


def _by_hash(df: DataFrame, pack: Callable, use: Callable, schema: str) -> DataFrame:
    return map_batches(df, pack, PACKED).groupBy("part").applyInArrow(use, schema)


def _tied(sets: DataFrame, hashes: Callable[[np.ndarray], np.ndarray], parts: int) -> DataFrame:
    """The connected components of sets that have some of their ``hashes`` in common, as ``node`` and ``root``."""
    def tie(named: DataFrame, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), SLICE):
                    names, held = (c.to_pylist() for c in batch.slice(at, SLICE).columns)
                    own = [choose(hashes(np.frombuffer(s, np.uint64))) for s in held]
                    yield _packed(_united(names, own), parts, SIGNATURE_BYTES)

        return _by_hash(named, pack, _tie, "a long, b long")

    first = staged(connected_components(tie(sets.select("key", "elements"), _first)), "first-tied-sets")
    contracted = (sets.join(first.withColumnRenamed("node", "key"), "key", "left")
                  .select(F.coalesce("root", "key").alias("name"), "elements"))
    return connected_components(tie(contracted, lambda own: own).unionByName(
        first.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    held = np.diff(np.append(starts, len(values)))
    out = np.zeros(n * n)
    for count in np.unique(held[(held > 1) & (held < COMMON)]).tolist():
        own = owner[starts[held == count][:, None] + np.arange(count)]
        for i in range(count):
            for j in range(i + 1, count):
                np.add.at(out, own[:, i] * n + own[:, j], 1)
    out = out.reshape(n, n)
    out += out.T
    common = np.flatnonzero(held >= COMMON)
    for at in range(0, len(common), 2048):
        part = common[at:at + 2048]
        grid = np.zeros((n, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), held[part])
        within = np.arange(len(column)) - np.repeat(np.cumsum(held[part]) - held[part], held[part])
        grid[owner[starts[part][column] + within], column] = 1
        out += grid @ grid.T
    return out


def _compare(table: pa.Table) -> pa.Table:
    """The links between two blocks of a cluster, or within one, as a forest and as numbers.

    For every set: a set it is connected with, and how many documents it links with.
    """
    keys, copies = (table[c].to_numpy() for c in ("key", "copies"))
    sets = [np.frombuffer(s, np.uint64) for s in table["elements"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    overlap = _overlaps(sets)
    linked = 100 * overlap >= NEAR * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, False)
    block = table["block"].to_numpy()
    if table["low"][0].as_py() != table["high"][0].as_py():
        linked &= block[:, None] != block[None, :]
    root = np.arange(len(keys))
    while True:
        nearest = np.minimum(root, np.where(linked, root[None, :], len(keys)).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == root).all():
            break
        root = nearest
    return pa.table({"a": keys, "b": keys[root], "links": (linked @ copies).astype(np.int64)})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``size``, ``component`` and ``links`` for every row of ``docs``.

    ``size`` is the number of distinct shingles; a text of fewer than five words has one, its
    whole word sequence.  ``component`` is the smallest id that can be reached over links, and
    ``links`` the number of other rows the row itself links with.  Rows without words, null
    texts included, link with nothing.  Rows that repeat an id and text are links of each other.
    """
    spark = docs.sparkSession
    share_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = staged(map_batches(texts, _name_sets, f"id {type_name(texts, 'id')}, size long, key long"), "shingle-sets")

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                new = {_key(s): s for s in shingle_sets(batch.column(0).slice(at, SLICE), WORDS) if len(s)}
                new = {k: s for k, s in new.items() if k not in seen}
                seen.update(new)
                if new:
                    yield _sliced(list(new.items()), parts)

    shared = (map_batches(texts.select("text"), pack_shingles, f"{SLICED}, hashes binary")
              .groupBy("part").applyInArrow(lambda table: _count_shared(table, parts), SLICED)
              .groupBy("part").applyInArrow(_add_up, "key long, shared long")
              .groupBy("key").agg(F.max("shared").alias("shared")))  # tasks may have met the same set
    sets = (named.where("size > 0").groupBy("key")
            .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.count(F.lit(1)).alias("copies")))
    likely = staged(sets.join(shared, "key").where(F.col("shared") * 100 >= F.col("size") * NEAR), "likely-sets")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                found = shingle_sets(batch.column(0).slice(at, SLICE), WORDS)
                yield pa.RecordBatch.from_arrays([pa.array([_key(s) for s in found], pa.int64()),
                                                  pa.array([s.tobytes() for s in found], pa.binary())], ["key", "elements"])

    # A set is found again by its key, so no text is shuffled.
    whole_texts = mark_likely(texts, likely, "id").where("_likely")
    # The sets are joined by key twice more, and are the largest table from here on.
    elements = staged_by_key(map_batches(whole_texts.select("text"), read_sets, "key long, elements binary").dropDuplicates(["key"])
                             .join(likely.select("key", "copies"), "key"), "key", "set-elements")

    def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                keys, held = (c.to_pylist() for c in batch.slice(at, SLICE).columns)
                yield _packed([(k, np.frombuffer(s, np.uint64)) for k, s in zip(keys, held)], parts, SIGNATURE_BYTES)

    rated = _by_hash(elements.select("key", "elements"), pack_sets, lambda table: _rate(table, parts), PACKED)
    rare = staged(rated.groupBy("part").applyInArrow(_choose_rarest, "key long, elements binary"), "rare-shingles")
    tied = _tied(elements, signatures, parts)
    by_rarest = _tied(rare, lambda own: own, parts).withColumnRenamed("root", "other")
    clusters = staged(tied.join(by_rarest, "node").select("node", F.xxhash64("root", "other").alias("root")), "set-clusters")
    held = F.count(F.lit(1))
    blocks = (clusters.groupBy("root").agg(held.alias("held"), F.ceil(held / BLOCK).cast("int").alias("blocks"))
              .where("held > 1").drop("held"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = staged(
        elements.join(clusters.join(blocks, "root"), elements["key"] == clusters["node"])
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).withColumn("other", other)
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "key", "copies", "elements")
        .groupBy("root", "low", "high").applyInArrow(_compare, "a long, b long, links long"), "set-links")
    links = compared.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("others"))
    joined = connected_components(compared.select("a", "b")).withColumnRenamed("node", "key")
    whole = sets.join(joined.join(links, "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    whole = staged(whole.select("key", "root", "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1)
                                .alias("links")), "set-components")
    least = whole.groupBy("root").agg(F.min("id").alias("component"))
    known = whole.join(least, "root").select("key", "component", "links")
    return (named.join(known, "key", "left")
            .select("id", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    found = staged(near_duplicates(docs, id_column)
                   .select(F.col("id").alias("_id"), F.col("id").eqNullSafe(F.col("component")).alias("stays")),
                   "near-duplicates")
    leaving = found.where("not stays").select(F.col("_id").alias(id_column))
    marked = mark_likely(docs, leaving, id_column)
    doubtful = marked.where("_likely").join(found.where("stays"), F.col(id_column).eqNullSafe(F.col("_id")), "left_semi")
    return marked.where("not _likely").unionByName(doubtful).drop("_likely")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which group of near duplicates each document belongs to, named by its smallest id."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"), F.col("links").alias("n_links"))
