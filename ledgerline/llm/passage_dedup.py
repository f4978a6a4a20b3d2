"""Removing long passages that repeat anywhere in a corpus.

A passage repeats when a string of ``length`` bytes starts at two places.  No machine can sort all
suffixes of a large corpus, so equal strings are first brought together:

1. Texts are cut into segments at content-defined anchors (see ``anchors``); equal strings lie in
   segments that share half of their surroundings.
2. Segments with equal content repeat as a whole.  This settles the inside of copied passages.
3. Only segments that share surroundings but differ, at the edges of copied passages, are moved
   with their bytes.  The strings of ``length`` bytes in each bucket are sorted by prefix doubling.
   Equal strings stay in text order, so a string occurs earlier or later if a neighbour equals it.
4. Where very many different segments share surroundings, no bucket could hold them.  Each of their
   strings is then compared by its hash, like a segment of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .anchors import segments, window_hashes
from .membership import mark_likely
from .slicing import byte_slices
from .staging import staged
from .wordhash import text_bytes
from .workers import map_batches, share_package

PORTION = 4 << 20  # bytes of text whose segments are dealt out together
PIECE = 1 << 20  # bytes of text hashed at a time; that takes about a hundred times as much memory
NO_ID = -2**63  # stands for a null id, before all others
#: Segments on their way to the task that compares them.  Each row holds those of one portion for one part.
KINDS = {"id": "<i8", "print": "<i4", "start": "<u4", "windows": "<u4", "side": "<u8", "content": "<u8", "state": "<u1"}
DEALT = "part int, settled boolean, " + ", ".join(f"{name} binary" for name in KINDS)


def suffix_matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the strings of ``length`` bytes at ``starts`` (ascending): whether each also starts at an
    earlier place of ``starts``, and whether at a later one.  ``length`` is at least 8."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + len(data)]
    rank, width = np.unique(key, return_inverse=True)[1].astype(np.int64), 8
    while width * 2 <= length:
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
        rank, width = np.unique(rank * (len(data) + 2) + after, return_inverse=True)[1].astype(np.int64), width * 2
    whole = rank[starts] * (len(data) + 2) + rank[starts + length - width]
    order = np.argsort(whole, kind="stable")
    same = whole[order[1:]] == whole[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def _located(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of the texts of a batch (id, print, text), a few megabytes at a time: id, print and start,
    then windows, left, right and content as in ``segments``.  A longer text is cut into overlapping pieces."""
    held, size = [], 0
    for own in byte_slices(batch, 2, PIECE):
        ids, prints = (own.column(i).to_numpy() for i in range(2))
        data, offsets = text_bytes(own.column(2))
        step = max(len(data), 1) if len(own) > 1 else PIECE
        for begin in range(0, len(data), step):
            piece = data[begin:begin + step + length - 1]
            found = segments(piece, offsets if len(own) > 1 else np.array([0, len(piece)]), length)
            held.append((ids[found.doc], prints[found.doc], found.start + begin, found.windows, found.left, found.right,
                         found.content))
            size += len(piece)
            if size >= PORTION:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _packed(part: np.ndarray, settled: bool, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row of ``DEALT`` per part, with its share of the columns."""
    order = np.argsort(part, kind="stable")
    begins = np.flatnonzero(np.diff(part[order], prepend=-1))
    ends = np.append(begins[1:], len(part))
    shares = [[c[order[a:b]].astype(kind).tobytes() for a, b in zip(begins, ends)] for c, kind in zip(columns, KINDS.values())]
    shares += [[b""] * len(begins)] * (len(KINDS) - len(columns))
    yield pa.RecordBatch.from_arrays([pa.array(part[order[begins]], pa.int32()), pa.array([settled] * len(begins), pa.bool_()),
                                      *(pa.array(share, pa.binary()) for share in shares)], ["part", "settled", *KINDS])


def _unpacked(table: pa.Table, names: list[str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), KINDS[name]) for name in names]


def _groups(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows, the first row of each one's group and the size of that group."""
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[:len(keys[0])]
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(new)))
    return np.repeat(begins, sizes), np.repeat(sizes, sizes)


def _to_go(place: list[np.ndarray], first: np.ndarray, size: np.ndarray, keep_first: bool) -> np.ndarray:
    return np.any([c != c[first] for c in place], axis=0) if keep_first else size > 1


def _dealt(place: list[np.ndarray], windows: np.ndarray, left: np.ndarray, right: np.ndarray, content: np.ndarray,
           keep_first: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Segments read together, by their surroundings.  ``place`` is id, print and start.

    Of equal segments only the first is dealt out, so a passage of a third of all texts is sent
    once per portion and not once per text.
    """
    order = np.lexsort((*place[::-1], content))
    first, size = _groups([content[order]])
    gone, one = np.empty(len(order), bool), np.empty(len(order), bool)
    gone[order] = _to_go([c[order] for c in place], first, size, keep_first)
    one[order] = first == np.arange(len(first))
    yield from _packed(place[0][gone] % parts, True, [c[gone] for c in (*place, windows)])
    for side, leads, use in ((left, True, one & (left != 0)), (right, False, one & (right != 0) & (right != left))):
        state = 2 * gone + (leads | (left == 0))
        yield from _packed((side[use] % np.uint64(parts)).astype(np.int64), False,
                           [c[use] for c in (*place, windows, side, content, state)])


def _compared(dealt: DataFrame, keep_first: bool, crowd: int, parts: int) -> DataFrame:
    """``id``, ``print``, ``start`` and ``windows`` of segments that repeat elsewhere as a whole, and of those
    that only share their surroundings with others, with the ``bucket`` to compare them in.

    The bucket is -1 where more than ``crowd`` different segments share surroundings.
    """
    def compare(table: pa.Table) -> pa.Table:
        known = _unpacked(table.filter(table["settled"]), list(KINDS)[:4])
        rows = _unpacked(table.filter(pc.invert(table["settled"])), list(KINDS))
        order = np.lexsort([rows[i] for i in (2, 1, 0, 5, 4)])
        name, mark, start, windows, side, content, state = (c[order] for c in rows)
        first, size = _groups([side, content])
        gone = _to_go([name, mark, start], first, size, keep_first) & (state == 1)  # told once, if not known yet
        one = np.flatnonzero(first == np.arange(len(first)))
        others = _groups([side[one]])[1]
        differ, others = one[others > 1], others[others > 1]
        found = [np.concatenate([k, c[gone], c[differ]]) for k, c in zip(known, (name, mark, start, windows))]
        bucket = np.where(others > crowd, -1, (side[differ] % np.uint64(64 * parts)).astype(np.int64))
        settled = len(found[0]) - len(differ)
        bucket = pa.array(np.append(np.zeros(settled, np.int64), bucket), mask=np.arange(len(found[0])) < settled)
        return pa.table([pa.array(c.astype(np.int64)) for c in found] + [bucket], ["id", "print", "start", "windows", "bucket"])

    return dealt.groupBy("part").applyInArrow(compare, "id long, print long, start long, windows long, bucket long")


def _with_text(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` with the other columns of ``found``, null where it lacks them; only texts that may have any are shuffled."""
    marked = mark_likely(texts, found, "id")
    own = found.withColumnsRenamed({"id": "_id", "print": "_print"})
    joined = marked.where("_likely").join(own, (F.col("id") == F.col("_id")) & (F.col("print") == F.col("_print")), "left")
    return marked.where("not _likely").unionByName(joined.drop("_id", "_print"), allowMissingColumns=True)


def find_repeats(texts: DataFrame, length: int, keep_first: bool, crowd: int) -> DataFrame:
    """``id``, ``print`` and ``spans`` to remove, for texts that have any.

    ``texts`` has ``id``, ``print`` (a hash of the text) and ``text``.  A span is the first and the last
    string to remove, as the positions where they start.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *place, windows, left, right, content in _located(batch, length):
                yield from _dealt(place, windows, left, right, content, keep_first, parts)

    share_package(texts.sparkSession)
    found = staged(_compared(map_batches(texts.select("id", "print", "text"), deal, DEALT), keep_first, crowd, parts), "text-segments")

    def with_cuts(which: str) -> DataFrame:
        cuts = (found.where(which).groupBy("id", "print")
                .agg(F.collect_set(F.struct("bucket", "start", "windows")).alias("cuts")))
        return _with_text(texts, cuts).where("cuts is not null").select("id", "print", "text", "cuts")

    def deal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in byte_slices(batch, 2, PORTION):
                rows = []
                for name, mark, text, wants in zip(*(c.to_pylist() for c in own.columns)):
                    data = np.frombuffer(text.encode(), np.uint8)
                    rows += [(name, mark, w["start"], window_hashes(data[w["start"]:w["start"] + w["windows"] + length - 1], length))
                             for w in wants]
                counts = [len(r[3]) for r in rows]
                place = [np.repeat(np.array([r[i] for r in rows], np.int64), counts) for i in range(3)]
                place[2] += np.concatenate([np.arange(n) for n in counts])
                hashes = np.concatenate([r[3] for r in rows])
                yield from _dealt(place, np.ones(len(hashes), np.int64), hashes, np.zeros_like(hashes), hashes, keep_first, parts)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                name, mark, text, wants = (c[row].as_py() for c in batch.columns)
                data = text.encode()
                rows = [(w["bucket"], name, mark, w["start"], data[w["start"]:w["start"] + w["windows"] + length - 1])
                        for w in wants]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["bucket", "id", "print", "start", "bytes"])

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("print", "ascending"), ("start", "ascending")])
        place = [table[name].to_numpy() for name in ("id", "print", "start")]
        once = np.flatnonzero(_groups(place)[0] == np.arange(len(table)))  # rows may repeat
        name, mark, start = (c[once] for c in place)
        pieces = table["bytes"].take(pa.array(once)).to_pylist()
        sizes = np.array([len(p) for p in pieces])
        offsets, windows = np.cumsum(sizes) - sizes, sizes - length + 1
        owner = np.repeat(np.arange(len(pieces)), windows)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = suffix_matches(np.frombuffer(b"".join(pieces), np.uint8), offsets[owner] + at, length)
        grid = np.zeros(len(owner) + len(pieces), bool)  # a gap after each piece ends its runs
        grid[np.arange(len(owner)) + owner] = earlier if keep_first else earlier | later
        begin, end = _runs(grid)
        begins = np.cumsum(windows + 1) - windows - 1
        piece = np.searchsorted(begins, begin, "right") - 1
        begin, end = begin - begins[piece] + start[piece], end - 1 - begins[piece] + start[piece]
        return pa.table({"id": name[piece], "print": mark[piece], "from": begin, "to": end})

    partly = (map_batches(with_cuts("bucket >= 0"), fetch, "bucket long, id long, print long, start long, bytes binary")
              .groupBy("bucket").applyInArrow(match, "id long, print long, from long, to long"))
    crowded = _compared(map_batches(with_cuts("bucket = -1"), deal_windows, DEALT), keep_first, crowd, parts)
    whole = found.where("bucket is null").unionByName(crowded).select("id", "print", F.col("start").alias("from"),
                                                 (F.col("start") + F.col("windows") - 1).alias("to"))
    return whole.unionByName(partly).groupBy("id", "print").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, id_column: str = "doc_id",
                   text_column: str = "text", crowd: int = 256) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) per row.

    Removes every byte covered by a string of ``length`` bytes that also starts elsewhere in the
    corpus, the same text included; with ``keep_first`` only if it also starts earlier, in order
    of id.  Strings never reach over the end of a text.  Ids are whole numbers; a null id comes
    before all others.  Null texts count as empty.  Of rows that
    repeat an id and text, each loses all its repeated strings, or with ``keep_first`` none of
    those that first occur there.

    ``crowd`` changes how repeats are found, not which: passages with more than so many different
    surroundings are compared string by string, spread over all tasks.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("own_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.select("own_id", F.coalesce("own_id", F.lit(NO_ID)).alias("id"), F.hash("text").cast("bigint").alias("print"), "text")
    spans = staged(find_repeats(texts, length, keep_first, crowd), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, end, runs = text.encode(), [], 0, 0
                for span in sorted(found or [], key=lambda s: s["from"]):
                    if span["from"] > end or not runs:
                        kept.append(data[end:span["from"]])
                        runs += 1
                    end = max(end, span["to"] + length)
                rest = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(rest), runs, rest))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(_with_text(texts, spans).select("own_id", "text", "spans"), cut,
                       "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"), keep_first=False)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
