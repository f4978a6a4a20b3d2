"""Removing repeated phrases: recurring passages are confirmed, then found by Aho-Corasick automata.

A phrase is a run of ``length`` words within one document.  It goes wherever it also starts earlier
in the corpus.

1. All phrases' hashes are dealt out over the tasks, which find those that an earlier document has.
   Of the documents read together only the first asks, so a phrase that a third of all documents have
   is asked for once per portion and not once per document.
2. Documents come in portions of a few megabytes.  Neighbouring confirmed phrases form one passage, and
   the portion's passages one automaton over word numbers, with about one state per word.
3. All documents of the portion stream through it, which gives every occurrence of every passage.

Phrases of different documents count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .membership import mark_likely
from .slicing import byte_slices, pieces
from .staging import staged
from .wordhash import mixed, word_hashes
from .workers import map_batches, share_package

PORTION = 4 << 20  # bytes of text handled together
NO_ID = -2**63  # stands for a null id, before all others
DEALT = "part int, asks boolean, ids binary, prints binary, counts binary, hashes binary"


def phrase_hashes(texts: pa.Array, length: int) -> list[np.ndarray]:
    """For each text, a hash of every run of ``length`` words, in order."""
    if len(texts) == 1 and texts[0].is_valid:  # may be very long
        cut = pa.array([p.decode() for p in pieces(texts[0].as_py().encode(), PORTION // 4)], pa.string())
        words = np.concatenate([np.empty(0, np.uint64), *(word_hashes(cut.slice(i, 1), False)[0] for i in range(len(cut)))])
        offsets = np.array([0, len(words)])
    else:
        words, offsets = word_hashes(texts, fold_case=False)
    rolled = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for factor in mixed(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1):
        rolled = rolled * factor + words[:len(rolled)]
        words = words[1:]
    rolled = mixed(rolled)
    return [rolled[a:max(a, b - length + 1)] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _deal(part: np.ndarray, asks: np.ndarray, ids: np.ndarray, prints: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
    """Rows of ``DEALT``: the hashes for each part, under the documents that have them."""
    if not len(part):
        return
    order = np.lexsort((prints, ids, asks, part))
    part, asks, ids, prints, hashes = (a[order] for a in (part, asks, ids, prints, hashes))
    new_row = np.append(True, (part[1:] != part[:-1]) | (asks[1:] != asks[:-1]))
    docs = np.flatnonzero(new_row | np.append(True, (ids[1:] != ids[:-1]) | (prints[1:] != prints[:-1])))
    counts = np.diff(np.append(docs, len(part))).astype("<u4")
    starts = np.flatnonzero(new_row)
    for begin, end in zip(starts.tolist(), np.append(starts[1:], len(part)).tolist()):
        own = slice(*np.searchsorted(docs, (begin, end)))
        yield (int(part[begin]), bool(asks[begin]), ids[docs[own]].tobytes(), prints[docs[own]].tobytes(),
               counts[own].tobytes(), hashes[begin:end].tobytes())


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
    names = [field.split()[0] for field in DEALT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, prints and hashes of dealt rows, with one entry per hash."""
    ids, prints, counts, hashes = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (
        ("ids", np.int64), ("prints", np.int64), ("counts", "<u4"), ("hashes", np.uint64)))
    return np.repeat(ids, counts), np.repeat(prints, counts), hashes


def _not_first(ids: np.ndarray, prints: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For sorted entries: whether an earlier document has the hash too."""
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1]), np.arange(len(hashes)), 0))
    return (ids != ids[first]) | (prints != prints[first])


def earlier_phrases(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``print`` and ``hashes`` of the phrases that earlier documents have, for documents with any.

    ``texts`` has ``id``, ``print`` (a hash of the text) and ``text``; documents are ordered by the first two.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in byte_slices(batch, 2, PORTION):
                found = [np.unique(h) for h in phrase_hashes(own.column(2), length)]
                ids, prints = (np.repeat(own.column(i).to_numpy(), [len(h) for h in found]) for i in range(2))
                hashes = np.concatenate(found)
                order = np.lexsort((prints, ids, hashes))
                ids, prints, hashes = ids[order], prints[order], hashes[order]
                known = _not_first(ids, prints, hashes)
                place = np.where(known, ids.view(np.uint64), hashes) % np.uint64(parts)
                yield _rows(list(_deal(place.astype(np.int32), ~known, ids, prints, hashes)))

    def answer(table: pa.Table) -> pa.Table:
        known = [tuple(r.values()) for r in table.filter(pc.invert(table["asks"])).to_pylist()]
        ids, prints, hashes = _gathered(table.filter(table["asks"]))
        order = np.lexsort((prints, ids, hashes))
        ids, prints, hashes = ids[order], prints[order], hashes[order]
        later = _not_first(ids, prints, hashes)
        ids, prints, hashes = ids[later], prints[later], hashes[later]
        place = (ids.view(np.uint64) % np.uint64(parts)).astype(np.int32)
        rows = list(_deal(place, np.zeros(len(ids), bool), ids, prints, hashes))
        return pa.Table.from_batches([_rows([*known, *rows])])

    def gather(table: pa.Table) -> pa.Table:
        ids, prints, hashes = _gathered(table)
        order = np.lexsort((hashes, prints, ids))
        ids, prints, hashes = ids[order], prints[order], hashes[order]
        starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (prints[1:] != prints[:-1])))
        ends = np.append(starts[1:], len(ids))
        return pa.table({"id": ids[starts], "print": prints[starts],
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    share_package(texts.sparkSession)
    return (map_batches(texts.select("id", "print", "text"), ask, DEALT)
            .groupBy("part").applyInArrow(answer, DEALT)
            .groupBy("part").applyInArrow(gather, "id long, print long, hashes binary"))


def _runs(flags: np.ndarray, breaks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Starts and ends of the runs of true values; ``breaks`` says where else a run must begin."""
    before = np.append(False, flags[:-1])
    begin = flags & ~before if breaks is None else flags & (~before | breaks)
    starts = np.flatnonzero(begin)
    ends = np.flatnonzero(flags & np.append(begin[1:] | ~flags[1:], True)) + 1
    return list(zip(starts.tolist(), ends.tolist()))


def passages(hashes: np.ndarray, earlier: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """First and last word of the passages of a document to be removed, and where in it each first occurs.

    The third number is -1 for passages of earlier documents.
    """
    known = np.isin(hashes, earlier) if len(earlier) else np.zeros(len(hashes), bool)
    for begin, end in _runs(known):
        yield begin, end + length - 1, -1
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    first = first[place]
    again = ~known & (first != np.arange(len(hashes)))
    if again.any():
        for begin, end in _runs(again, np.append(True, first[1:] != first[:-1] + 1)):
            yield begin, end + length - 1, int(first[begin])


def find_passages(documents: list[tuple], length: int) -> list[np.ndarray]:
    """For each document, which of its words to remove.

    A document is its id and print, its words, its phrases' hashes, and the hashes among them that earlier
    documents have.
    """
    numbers: dict[bytes, int] = {}
    texts = [tuple([numbers.setdefault(word, len(numbers)) for word in words]) for _, words, _, _ in documents]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for (name, _, hashes, earlier), text in zip(documents, texts):
        for begin, end, first in passages(hashes, earlier, length):
            passage = text[begin:end]
            place = (name, first)
            automaton.add_word(passage, (len(passage), min(place, automaton.get(passage, (0, place))[1])))
    removed = [np.zeros(len(text) + 1, np.int32) for text in texts]
    if len(automaton):
        automaton.make_automaton()
        for (name, *_), text, marks in zip(documents, texts, removed):
            done = -1
            for last, (size, place) in automaton.iter(text):
                if last != done and (name, last - size + 1) > place:  # the longest passage comes first
                    marks[last - size + 1] += 1
                    marks[last + 1] -= 1
                    done = last
    return [np.cumsum(marks[:-1]) > 0 for marks in removed]


def remove_repeated_phrases(docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by spaces) per row.

    Words are separated by white space and compared as they are.  Every word goes that is covered by a run of
    ``length`` words which also starts earlier: in a document with a smaller id, or further up in its own.
    Runs are judged on the texts as given.  Ids are whole numbers; a null id comes before all
    others.  Null texts have no words.  Rows that repeat an id and text are one document and lose the same
    words; rows that repeat only an id are ordered by a hash of their texts.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("own_id"), F.col(text_column).alias("text"))
    texts = texts.select("own_id", F.coalesce("own_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("print"), "text")
    earlier = staged(earlier_phrases(texts, length), "earlier-phrases")
    marked = mark_likely(texts, earlier, "id")
    known = earlier.select(F.col("id").alias("_id"), F.col("print").alias("_print"), "hashes")
    joined = marked.where("_likely").join(known, (F.col("id") == F.col("_id")) & (F.col("print") == F.col("_print")), "left")
    rows = marked.where("not _likely").unionByName(joined.drop("_id", "_print"), allowMissingColumns=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in byte_slices(batch, 3, PORTION):
                words = [(text or "").encode().split() for text in own.column(3).to_pylist()]
                names = zip(own.column(1).to_pylist(), own.column(2).to_pylist())
                earlier = [np.frombuffer(h or b"", np.uint64) for h in own.column(4).to_pylist()]
                removed = find_passages(list(zip(names, words, phrase_hashes(own.column(3), length), earlier)), length)
                kept = [b" ".join([w for w, gone in zip(text, marks.tolist()) if not gone]) if marks.any() else b" ".join(text)
                        for text, marks in zip(words, removed)]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array([len(w) for w in words], pa.int64()),
                     pa.array([int(m.sum()) for m in removed], pa.int64()), pa.array([k.decode() for k in kept], pa.string())],
                    ["id", "n_words", "n_removed", "kept"])

    return map_batches(rows.select("own_id", "id", "print", "text", "hashes"), remove,
                       "id long, n_words long, n_removed long, kept string")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without phrases of 20 words that occur earlier."""
    found = remove_repeated_phrases(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
