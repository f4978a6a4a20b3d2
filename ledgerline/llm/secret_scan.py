"""Finding secrets in texts: known patterns, and tokens too random to be language.

Known patterns are assignments to password-like names, cloud access keys and hexadecimal
strings.  Any other unbroken token is put through a randomness battery for the encoding its
characters suggest, which gives one probability that language looks like this by chance:

* the likelihood ratio of random characters against language.  Language uses letters as often as
  the corpus does and seldom changes between small letters, capitals, digits and signs.  A ratio of
  r or more has a chance of at most 1 / r in language, whatever the length;
* a chi-squared test of how evenly the alphabet is used, a runs test and a serial correlation test.
  A token that fails one of them as a random string counts as language.

Benjamini-Hochberg over all tokens of the corpus turns the probabilities into one cut-off.

Three passes over the texts, no shuffle of texts: the first counts letters, the second gathers a
histogram of bounded size, the third reports the findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .slicing import byte_slices
from .wordhash import text_bytes
from .workers import map_batches, type_name

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
NAMES = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]

PORTION = 8 << 20  # bytes of text handled together
SHORTEST_TOKEN = 20
#: Alphabets of encoded random bytes, the narrowest that fits a token is taken for its encoding.
ALPHABETS = {
    "hex": b"0123456789abcdef",
    "HEX": b"0123456789ABCDEF",
    "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": b"abcdefghijklmnopqrstuvwxyz0123456789",
    "BASE36": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
TOKEN_BYTES = ALPHABETS["base64"] + b"-_"
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"+/-_"]


def _table(alphabet: bytes) -> np.ndarray:
    table = np.full(256, -1)
    table[list(alphabet)] = np.arange(len(alphabet))
    return table


_PLACES = {name: _table(alphabet) for name, alphabet in ALPHABETS.items()}
_PLACES["base64"][[45, 95]] = [62, 63]  # the URL-safe variant writes - and _ for + and /
_IN_TOKEN = _table(TOKEN_BYTES) >= 0
_CLASS = np.full(256, -1, np.int8)
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _number


class Language(NamedTuple):
    """How likely the corpus makes characters, and the evidence a token needs to count as random."""

    letters: np.ndarray  # per byte, the logarithm of its share in its class
    change: float  # logarithm of the chance that the next character is of a certain other class
    stay: float
    least: float


def _tokens(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of unbroken tokens; none reaches over the end of a text.

    An equals sign ends a token, so a value is apart from the name it is assigned to.  One or two
    of them that nothing follows are padding and belong to the token.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.take(_IN_TOKEN, data, out=inside[:-1])
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        change = np.append(0, change)
    starts, ends = change[::2], change[1::2]
    borders = np.unique(offsets[1:-1])
    borders = borders[inside[borders] & inside[borders - 1]]  # the next text begins as this one ends
    starts, ends = np.sort(np.append(starts, borders)), np.sort(np.append(ends, borders))
    long = ends - starts >= shortest
    starts, ends = starts[long], ends[long]
    limits = offsets[np.searchsorted(offsets, starts, "right")] if len(starts) else ends
    equals, padded = np.append(data, np.uint8(0)) == 61, ends
    for _ in range(2):
        padded = padded + ((padded < limits) & equals[padded])
    goes_on = (padded < limits) & (inside[padded] | equals[padded])
    return starts, np.where(goes_on, ends, padded)


def _encoding(token: np.ndarray) -> tuple[str, np.ndarray]:
    for name, places in _PLACES.items():
        found = places[token]
        if found.min(initial=0) >= 0:
            return name, found
    return "base64", np.empty(0, int)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs, and at 256 and 257 how often its class stays and changes."""
    counts = np.zeros(258, np.int64)
    for batch in (own for batch in batches for own in byte_slices(batch, 0, PORTION)):
        data, offsets = text_bytes(batch.column(0))
        counts[:256] += np.bincount(data, minlength=256)
        kinds = np.append(_CLASS[data], np.int8(-1))
        pairs = (kinds[1:] >= 0) & (kinds[:-1] >= 0)
        pairs[offsets[1:-1][offsets[1:-1] > 0] - 1] = False  # the next text begins
        changes = int((pairs & (kinds[1:] != kinds[:-1])).sum())
        counts[256:] += [int(pairs.sum()) - changes, changes]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(258)), pa.array(counts)], ["step", "n"])


def _language(counts: np.ndarray) -> Language:
    """The language of a corpus; capitals are used like small letters."""
    counts = counts + 1.0
    small, capital = (list(members) for members in CLASSES[:2])
    counts[small] = counts[capital] = counts[small] + counts[capital]
    letters = np.zeros(256)
    for members in map(list, CLASSES):
        letters[members] = np.log(counts[members] / counts[members].sum())
    change = counts[257] / counts[256:].sum()
    return Language(letters, math.log(change / (len(CLASSES) - 1)), math.log(1 - change), math.inf)


def _evidence(token: np.ndarray, language: Language) -> int:
    """Logarithm of the likelihood ratio of chance against language, rounded down; 0 if a test
    speaks against chance."""
    token = token[:len(token) - int((token[-2:] == 61).sum())]  # without padding
    name, places = _encoding(token)
    n, size = len(places), len(ALPHABETS[name])
    if n < SHORTEST_TOKEN:
        return 0
    kinds = _CLASS[token]
    changes = int((kinds[1:] != kinds[:-1]).sum())
    spoken = (float(language.letters[token].sum()) - math.log(len(CLASSES))
              + changes * language.change + (n - 1 - changes) * language.stay)
    ratio = int(-n * math.log(size) - spoken)
    return ratio if ratio > 0 and passes_as_random(places, size) else 0


def _gather(batches: Iterator[pa.RecordBatch], language: Language) -> Iterator[pa.RecordBatch]:
    seen: dict[int, int] = {}
    for batch in (own for batch in batches for own in byte_slices(batch, 0, PORTION)):
        data, offsets = text_bytes(batch.column(0))
        for start, end in zip(*_tokens(data, offsets, SHORTEST_TOKEN)):
            step = min(_evidence(data[start:end], language), 700)
            seen[step] = seen.get(step, 0) + 1
    yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())],
                                     ["step", "n"])


def randomness_limits(docs: DataFrame, text_column: str = "text", false_discoveries: float = 0.01) -> Language:
    """The language of the corpus, with the least evidence at which a token counts as random.

    The gathered tables have a few hundred rows whatever the corpus.  In a corpus without long
    tokens nothing counts as random.
    """
    def summed(function) -> list:
        return (map_batches(docs.select(text_column), function, "step long, n long")
                .groupBy("step").agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect())

    counts = np.zeros(258)
    for step, n in summed(_count_letters):
        counts[step] = n
    language = _language(counts)
    steps = summed(lambda batches: _gather(batches, language))
    total, found, least = sum(n for _, n in steps), 0, math.inf
    for step, n in steps:
        found += n
        if step and math.exp(-step) <= false_discoveries * found / total:
            least = step
    return language._replace(least=least)


def passes_as_random(places: np.ndarray, letters: int, level: float = 0.001) -> bool:
    """Whether neither the use of the alphabet nor the runs nor the serial correlation of a string
    speaks against chance."""
    n = len(places)
    high = places >= letters / 2
    ups = int(high.sum())
    if ups in (0, n):
        return False
    expected = 2 * ups * (n - ups) / n + 1
    runs = 1 + int((high[1:] != high[:-1]).sum())
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = places - places.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    uneven = letters * float((np.bincount(places) ** 2).sum()) / n - n  # chi-squared
    part = 2 / (9 * (letters - 1))  # its cube root is nearly normal
    chances = [math.erfc(abs(runs - expected) / spread / math.sqrt(2)),
               math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2)),
               0.5 * math.erfc(((max(uneven, 0) / (letters - 1)) ** (1 / 3) - 1 + part) / math.sqrt(2 * part))]
    return min(chances) * len(chances) >= level


def _named(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Texts that hold one of the names a secret is assigned to."""
    lower, found = data.tobytes().lower(), []
    for name in NAMES:
        at = lower.find(name)
        while at >= 0:
            found.append(at)
            at = lower.find(name, at + 1)
    return sorted(set((np.searchsorted(offsets, found, "right") - 1).tolist())) if found else []


def _spans(texts: pa.Array, language: Language) -> list[list[dict]]:
    data, offsets = text_bytes(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    assigned = {}
    for doc in _named(data, offsets):
        text = texts[doc].as_py() or ""
        found[doc] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        assigned[doc] = [b for _, _, b in found[doc]], [a for a, _, _ in found[doc]]
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    starts, ends = _tokens(data, offsets, 16)
    docs = np.searchsorted(offsets, starts, "right") - 1
    for start, end, doc, at in zip(starts.tolist(), ends.tolist(), docs.tolist(),
                                   (characters[starts] - characters[offsets[docs]]).tolist()):
        token = data[start:end].tobytes()
        own = [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(token) if len(m[0]) >= 18]
        own += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(token) if len(m[0]) >= 16]
        until, since = assigned.get(doc, ((), ()))
        nearest = bisect_right(until, at)  # the first assignment that does not end before the token
        known = own or (nearest < len(since) and since[nearest] < at + end - start)
        if not known and _evidence(data[start:end], language) >= language.least:
            own = [(at, 3, at + end - start)]
        found[doc] += own
    return [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, language: Language, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and ``secrets`` for every row: an array of kind, start and end (exclusive).

    Positions are code points; findings are in order of start, then kind.  Null and empty texts
    have no secrets, and repeated rows are reported each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (own for batch in batches for own in byte_slices(batch, 1, PORTION)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_spans(batch.column(1), language), kinds)], ["id", "secrets"])

    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_batches(rows, scan, f"id {type_name(rows, 'id')}, "
                                   "secrets array<struct<kind: string, start: long, end: long>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per known kind, a digest of those, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_secrets(docs, randomness_limits(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
