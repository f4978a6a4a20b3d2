"""Removal of repeated phrases against a plain search."""

import random
import re

import pytest

from ledgerline.llm import repeated_phrases
from ledgerline.llm.slicing import pieces


def brute_force(rows, length):
    words = {(i, n): re.findall(r"[^\x20\x09-\x0D]+", t or "") for n, (i, t) in enumerate(rows)}
    first, gone = {}, {}
    for key in sorted(words):
        own = words[key]
        marks = gone[key] = [False] * len(own)
        for at in range(len(own) - length + 1):
            phrase = tuple(own[at:at + length])
            if first.setdefault(phrase, (key, at)) != (key, at):
                marks[at:at + length] = [True] * length
    return sorted((i, len(words[i, n]), sum(gone[i, n]), " ".join(w for w, g in zip(words[i, n], gone[i, n]) if not g))
                  for i, n in words)


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_plain_search(spark, seed):
    rng = random.Random(seed)
    fresh = lambda n: [rng.choice(["a", "A", "b", "é", "x y", " ", "q1"]) + str(rng.randrange(60)) for _ in range(n)]
    shared, texts = [fresh(30) for _ in range(8)], []
    for _ in range(250):
        own = fresh(rng.randrange(15))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            begin = rng.randrange(10)
            own += passage[begin:rng.randrange(begin, 31)] + fresh(rng.randrange(4))
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(own))
    texts += [None, "", " \n", "same " * 50, "one two three " * 30, texts[3], texts[3], " ".join(shared[0]) * 2]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, print int").repartition(5)
    found = repeated_phrases.remove_repeated_phrases(docs, length=6).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 6)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text + " end")], "doc_id long, text string")
    found = sorted((r["id"] or 0, r["n_removed"], r["kept"]) for r in repeated_phrases.remove_repeated_phrases(docs).collect())
    assert found == [(0, 0, text), (5, 30, ""), (5, 30, ""), (7, 30, "end")]
    assert repeated_phrases.remove_repeated_phrases(docs.where("doc_id > 9")).count() == 0


def test_a_very_long_text(spark):
    rng = random.Random(1)
    words = [str(rng.randrange(10**6)) for _ in range(900_000)]
    long = " ".join(words)
    docs = spark.createDataFrame([(1, " ".join(words[500_000:500_030])), (2, long)], "doc_id long, text string")
    found = {r["id"]: r["n_removed"] for r in repeated_phrases.remove_repeated_phrases(docs).collect()}
    assert found == {1: 0, 2: 30}


def test_pieces_end_between_words():
    text = "ab c def  ghijk\nl ".encode()
    for size in range(1, 20):
        cut = list(pieces(text, size))
        assert b"".join(cut) == text and [w for p in cut for w in p.split()] == text.split()
