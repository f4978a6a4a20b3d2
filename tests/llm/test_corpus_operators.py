"""Deduplication, mixing, sharding and the pipeline against plain Python versions."""

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from ledgerline.llm import (exact_dedup, mixing, near_dedup, packing, passage_dedup, sharding,
                            )
from ledgerline.llm.anchors import segments
from ledgerline.llm.components import connected_components
from ledgerline.llm.membership import mark_likely
from oracle import assert_same

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size long, score double"


def frame(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, s, "en", 1, 7, 0.5) for i, t, s in rows], SCHEMA)


def test_exact_copies_match_sql(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        assert_same(exact_dedup.document_copies(spark, folder), exact_dedup.DOCUMENT_COPIES_SQL, folder)


def test_drop_exact_copies(spark):
    rows = [(1, "a b", "x"), (2, "a  b", "x"), (3, None, None), (4, " ", "x"), (5, "c", "x"), (5, "c", "x"), (None, "d", "x")]
    kept = exact_dedup.drop_copies(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(2, "a  b"), (4, " "), (5, "c"), (None, "d")])
    assert exact_dedup.drop_copies(frame(spark, [])).count() == 0


def brute_force_groups(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(rows))), Counter()
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in set(root)}
    return Counter((rows[i][0], len(sets[i]), least[root[i]], links[i]) for i in range(len(rows)))


def test_near_duplicates_match_brute_force(spark):
    rng, rows = random.Random(3), []
    for length in (3, 5, 8, 12, 30, 90, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(3000)}" for _ in range(length)]
            for _ in range(8):
                text = list(base)
                for _ in range(rng.randrange(1 + length // 25)):
                    text[rng.randrange(length)] = "changed"
                rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, rows[0][1]), (903, rows[0][1])]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == brute_force_groups(rows)


def test_common_passages_do_not_hide_near_duplicates(spark):
    rng = random.Random(8)
    draw = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages, rows = [draw(60) for _ in range(3)], []
    for _ in range(60):
        own = draw(40)
        for tail in ("", " one more", " two more"):
            rows.append((len(rows), " ".join(rng.sample(passages, 2)) + " " + own + tail))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == brute_force_groups(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0
    assert near_dedup.drop_near_duplicates(frame(spark, [])).count() == 0


def test_drop_near_duplicates_keeps_the_smallest_id_with_all_columns(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(4, " ".join(words), "x"), (2, " ".join([*words, "more"]), None), (7, "one two three", "x"),
            (8, None, "x"), (9, "", None), (None, "another text", "x")]
    kept = near_dedup.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([2, 7, 8, 9, None])


def test_marking_never_misses_a_member(spark):
    rows = spark.range(5000).selectExpr("nullif(id, 0) AS id")
    marked = mark_likely(rows, rows.where("id is null or id % 7 = 3"), "id").collect()
    assert all(r["_likely"] for r in marked if r["id"] is None or r["id"] % 7 == 3)
    assert sum(r["_likely"] for r in marked) < 750
    assert not any(r["_likely"] for r in mark_likely(rows, rows.limit(0), "id").collect())


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_segments_with_equal_content_have_equal_surroundings():
    rng = np.random.default_rng(9)
    passages = rng.integers(97, 123, (2000, 450), np.uint8)
    texts = np.concatenate([np.hstack([rng.integers(97, 123, (2000, 200), np.uint8), passages]) for _ in range(2)])
    found = segments(texts.ravel(), np.arange(len(texts) + 1) * 650, 400)
    sides = defaultdict(set)
    for content, left, right in zip(found.content.tolist(), found.left.tolist(), found.right.tolist()):
        sides[content].add((left, right))
    assert len(sides) < len(found.content)
    assert all(len(own) == 1 and own != {(0, 0)} for own in sides.values())


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, rows = letters(900), []
    for i in range(30):
        cut = rng.randrange(600)
        rows.append((i, letters(rng.randrange(300)) + shared[cut:cut + rng.randrange(900)] + letters(200)))
    rows += [(40, None), (41, ""), (42, "z" * 1000), (43, rows[5][1]), (43, rows[5][1])]
    texts = [(i, (t or "").encode()) for i, t in rows]
    for keep_first in (False, True):
        seen, places = Counter(), defaultdict(list)
        for n, (_, data) in enumerate(texts):
            for p in range(len(data) - 399):
                seen[data[p:p + 400]] += 1
                places[data[p:p + 400]].append((n, p))
        want = Counter()
        for n, (i, data) in enumerate(texts):
            if keep_first and i == 43:
                continue
            gone = set()
            for p in range(len(data) - 399):
                own = data[p:p + 400]
                if seen[own] > 1 and not (keep_first and places[own][0] == (n, p)):
                    gone.update(range(p, p + 400))
            want[(i, len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone))] += 1
        for crowd in (2, 256):
            found = passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=keep_first,
                                                 crowd=crowd)
            got = Counter((r["id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found.collect()
                          if not (keep_first and r["id"] == 43))
            assert got == want


def test_sources_come_near_their_targets(spark, sf001):
    rows = mixing.source_mix(spark, sf001).collect()
    assert len(rows) == 1000
    taken, target, largest = Counter(), {}, Counter()
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in rows:
        source = sources[r["doc_id"]]
        taken[source] += r["taken"]
        target[source] = r["target"]
        largest[source] = max(largest[source], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_targets_match_a_plain_calculation(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        sizes, sources = Counter(), {}
        for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect():
            sizes[r["source"]] += len((r["text"] or "").encode().split())
            sources[r["doc_id"]] = r["source"]
        names = sorted(sizes, key=lambda n: (n is None, n))
        weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
        full, target = {n for n in names if not sizes[n]}, {}
        while True:  # a source at three times its size is full, the others share the rest
            left = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
            open_weight = sum(weight[n] for n in names if n not in full)
            target = {n: 3 * sizes[n] if n in full else left * weight[n] / open_weight for n in names}
            over = {n for n in names if n not in full and target[n] > 3 * sizes[n]}
            if not over:
                break
            full |= over
        for r in mixing.source_mix(spark, folder).collect():
            own = sources[r["doc_id"]]
            assert r["source_size"] == sizes[own] and abs(r["target"] - target[own]) < 1e-6 * max(1, target[own])


def test_mixing_odd_rows(spark):
    rows = [(1, "a b c", "x"), (2, None, None), (3, "d", None), (4, "", "y"), (None, "e f", "x"), (1, "a b c", "x")]
    mixed = mixing.mix_documents(frame(spark, rows), (5, 2, 1))
    assert mixed.columns == frame(spark, rows).columns and mixed.where("text = ''").count() == 0
    assert mixing.mix_documents(frame(spark, []), (5, 2, 1)).count() == 0


def test_shards_are_even_and_keep_groups(spark, sf001):
    rows = sharding.document_shards(spark, sf001).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        groups[r["text_crc32"]].add(r["shard"])
    counts = [len(s) for s in slots.values()]
    assert set(slots) == set(range(16)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in groups.values()) <= 15


def test_shards_keep_groups_beside_a_very_common_text(spark):
    links = ["common"] * 2000 + [f"group {i // 20}" for i in range(3600)] + [f"single {i}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")
    groups, counts = defaultdict(set), Counter()
    for r in sharding.assign_shards(docs, "link").collect():
        groups[r["link"]].add(r["shard"])
        counts[r["shard"]] += 1
    assert len(counts) == 16 and set(counts.values()) == {375}
    assert len(groups["common"]) <= 7
    assert sum(len(s) - 1 for s in groups.values()) <= 15


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and docs.count() > 0
    pieces = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, sf0001).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as lines:
        words = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    texts = Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    for (doc, text), copies in texts.items():  # the sequences hold all texts and can be read back
        own = sorted(pieces[doc])
        assert sum(len(ids) for _, ids in own) % copies == 0
        if copies == 1:
            *ids, end = [i for _, ids in own for i in ids]
            assert b"".join(words[i] for i in ids).decode() == text and end == packing.END_OF_TEXT


def test_passages_of_an_empty_table_and_of_a_very_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, id string")
    assert passage_dedup.remove_repeats(empty).count() == 0
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(1000))
    long = "".join(rng.choices("abcdefgh ", k=passage_dedup.PORTION - 500)) + passage + "".join(rng.choices("abcdefgh ", k=9000))
    rows = [(1, long), (2, "x" + passage + "y"), (None, None)]
    found = passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=False)
    assert sorted((r["n_removed"], r["n_spans"]) for r in found.collect()) == [(0, 0), (1000, 1), (1000, 1)]
