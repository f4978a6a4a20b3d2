"""Radix trees and the trie of conversations against plain dictionaries."""

import random
from collections import defaultdict

import pytest

from ledgerline.llm import prefix_trie, radix_tree
from ledgerline.llm.list_digest import sha256_of_lists


def test_radix_tree_keeps_every_key():
    rng = random.Random(3)
    keys = {bytes(rng.choices(range(256), k=rng.randrange(4))) for _ in range(20_000)}  # nodes of all sizes
    keys |= {b"long" * 500 + bytes([n]) for n in range(40)} | {b"long" * 300}
    root = radix_tree.Node()
    for key in rng.sample(sorted(keys), len(keys)):
        radix_tree.insert(root, key, key)
    found = [node for node, _ in radix_tree.walk(root)]
    assert {node.value for node in found if node.value is not None} == keys
    assert all(node.value is None or len(node.value) == end for node, end in radix_tree.walk(root))
    assert all([c.path[0] for c in node] == sorted({c.path[0] for c in node}) for node in found)
    assert all(node is root or node.value is not None or len(list(node)) > 1 for node in found)


def brute_force(whole):
    members, children = defaultdict(list), defaultdict(set)
    for c, own in whole.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
            if d:
                children[own[:d - 1]].add(own[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             any(len(whole[c]) == len(n) for c in m)) for n, m in members.items()}


@pytest.mark.parametrize("tree_bytes", [1, 300, 4 << 20])
def test_nodes_match_brute_force(spark, tree_bytes):
    # Chat turns made up for the test.
    rng = random.Random(8)
    whole = {c: tuple((rng.choice(["user", ""]), rng.choice(["hi", "yes", "", "é" * 9])) for _ in range(rng.randrange(5)))
             for c in range(300)}
    whole |= {c: (("user", "hi"), ("assistant", f"answer {c % 150}")) for c in range(300, 700)}  # one common first turn
    whole |= {700: tuple(("user", "again") for _ in range(1500)), 701: tuple(("user", "again") for _ in range(1400))}
    rows = [(c, t, role or None, text or None, 0) for c, own in whole.items() for t, (role, text) in enumerate(own)]
    rows.append((None, 0, "user", "belongs to none", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in whole], "conv_id long")
    nodes = prefix_trie.prefix_nodes(prefix_trie.turn_sequences(turns, ids), tree_bytes)
    found = [(*r[:7], r["sequence"] is not None) for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(whole)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.turn_sequences(turns)).count() == 0


def test_turns_in_order_with_null_first_and_repeated_rows(spark):
    # Chat turns made up for the test.
    rows = [(1, 2, "b", "x"), (1, None, "a", "x"), (1, 2, "b", "x"), (2, 0, "a", "x"), (2, 1, "b", "x"), (2, 7, "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert prefix_trie.turn_sequences(turns).select("sequence").distinct().count() == 1


def test_digest_of_a_long_list(spark):
    import hashlib

    members = spark.range(120_003).selectExpr("cast(case when id % 3 = 0 then 'b' else 'a' end as binary) as g", "id as n")
    found = {bytes(r["g"]): r["digest"] for r in sha256_of_lists(members, "g", "n").collect()}
    lists = {b"a": [n for n in range(120_003) if n % 3], b"b": range(0, 120_003, 3)}
    assert found == {g: hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for g, own in lists.items()}
    assert sha256_of_lists(members.where("n < 0"), "g", "n").count() == 0
