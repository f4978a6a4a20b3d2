"""A trie of conversations: every beginning that conversations share, and what sharing it saves.

Each turn becomes a number of fixed width (16 bytes of a digest of role and text), so a
conversation is a byte string and equal beginnings are equal prefixes.  The distinct strings are
sorted over all tasks, and every task enters its range into adaptive radix trees of bounded size.  A
tree may branch within a number; only depths where a whole turn ends become nodes.

A beginning that reaches over the end of a tree, such as a first turn that a third of all
conversations have, appears in several trees.  Its figures are sums, which Spark adds up; for that
each tree knows how many turns its first and last string share with their neighbours outside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir
from .radix_tree import Node, insert, shared_length, walk
from .staging import staged
from .workers import map_batches, type_name

WIDTH = 16  # bytes of a turn's number
TREE_BYTES = 4 << 20  # of the strings in one tree


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> DataFrame:
    """``id``, ``key`` (the turns' numbers), ``chars`` (their lengths) and ``sequence`` per conversation.

    ``turns`` has ``turn``, ``role`` and ``text``.  Turns are in order of ``turn``, null first;
    turns with the same place are in an unspecified, repeatable order, and repeated rows are
    turns of their own.  Null roles and texts count as empty.  ``conversations`` may name
    conversations without turns.  Rows without a conversation id belong to none.  ``sequence`` is equal
    for equal conversations.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    rows = turns.select(F.col(id_column).alias("id"), F.struct(
        F.col("turn").alias("turn"), number.alias("number"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).alias("id")), allowMissingColumns=True)
    own = (rows.where("id is not null").groupBy("id")
           .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    key = F.unhex(F.array_join("turns.number", ""))
    return own.select("id", key.alias("key"), F.col("turns.chars").alias("chars"),
                      F.substring(F.unhex(F.sha2(key, 256)), 1, 16).alias("sequence"))


def _chain(key: bytes, turns: int) -> list[bytes]:
    """Names for the beginnings of ``key`` with 0 up to ``turns`` turns."""
    state = hashlib.blake2b(digest_size=16)
    names = [state.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        state.update(key[at:at + WIDTH])
        names.append(state.digest())
    return names


class _Below:
    """What a tree holds below some place."""

    __slots__ = ("first", "last", "least", "n", "leaves", "all_chars", "once_chars", "tops", "new")

    def __init__(self):
        self.first = self.last = self.least = None  # strings by place, and the smallest conversation
        self.n = self.leaves = self.all_chars = self.once_chars = 0
        self.tops, self.new = [], 0  # rows of the uppermost nodes, and how many no earlier tree has

    def add(self, other: _Below) -> None:
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.last = other.last if self.last is None else max(self.last, other.last)
        self.least = other.least if self.least is None else min(self.least, other.least)
        self.n += other.n
        self.leaves += other.leaves
        self.all_chars += other.all_chars
        self.once_chars += other.once_chars
        self.new += other.new
        if len(other.tops) > len(self.tops):
            self.tops, other.tops = other.tops, self.tops
        self.tops += other.tops


def tree_rows(strings: list[tuple], before: int, after: int) -> list[list]:
    """The nodes of one tree: see the columns of ``NODE``.

    ``strings`` are distinct and sorted: key, lengths, conversations, smallest conversation and sequence.
    ``before`` and ``after`` say how many turns the first and the last of them share with the
    string outside next to it; -1 if there is none.
    """
    root, end_of_all = Node(), len(strings) - 1
    for place, string in enumerate(strings):
        insert(root, string[0], place)
    names = _chain(strings[0][0], max(before, 0)), _chain(strings[-1][0], max(after, 0))
    rows: list[list] = []
    known: dict[int, _Below] = {}
    for node, end in reversed(walk(root)):
        below = _Below()
        for child in node:
            below.add(known.pop(id(child)))
        ends = None
        if node.value is not None:
            own = _Below()
            own.first = own.last = node.value
            _, _, own.n, own.least, ends = strings[node.value]
            goes_on = below.n or (node.value == end_of_all and after * WIDTH >= end)
            own.leaves = 0 if goes_on else 1
            below.add(own)
        top = end - len(node.path)
        lengths = strings[below.first][1]
        for depth in range(end // WIDTH, top // WIDTH if node is not root else -1, -1):
            old = below.first == 0 and depth <= before
            name = names[0][depth] if old else names[1][depth] if below.last == end_of_all and depth <= after else None
            if depth:
                below.all_chars += below.n * lengths[depth - 1]
                below.once_chars += 0 if old else lengths[depth - 1]
            for row in below.tops:  # their parent is known now
                rows[row][1 if name else 4] = name or below.least
            rows.append([name, None, below.least, depth, None, below.n, below.new, below.leaves, below.all_chars,
                         below.once_chars, ends if depth * WIDTH == end else None])
            below.tops, below.new = [len(rows) - 1], 0 if old else 1
        known[id(node)] = below
    return rows


NODE = ("node binary, parent binary, id {0}, depth long, parent_id {0}, n_convs long, n_children long, n_leaves long, "
        "all_chars long, once_chars long, sequence binary")


def prefix_nodes(sequences: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """Every distinct beginning of the conversations in ``sequences`` (see ``turn_sequences``).

    A node is named by ``id``, the smallest conversation that begins with it, and ``depth``, its number
    of turns; its last text is that conversation's turn there.  ``parent_id`` is null for the
    root.  ``n_convs`` counts the conversations that begin with it, ``n_children`` and
    ``n_leaves`` the nodes right below and the childless ones in its subtree.
    ``saved`` is the number of characters saved in the subtree if every node's text is kept
    once.  ``sequence`` is that of the conversations that end there, null if none does.  Without
    conversations there are no nodes.  A conversation's numbers are handled together: 16 bytes a turn.
    """
    ensure_rdd_checkpoint_dir(sequences.sparkSession)
    kind = type_name(sequences, "id")
    distinct = sequences.groupBy("key").agg(F.first("chars").alias("chars"), F.count(F.lit(1)).alias("copies"),
                                            F.min("id").alias("id"), F.first("sequence").alias("sequence"))
    # Neighbours are compared across tasks, so every later step must see the same ranges.
    ranged = (distinct.repartitionByRange("key").sortWithinPartitions("key")
              .withColumn("part", F.spark_partition_id()).checkpoint())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            shared = [-1 if last is None else shared_length(last, first) // WIDTH for last, first in keys]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int32())], ["part", "shared"])

    borders = (ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
               .select("part", F.lag("last").over(Window.orderBy("part")).alias("last"), "first"))
    shared = sorted(tuple(r) for r in map_batches(borders, compare, "part int, shared int").collect())  # two numbers a task
    outside = {part: (own, after) for (part, own), after in zip(shared, [s for _, s in shared[1:]] + [-1])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before, after, id_type = [], 0, None, None, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for *string, part in zip(*(column.to_pylist() for column in batch.columns)):
                if before is None:
                    before, after = outside[part]
                if size >= tree_bytes:
                    between = shared_length(held[-1][0], string[0]) // WIDTH
                    yield _table(tree_rows(held, before, between), id_type)
                    held, size, before = [], 0, between
                held.append(string)
                size += len(string[0]) + WIDTH
        if held:
            yield _table(tree_rows(held, before, after), id_type)

    rows = staged(map_batches(ranged.select("key", "chars", "copies", "id", "sequence", "part"), build, NODE.format(kind)),
                  "trie-nodes")
    sums = ("n_convs", "n_children", "n_leaves", "all_chars", "once_chars")
    split = (rows.where("node is not null").groupBy("node")
             .agg(F.max("parent").alias("parent"), F.min("id").alias("id"), F.first("depth").alias("depth"),
                  *(F.sum(c).alias(c) for c in sums), F.max("sequence").alias("sequence")))
    nodes = rows.where("node is null").drop("node").unionByName(split.drop("node"), allowMissingColumns=True)
    # Many nodes may hang on one split node; adaptive execution divides such a key.
    upper = split.select(F.col("node").alias("parent"), F.col("id").alias("_above"))
    hanging = nodes.where("parent is not null").join(upper, "parent").withColumn("parent_id", F.col("_above"))
    return (nodes.where("parent is null").unionByName(hanging.drop("_above"))
            .select("id", "depth", "parent_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_chars") - F.col("once_chars")).alias("saved"), "sequence"))


def _table(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    types = [pa.binary(), pa.binary(), id_type, pa.int64(), id_type, *[pa.int64()] * 5, pa.binary()]
    names = [field.split()[0] for field in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
