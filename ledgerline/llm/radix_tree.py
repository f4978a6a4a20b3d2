"""An adaptive radix tree: byte strings in a tree whose nodes are as large as their children need.

Bytes that all keys below a node share are stored with the node (path compression), so a long
tail that only one key has costs one node.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import Any


class Node:
    """The bytes leading here from the parent, the value of a key that ends here, and the children.

    Up to 16 children are listed in order of their first byte; up to 48 are found through an
    index of 256 bytes; more have a place for each byte.
    """

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes = b"", value: Any = None):
        self.path, self.value = path, value
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.children[byte]
        place = self.index[byte] if len(self.index) == 256 else self.index.find(byte) + 1
        return self.children[place - 1] if place else None

    def add(self, child: Node) -> None:
        """Add a child with a new first byte, in a larger layout if this one is full."""
        byte = child.path[0]
        if self.index is not None and len(self.index) == len(self.children) == 16:
            places = bytearray(256)
            for place, known in enumerate(self.index, 1):
                places[known] = place
            self.index = places
        elif self.index is not None and len(self.children) == 48:
            self.children, self.index = [self.child(b) for b in range(256)], None
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            place = bisect(self.index, byte)
            self.index.insert(place, byte)
            self.children.insert(place, child)

    def __iter__(self) -> Iterator[Node]:
        """The children in order of their bytes."""
        if self.index is not None and len(self.index) == 256:
            return (self.children[place - 1] for place in self.index if place)
        return (child for child in self.children if child)

    def cut(self, length: int) -> None:
        """Keep the first ``length`` bytes of the path; all else moves to a new child."""
        lower = Node(self.path[length:], self.value)
        lower.index, lower.children = self.index, self.children
        self.path, self.value, self.index, self.children = self.path[:length], None, bytearray(), []
        self.add(lower)


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes are equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: Any) -> None:
    """Store ``value`` under ``key``; an earlier value of the key is replaced."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.cut(shared_length(node.path, key[at:at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(Node(key[at:], value))
            return
        node = below


def walk(root: Node) -> list[tuple[Node, int]]:
    """All nodes with the number of bytes up to their end, each before its children."""
    found, waiting = [], [(root, len(root.path))]
    while waiting:
        node, end = waiting.pop()
        found.append((node, end))
        waiting.extend((child, end + len(child.path)) for child in node)
    return found
