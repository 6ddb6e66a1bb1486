"""An adaptive radix tree over byte keys, with path compression and four node layouts that grow as they fill."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Few children: their first bytes in order, and the children beside them. Holds 4, then 16."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int):
        i = self.bytes.find(byte)
        return self.nodes[i] if i >= 0 else None

    def put(self, byte: int, node):
        """The layout that holds the child: this one, or the next larger when this one is full."""
        i = bisect_left(self.bytes, byte)
        if i < len(self.bytes) and self.bytes[i] == byte:
            self.nodes[i] = node
            return self
        if len(self.bytes) == self.room:
            larger = Sorted(16) if self.room == 4 else Indexed()
            for b, child in self:
                larger = larger.put(b, child)
            return larger.put(byte, node)
        self.bytes.insert(i, byte)
        self.nodes.insert(i, node)
        return self

    def __iter__(self) -> Iterator[tuple]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children: a table of 256 places, 0 for none."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int):
        i = self.places[byte]
        return self.nodes[i - 1] if i else None

    def put(self, byte: int, node):
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            larger = Full()
            for b, child in self:
                larger.put(b, child)
            return larger.put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[tuple]:
        return ((b, self.nodes[i - 1]) for b, i in enumerate(self.places) if i)


class Full:
    """A place for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[tuple]:
        return ((b, node) for b, node in enumerate(self.nodes) if node is not None)


class Node:
    """``path`` are the bytes from the parent to here; ``value`` is None unless a key ends here."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.children = path, value, None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    if a == b[: len(a)]:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def put(self, key: bytes, value) -> None:
        """Set the value (not None) of a key."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at]) if node.children else None
            if child is None:
                node.children = (node.children or Sorted()).put(key[at], Node(key[at:], value))
                return
            same = _shared(child.path, key[at : at + len(child.path)])
            if same < len(child.path):
                # The key leaves this compressed path halfway: a new node takes over its first part.
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.children = Sorted().put(child.path[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + same
        node.value = value

    def walk(self) -> Iterator[tuple[int, Node]]:
        """Every node after its parent, by ascending bytes, with the depth in bytes at which its path begins."""
        todo = [(0, self.root)]
        while todo:
            above, node = todo.pop()
            yield above, node
            if node.children:
                depth = above + len(node.path)
                todo += [(depth, child) for _, child in reversed(list(node.children))]
