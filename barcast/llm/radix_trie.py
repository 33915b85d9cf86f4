"""A compressed radix (Patricia) trie over byte strings."""

from dataclasses import dataclass, field

import numpy as np


@dataclass(slots=True)
class Node:
    """A trie node and its incoming edge.

    On a terminal node, `owner` is the key's smallest identifier and `copies` is its occurrence count.
    """

    edge: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    owner: tuple | None = None
    copies: int = 0


class RadixTrie:
    """A trie in which only byte-identical keys share a terminal node. `size` is the total edge length in bytes."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def insert(self, key: bytes, identifier: tuple, count: int = 1) -> Node:
        """Insert `count` occurrences of `key` and return its terminal node, which stays valid after later inserts."""
        node, depth = self.root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = Node(key[depth:])
                self.size += len(child.edge)
            elif not key.startswith(child.edge, depth):
                child = _split_edge(
                    child, _common_prefix_length(child.edge, key, depth)
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.edge)
        node.owner = identifier if node.owner is None else min(node.owner, identifier)
        node.copies += count
        return node


def _common_prefix_length(edge: bytes, key: bytes, depth: int) -> int:
    length = min(len(edge), len(key) - depth)
    mismatches = np.frombuffer(edge, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length


def _split_edge(node: Node, prefix_length: int) -> Node:
    """Split a node's edge and return a new parent holding the first `prefix_length` bytes."""
    parent = Node(node.edge[:prefix_length], {node.edge[prefix_length]: node})
    node.edge = node.edge[prefix_length:]
    return parent
