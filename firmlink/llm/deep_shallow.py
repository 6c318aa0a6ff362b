"""Deep-shallow suffix sorting (Manzini and Ferragina 2004) within a single task."""

import random
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SHALLOW_DEPTH = 24
_KEY_BYTES = 8


class SuffixArray(NamedTuple):
    """Suffix `ranks` and the LCP array: by rank, each suffix's common prefix length in bytes with its predecessor."""

    ranks: np.ndarray
    common_prefixes: np.ndarray

    def classes(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the given suffixes, equal if and only if their first `depth` bytes match."""
        return np.cumsum(self.common_prefixes < depth)[self.ranks[indices]]


class _BlindTrieNode(NamedTuple):
    """A blind trie node. It stores no text, only the branching depth and its children keyed by their byte there."""

    depth: int
    children: dict


def build_suffix_array(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> SuffixArray:
    """Sort the suffixes with multikey quicksort up to `shallow_depth`, then break remaining ties with blind tries."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    choose_pivot = random.Random(0).choice
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_trie_sort(suffixes, group)
        else:
            next_depth = depth + _KEY_BYTES
            pivot = suffixes[choose_pivot(group)][depth:next_depth]
            less, equal, greater = [], [], []
            for index in group:
                key = suffixes[index][depth:next_depth]
                (less if key < pivot else equal if key == pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, next_depth), (less, depth)
    lcp_lengths = [
        _common_prefix_length(suffixes[prev], suffixes[curr])
        for prev, curr in zip(order, order[1:])
    ]
    return SuffixArray(np.argsort(order), np.array([0, *lcp_lengths]))


def _blind_trie_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort a group by inserting each suffix into a blind trie with one full comparison, then traversing the leaves."""
    root = {b"": group[:1]}
    for index in group[1:]:
        suffix, node = suffixes[index], root[b""]
        while isinstance(node, _BlindTrieNode):
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        nearest = suffixes[node[0]]
        if nearest == suffix:
            node.append(index)
            continue
        depth = _common_prefix_length(suffix, nearest)
        siblings, edge = root, b""
        while isinstance(node := siblings[edge], _BlindTrieNode) and node.depth < depth:
            siblings, edge = node.children, suffix[node.depth : node.depth + 1]
        if not isinstance(node, _BlindTrieNode) or node.depth > depth:
            node = siblings[edge] = _BlindTrieNode(
                depth, {nearest[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]

    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), _BlindTrieNode):
            stack += [
                node.children[edge] for edge in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
