"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm" (2004).

Multikey quicksort distinguishes most suffixes by their first few bytes, but is slow on the long common
prefixes of repeated text. It therefore stops at a shallow depth, and each group that is still tied is sorted
with a blind trie, which needs one full comparison per suffix regardless of how many others share its prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

SHALLOW_DEPTH = 32
# Number of bytes that quicksort compares as a single key.
KEY_BYTES = 8


def deep_shallow_sort(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return the suffix array (indexes in sorted order) and LCP array (common prefix length with the previous suffix)."""
    suffix_array: list[int] = []
    lcp_array: list[int] = []
    prev_prefix = b""
    for group in _multikey_quicksort(suffixes, shallow_depth):
        prefix = suffixes[group[0]][: shallow_depth + KEY_BYTES]
        for index, lcp in _traverse_trie(
            _build_blind_trie(suffixes, group),
            suffixes,
            common_prefix_length(prev_prefix, prefix),
        ):
            suffix_array.append(index)
            lcp_array.append(lcp)
        prev_prefix = prefix
    return suffix_array, lcp_array


def common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _multikey_quicksort(
    suffixes: Sequence[bytes], shallow_depth: int
) -> Iterator[list[int]]:
    """Yield groups of suffixes that share their first ``shallow_depth`` bytes, in sorted order."""
    stack = [(list(range(len(suffixes))), 0)] if suffixes else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1 or depth >= shallow_depth:
            yield group
            continue
        next_depth = depth + KEY_BYTES
        pivot = suffixes[group[len(group) // 2]][depth:next_depth]
        less, equal, greater = [], [], []
        for index in group:
            key = suffixes[index][depth:next_depth]
            (equal if key == pivot else less if key < pivot else greater).append(index)
        stack += [
            partition
            for partition in ((greater, depth), (equal, next_depth), (less, depth))
            if partition[0]
        ]


@dataclass(slots=True)
class _TrieNode:
    """A branch node with one child per distinct byte at ``depth``. The common prefix is not stored.

    A leaf is a list of equal suffixes. A suffix that ends at this node has the empty key, which sorts first.
    """

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def _build_blind_trie(
    suffixes: Sequence[bytes], group: list[int]
) -> _TrieNode | list[int]:
    root_ref: dict[bytes, _TrieNode | list[int]] = {b"": group[:1]}
    for index in group[1:]:
        suffix = suffixes[index]
        # Comparing bytes only at branch nodes is enough to reach a leaf with the longest common prefix.
        leaf = root_ref[b""]
        while isinstance(leaf, _TrieNode):
            leaf = leaf.children.get(suffix[leaf.depth : leaf.depth + 1]) or next(
                iter(leaf.children.values())
            )
        nearest = suffixes[leaf[0]]
        if suffix == nearest:
            leaf.append(index)
            continue
        depth = common_prefix_length(suffix, nearest)
        siblings, key = root_ref, b""
        while isinstance(node := siblings[key], _TrieNode) and node.depth < depth:
            siblings = node.children
            key = suffix[node.depth : node.depth + 1]
        if not isinstance(node, _TrieNode) or node.depth > depth:
            node = siblings[key] = _TrieNode(depth, {nearest[depth : depth + 1]: node})
        node.children[suffix[depth : depth + 1]] = [index]
    return root_ref[b""]


def _traverse_trie(
    trie: _TrieNode | list[int], suffixes: Sequence[bytes], first_lcp: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, lcp)`` in sorted order. The LCP of adjacent suffixes is the depth at which they branch."""
    stack = [(trie, first_lcp)]
    while stack:
        node, lcp = stack.pop()
        if isinstance(node, _TrieNode):
            *remaining_keys, first_key = sorted(node.children, reverse=True)
            stack += [(node.children[key], node.depth) for key in remaining_keys]
            stack.append((node.children[first_key], lcp))
        else:
            for index in node:
                yield index, lcp
                lcp = len(suffixes[index])
