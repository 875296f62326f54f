"""A compressed trie of ordered token sets for Jaccard similarity search.

Sets are stored as integer bitmasks with one bit per token, in global token order from the least
significant bit. Each edge holds a run of tokens, so a single AND updates the overlap for its whole subtree.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple


class TokenSet(NamedTuple):
    """A labelled token bitmask. ``size`` also counts tokens unique to this set, which need no bit."""

    label: int
    bits: int
    size: int


class DisjointSets:
    """A union-find structure over integer labels."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = label = self._parents.get(parent, parent)
        return label

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        self._parents[max_root] = min_root


@dataclass(slots=True)
class _Node:
    """A trie node whose incoming edge holds ``tokens``.

    For the sets in its subtree, ``smallest`` is the minimum size and ``most_to_come`` is the maximum number
    of remaining tokens. ``sole_label`` is set while all of them are known to be in that label's component.
    """

    tokens: int
    smallest: int
    most_to_come: int
    sole_label: int | None
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[TokenSet] = field(default_factory=list)


class PrefixTree:
    """An index of token sets for finding similar pairs in different connected ``components``."""

    def __init__(self, threshold: Fraction, components: DisjointSets) -> None:
        # Jaccard(A, B) >= p/q if and only if overlap * (p + q) >= (|A| + |B|) * p.
        self._per_overlap = threshold.numerator + threshold.denominator
        self._per_size = threshold.numerator
        self._classes = components
        self._root: _Node | None = None

    def add(self, token_set: TokenSet) -> None:
        self._root = node = self._root or _Node(0, token_set.size, 0, token_set.label)
        remaining = token_set.bits
        component = self._classes.find(token_set.label)
        while True:
            node.smallest, node.most_to_come = min(node.smallest, token_set.size), max(
                node.most_to_come, remaining.bit_count()
            )
            if not self._lies_in(node, component):
                node.sole_label = None
            if not remaining:
                node.ending.append(token_set)
                return
            child = node.children.get(_lowest_set_bit(remaining)) or _Node(
                remaining, token_set.size, 0, token_set.label
            )
            if differing_bits := (remaining ^ child.tokens) & (
                (1 << child.tokens.bit_length()) - 1
            ):
                child = _split_edge(child, _lowest_set_bit(differing_bits))
            node.children[_lowest_set_bit(remaining)] = child
            node, remaining = child, remaining ^ child.tokens

    def similar(self, probe: TokenSet) -> Iterator[int]:
        """Yield the labels of similar sets outside the probe's component, which may grow during iteration."""
        find = self._classes.find
        stack = [(self._root, 0)] if self._root else []
        while stack:
            node, overlap = stack.pop()
            if self._lies_in(node, find(probe.label)):
                continue
            overlap += (probe.bits & node.tokens).bit_count()
            max_extra_overlap = min(
                node.most_to_come, (probe.bits >> node.tokens.bit_length()).bit_count()
            )
            if not self._suffices(
                overlap + max_extra_overlap, probe.size + node.smallest
            ):
                continue
            for candidate in node.ending:
                if self._suffices(overlap, probe.size + candidate.size) and find(
                    candidate.label
                ) != find(probe.label):
                    yield candidate.label
            stack.extend((child, overlap) for child in node.children.values())

    def _suffices(self, overlap: int, total_size: int) -> bool:
        return overlap * self._per_overlap >= total_size * self._per_size

    def _lies_in(self, node: _Node, component: int) -> bool:
        return (
            node.sole_label is not None
            and self._classes.find(node.sole_label) == component
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_edge(node: _Node, token: int) -> _Node:
    """Split the incoming edge of ``node`` before ``token`` and return the new intermediate node."""
    prefix = node.tokens & ((1 << token) - 1)
    node.tokens ^= prefix
    max_remaining = node.most_to_come + node.tokens.bit_count()
    return _Node(
        prefix,
        node.smallest,
        max_remaining,
        node.sole_label,
        {_lowest_set_bit(node.tokens): node},
    )
