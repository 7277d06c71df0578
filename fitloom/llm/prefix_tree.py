"""A prefix tree over globally ordered token sets for batched set-similarity search in a single traversal.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once. Before each
descent, a probe is pruned if its overlap upper bound cannot meet the threshold against the smallest set in the
subtree. The bound is the current overlap plus the shorter of two suffixes: the probe's and that of the longest set
in the subtree. Subtrees with no remaining probes are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """A stored set's index, the higher-indexed probes that match it, and the token overlap of each match."""

    stored: int
    probes: np.ndarray
    overlaps: np.ndarray


@dataclass
class _Node:
    """A path-compressed trie node: a non-branching run of tokens plus metadata on the sets that pass through it."""

    run: np.ndarray
    first_set: int
    least_size: int
    longest_path: int
    ending_sets: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)

    def split(self, length: int) -> None:
        """Keep the first ``length`` tokens of the run and move the rest into a child."""
        child = replace(self, run=self.run[length:])
        self.run, self.ending_sets, self.children = (
            self.run[:length],
            [],
            {child.run[0]: child},
        )


class PrefixTree:
    """An index over the first ``n_stored`` input sets. Each set must be a non-empty, ascending array of tokens.

    A token that occurs in only one set counts toward that set's size but is omitted from its path. This lets
    near-duplicates, which differ in their rarest tokens, share most of their paths.
    """

    def __init__(self, sets: Sequence[np.ndarray], n_stored: int) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        on_path = is_shared[token_ids]
        tokens = (np.cumsum(is_shared) - 1)[token_ids[on_path]]
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[on_path]

        self.holds = np.zeros((len(sets), is_shared.sum()), bool)
        self.holds[set_ids, tokens] = True
        self.cells = set_ids * self.holds.shape[1] + tokens
        self.path_ends = np.searchsorted(set_ids, np.arange(len(sets)), side="right")
        self.root = _Node(tokens[:0], first_set=0, least_size=0, longest_path=0)
        for set_id, path in enumerate(np.split(tokens, self.path_ends)[:n_stored]):
            self._insert(set_id, path)

    def _insert(self, set_id: int, path: np.ndarray) -> None:
        node = self.root
        depth = 0
        size = self.sizes[set_id]
        while depth < len(path):
            suffix = path[depth:]
            node = node.children.setdefault(
                suffix[0], _Node(suffix, set_id, size, len(path))
            )
            mismatches = np.flatnonzero(
                node.run[: len(suffix)] != suffix[: len(node.run)]
            )
            prefix_length = (
                mismatches[0] if len(mismatches) else min(len(node.run), len(suffix))
            )
            if prefix_length < len(node.run):
                node.split(prefix_length)
            node.least_size, node.longest_path = min(node.least_size, size), max(
                node.longest_path, len(path)
            )
            depth += prefix_length
        node.ending_sets.append(set_id)

    def _remaining(self, probes: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens on each probe's path that are greater than or equal to ``token``."""
        return self.path_ends[probes] - np.searchsorted(
            self.cells, probes * self.holds.shape[1] + token
        )

    def matches(self, first_probe: int, threshold: Fraction) -> Iterator[Matches]:
        """Yield each stored set's matches with a Jaccard similarity of at least ``threshold``.

        Probes start at index ``first_probe`` and are compared only with stored sets that have a lower index.
        """

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (size_sums - overlaps) * threshold.numerator
            )

        all_probes = np.arange(first_probe, len(self.sizes))
        stack = [
            (child, 0, all_probes, np.zeros_like(all_probes))
            for child in self.root.children.values()
        ]
        while stack:
            node, depth, probes, overlaps = stack.pop()
            max_overlaps = overlaps + np.minimum(
                node.longest_path - depth, self._remaining(probes, node.run[0])
            )
            can_match = (probes > node.first_set) & meets_threshold(
                max_overlaps, self.sizes[probes] + node.least_size
            )
            if not can_match.any():
                continue
            probes = probes[can_match]
            overlaps = overlaps[can_match] + self.holds[probes[:, None], node.run].sum(
                axis=1
            )
            for set_id in node.ending_sets:
                is_match = (probes > set_id) & meets_threshold(
                    overlaps, self.sizes[probes] + self.sizes[set_id]
                )
                if is_match.any():
                    yield Matches(set_id, probes[is_match], overlaps[is_match])
            stack.extend(
                (child, depth + len(node.run), probes, overlaps)
                for child in node.children.values()
            )
