"""LSH Forest index for maximum inner product search (Bawa et al., "LSH Forest", WWW 2005).

Each tree hashes every vector to its sign bits under random hyperplanes and stores the hashes sorted, so vectors
that share a prefix of any length form a contiguous range. A query first finds its longest prefix match in each
tree. The trees then shorten the prefix one bit at a time, round-robin, until their ranges hold enough candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STRING_BITS = 48
MAX_TREES = 2 ** (63 - STRING_BITS)
QUERY_BATCH_SIZE = 512


def _candidate_counts_before_expansion(
    sizes: np.ndarray, expanded_sizes: np.ndarray
) -> np.ndarray:
    """Return the total candidate count just before each tree expands its range, given that trees expand in order."""
    deltas = expanded_sizes - sizes
    return sizes.sum(axis=1, keepdims=True) + np.cumsum(deltas, axis=1) - deltas


class HashForest:
    """LSH Forest over the rows of a matrix. All trees share one array, where each key packs a tree index and a hash.

    Vectors are centred and augmented with an extra coordinate that gives them all the same norm, so a larger inner
    product with a query corresponds to a smaller angle (Neyshabur and Srebro, ICML 2015).
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self.n_rows = len(vectors)
        self.planes = np.random.default_rng(seed).standard_normal(
            (n_trees, vectors.shape[1] + 1, STRING_BITS), "f4"
        )
        scaled = vectors / np.abs(vectors).max()
        centred = scaled - scaled.mean(axis=0)
        squared_norms = np.square(centred).sum(axis=1)
        self.keys_by_row = self._keys(
            np.column_stack([centred, np.sqrt(squared_norms.max() - squared_norms)])
        )
        sort_order = np.argsort(self.keys_by_row.T, axis=1)
        self.keys = np.take_along_axis(self.keys_by_row.T, sort_order, axis=1).ravel()
        self.rows = sort_order.astype(np.int32).ravel()

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Compute the hash key of each point in each tree."""
        points = points.astype(np.float32)
        key_bytes = np.zeros((len(points), len(self.planes), 8), np.uint8)
        for tree_index, planes in enumerate(self.planes):
            key_bytes[:, tree_index, -STRING_BITS // 8 :] = np.packbits(
                points @ planes > 0, axis=1
            )
        return (
            key_bytes.view(">i8")[:, :, 0] | np.arange(len(self.planes)) << STRING_BITS
        )

    def _query_keys(self, queries: np.ndarray) -> np.ndarray:
        return self._keys(
            np.pad(
                queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    @staticmethod
    def _common_bits(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each pair of hashes, or 0 for keys from different trees."""
        return np.maximum(STRING_BITS - np.frexp(keys ^ other_keys)[1], 0)

    def _ranges(
        self, keys: np.ndarray, prefix_lengths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of the hashes that share a prefix of the given length with each key."""
        suffix_mask = (np.int64(1) << STRING_BITS - prefix_lengths) - 1
        return np.searchsorted(self.keys, keys & ~suffix_mask), np.searchsorted(
            self.keys, keys | suffix_mask, side="right"
        )

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the length of each key's longest prefix match, which is always with a neighbour in sort order."""
        indices = np.searchsorted(self.keys, keys)
        return np.maximum(
            *(
                self._common_bits(keys, self.keys.take(i, mode="clip"))
                for i in (indices - 1, indices)
            )
        )

    def _ascend(self, keys: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's per-tree ranges until their total size exceeds ``budget``, and return them."""
        depths = self._descend(keys)
        ranges = np.zeros((2, *keys.shape), np.int64)
        for prefix_length in range(depths.max(), -1, -1):
            sizes = ranges[1] - ranges[0]
            active = (sizes.sum(axis=1, keepdims=True) <= budget) & (
                depths >= prefix_length
            )
            expanded = ranges.copy()
            # Transpose to search tree by tree, so consecutive lookups stay within one tree's slice of the array.
            expanded[0].T[active.T], expanded[1].T[active.T] = self._ranges(
                keys.T[active.T], prefix_length
            )
            ranges = np.where(
                _candidate_counts_before_expansion(sizes, expanded[1] - expanded[0])
                <= budget,
                expanded,
                ranges,
            )
        return ranges[0], ranges[1]

    def candidates(
        self, queries: np.ndarray, effort: float, at_least: int
    ) -> Iterator[np.ndarray]:
        """Yield the candidate row indices for each query in ascending order.

        Each result has at least ``at_least`` distinct rows, or all rows if there are fewer. ``effort`` is the
        search budget, in index entries per indexed row.
        """
        budget = max(effort * self.n_rows, (at_least - 1) * len(self.planes))
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            for starts, stops in zip(
                *self._ascend(
                    self._query_keys(queries[offset : offset + QUERY_BATCH_SIZE]),
                    budget,
                )
            ):
                sizes = stops - starts
                entry_indices = np.arange(sizes.sum()) + np.repeat(
                    stops - np.cumsum(sizes), sizes
                )
                is_candidate = np.zeros(self.n_rows, bool)
                is_candidate[self.rows[entry_indices]] = True
                yield np.flatnonzero(is_candidate)

    def effort_to_reach(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the minimum ``effort`` at which each given row becomes a candidate for the query."""
        keys = self._query_keys(query[None])
        prefix_lengths = self._common_bits(keys, self.keys_by_row[row_indices])
        depths = prefix_lengths.max(axis=1, keepdims=True)
        best_trees = prefix_lengths.argmax(axis=1)
        child_depths = np.minimum(depths + 1, STRING_BITS)
        sizes, expanded_sizes = (
            stops - starts
            for starts, stops in (
                self._ranges(keys, child_depths),
                self._ranges(keys, depths),
            )
        )
        candidate_counts = _candidate_counts_before_expansion(
            sizes * (depths < STRING_BITS), expanded_sizes
        )
        return candidate_counts[np.arange(len(row_indices)), best_trees] / self.n_rows
