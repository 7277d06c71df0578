"""Per-batch predictions and gradients for a field-aware factorization machine, computed within one task.

The model is a set of short parameter vectors, each identified by a 64-bit key. A vector holds either a
feature's latent factors for one field or, in its first element, a feature's linear weight or the bias.

Pairs of entries are never materialized. For each pair of fields f and g in a row, the factors for g are summed
over the entries in f. Multiplying the (f, g) and (g, f) sums covers all pairwise interactions, and
self-interactions are subtracted. The cost is O(entries * fields), regardless of how many entries share a field.
Arrays use a factor-major layout so that every operation is vectorized along the long axis.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.functions.arrays import flatten_lists, list_lengths

# Keys are encoded as (index + 1) * KEY_BASE + (field + 1). Field -1 denotes a linear weight, and key 0 the bias.
KEY_BASE = 2**31
BIAS_KEY = 0
# Sum values separately if their exponents differ by more than this, to avoid catastrophic cancellation on subtraction.
MAGNITUDE_BITS = 20
_FLOAT64_MAX = np.finfo(np.float64).max


def _ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and offset within its segment, for consecutive segments of the given lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - (np.cumsum(lengths) - lengths)[segment_ids],
    )


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast indices or counts to the smallest dtype that fits, since a shard holds them in memory for all batches."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the columns of each row by group ID."""
    sums = np.empty((len(values), n_groups))
    group_ids = group_ids.astype(np.intp)
    for factor in range(len(values)):
        sums[factor] = np.bincount(group_ids, values[factor], n_groups)
    return sums


def _scale_rows(
    values: np.ndarray, row_ids: np.ndarray, row_scale: float
) -> np.ndarray:
    """Divide each row's values by ``hypot(1, max_abs / row_scale)``, which is exactly 1 for typical magnitudes."""
    max_abs = np.zeros(row_ids.max(initial=0) + 1)
    np.maximum.at(max_abs, row_ids, np.abs(values))
    return values / np.hypot(1, max_abs / row_scale)[row_ids]


class ParameterTable(NamedTuple):
    """In-memory parameter vectors, sorted by key in ascending order."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> ParameterTable:
        """Build from an Arrow table with a ``key`` column followed by the vector components."""
        keys, *components = (column.to_numpy() for column in table.columns)
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], np.column_stack(components).take(order, axis=0))

    def fill(self, keys: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Look up ``keys``, overwrite the matching rows of ``vectors`` in place, and return ``vectors``."""
        if len(self.keys):
            indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            is_match = self.keys[indices] == keys
            vectors[is_match] = self.vectors[indices[is_match], : vectors.shape[1]]
        return vectors

    def updated(self, updates: ParameterTable) -> ParameterTable:
        """Return a new table with ``updates`` upserted by key."""
        keys, indices = np.unique(
            np.concatenate([updates.keys, self.keys]), return_index=True
        )
        return ParameterTable(
            keys, np.concatenate([updates.vectors, self.vectors])[indices]
        )


class FFMBatch:
    """Linear and interaction terms for a batch of rows. ``keys`` lists the distinct parameter keys they use."""

    def __init__(self, lines: pa.RecordBatch, row_scale: float = math.inf):
        self.n_lines = lines.num_rows
        row_ids, _ = _ranges(list_lengths(lines["indexes"]))
        fields, indexes, values = (
            flatten_lists(lines[name]) for name in ("fields", "indexes", "values")
        )
        values = _scale_rows(values, row_ids, row_scale)
        magnitude_bins = (np.frexp(values)[1] + MAGNITUDE_BITS // 2) // MAGNITUDE_BITS
        order = np.lexsort((indexes, magnitude_bins, fields, row_ids))
        fields = fields[order]
        values = values[order]
        linear_keys = (indexes[order].astype(np.int64) + 1) * KEY_BASE

        # Group entries by row, field and magnitude bin.
        group_starts = np.flatnonzero(
            np.diff([row_ids, fields, magnitude_bins[order]], prepend=-1).any(axis=0)
        )
        group_sizes = np.diff(group_starts, append=len(row_ids))
        n_groups = np.bincount(row_ids[group_starts], minlength=self.n_lines)

        # Enumerate the ordered pairs of groups in each row. A slot is one entry of a pair's left group.
        # ``meeting`` maps each slot to its pair, and ``mirror`` maps it to the reversed pair.
        pair_rows, pair_offsets = _ranges(n_groups * n_groups)
        stride = n_groups[pair_rows]
        first_group = (np.cumsum(n_groups) - n_groups)[pair_rows]
        left, right = np.divmod(pair_offsets, stride)
        reverse_pair_ids = (
            np.arange(len(pair_offsets)) - pair_offsets + right * stride + left
        )
        pair_ids, entry_offsets = _ranges(group_sizes[first_group + left])
        entry_ids = group_starts[first_group + left][pair_ids] + entry_offsets
        self.meeting = downcast_ints(pair_ids)
        self.n_meetings = len(pair_offsets)
        self.mirror = downcast_ints(reverse_pair_ids)[pair_ids]
        self.same_field = (left == right)[pair_ids]
        self.slot_line = downcast_ints(row_ids)[entry_ids]
        self.slot_value = values[entry_ids]
        slot_keys = (
            linear_keys[entry_ids]
            + fields[group_starts[first_group + right]][pair_ids]
            + 1
        )

        # Treat the bias as an extra linear term with value 1 in every row.
        self.term_line = downcast_ints(
            np.concatenate([np.arange(self.n_lines), row_ids])
        )
        self.term_value = np.concatenate([np.ones(self.n_lines), values])
        all_keys = np.concatenate(
            [np.full(self.n_lines, BIAS_KEY), linear_keys, slot_keys]
        )
        self.keys, param_indices, usage_counts = np.unique(
            all_keys, return_inverse=True, return_counts=True
        )
        self.uses = downcast_ints(usage_counts)
        self.term_cell, self.slot_cell = np.split(
            downcast_ints(param_indices), [len(self.term_line)]
        )

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = vectors.T.take(self.slot_cell, axis=1)
        scaled *= self.slot_value
        cross_sums = _sum_by_group(scaled, self.meeting, self.n_meetings).take(
            self.mirror, axis=1
        )
        cross_sums -= self.same_field.astype(float) * scaled
        scaled *= cross_sums
        interactions = np.bincount(self.slot_line, scaled.sum(axis=0), self.n_lines) / 2
        return (
            np.bincount(
                self.term_line, self.term_value * vectors[:, 0].take(self.term_cell)
            )
            + interactions,
            cross_sums,
        )

    def _gradient(
        self, vectors: np.ndarray, errors: np.ndarray, cross_sums: np.ndarray
    ) -> np.ndarray:
        cross_sums *= errors.take(self.slot_line) * self.slot_value
        gradient = _sum_by_group(cross_sums, self.slot_cell, len(vectors))
        gradient[0] += np.bincount(
            self.term_cell, errors.take(self.term_line) * self.term_value, len(vectors)
        )
        return gradient.T

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's prediction, given one parameter vector per key. Only unscaled rows can overflow."""
        with np.errstate(over="ignore", invalid="ignore"):
            return self._forward(vectors)[0]

    def errors_and_gradient(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row errors and the gradient of half the sum of squared errors with respect to each vector.

        Gradient components that overflow are clipped to the finite float64 range.
        """
        predictions, cross_sums = self._forward(vectors)
        errors = predictions - labels
        scale = max(np.abs(errors).max(), 1.0)
        with np.errstate(over="ignore"):
            return errors, np.clip(
                self._gradient(vectors, errors / scale, cross_sums) * scale,
                -_FLOAT64_MAX,
                _FLOAT64_MAX,
            )
