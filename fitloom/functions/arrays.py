"""Convert array columns between Spark and NumPy, one Arrow batch at a time."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Batches of wide rows are processed in slices of this size to keep temporary arrays small.
SLICE_BYTES = 2**21


def in_slices(
    batch: pa.RecordBatch, max_bytes: float = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into zero-copy slices of about ``max_bytes``, each with at least one row."""
    n_slices = max(math.ceil(batch.nbytes / max_bytes), 1)
    rows_per_slice = max(math.ceil(batch.num_rows / n_slices), 1)
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )


def list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return column.value_lengths().fill_null(0).to_numpy()


def flatten_lists(column: pa.Array) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return column.flatten().to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, replacing null and non-finite values with 0."""
    if np.any(list_lengths(column) != width):
        raise ValueError(f"every row must have {width} cells")
    values = flatten_lists(column)
    if values.dtype.kind == "f" and not np.isfinite(values).all():
        values = np.where(np.isfinite(values), values, 0)
    return values.reshape(len(column), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def derive_columns(
    df: DataFrame,
    drop_cols: Sequence[str],
    output_types: Mapping[str, DataType],
    compute_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    max_bytes: float = math.inf,
) -> DataFrame:
    """Replace ``drop_cols`` with the columns in ``output_types``, computed by ``compute_fn`` for each Arrow batch.

    Batches larger than ``max_bytes`` are processed and returned in slices.
    """
    passthrough_fields = [field for field in df.schema if field.name not in drop_cols]
    schema = StructType(
        passthrough_fields
        + [StructField(name, data_type) for name, data_type in output_types.items()]
    )
    passthrough_cols = [field.name for field in passthrough_fields]
    all_cols = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_slices(batch, max_bytes):
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *compute_fn(chunk)],
                    names=all_cols,
                )

    return df.mapInArrow(transform_batches, schema)
