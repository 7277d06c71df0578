"""Sum large arrays across tasks without collecting every partial result on a single node.

Each task splits its arrays into chunks. Chunks with the same array name and offset are summed by tree
aggregation, which bounds the number of chunks held by any task or collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_SCHEMA = "name string, start bigint, source bigint, dtype string, data binary"
PIECE_LENGTH = 2**17
FAN_IN = 64
# Chunks are reduced on the executors until they fit within this limit or only the final sum remains.
# Training collects results on every update, so avoid also fetching one copy of a large model per task.
MAX_FETCH_BYTES = 16 * 2**20


def _piece(name: str, start: int, source: int, values: np.ndarray) -> pa.RecordBatch:
    row = {
        "name": name,
        "start": start,
        "source": source,
        "dtype": values.dtype.str,
        "data": values.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def to_chunks(
    arrays: Mapping[str, np.ndarray], source: int
) -> Iterator[pa.RecordBatch]:
    """Flatten a task's named arrays and split them into rows matching ``CHUNK_SCHEMA``."""
    for name, array in arrays.items():
        flat = np.ravel(array)
        for start in range(0, max(len(flat), 1), PIECE_LENGTH):
            yield _piece(name, start, source, flat[start : start + PIECE_LENGTH])


def _sum_chunks_by_key(chunks: pa.Table) -> dict[tuple[str, int], np.ndarray]:
    """Sum chunks by ``(name, start)`` in a deterministic order."""
    sums = {}
    chunk_metadata = zip(
        *(chunks[name].to_pylist() for name in ("name", "start", "source", "dtype")),
        range(len(chunks)),
    )
    for name, start, _, dtype, row_idx in sorted(chunk_metadata):
        values = np.frombuffer(chunks["data"][row_idx].as_buffer(), dtype)
        sums[name, start] = (
            sums[name, start] + values if (name, start) in sums else values
        )
    return sums


def _sum_group(group: pa.Table) -> pa.Table:
    target = group["target"][0].as_py()
    return pa.Table.from_batches(
        [
            _piece(*key, target, values)
            for key, values in _sum_chunks_by_key(group).items()
        ]
    )


def sum_chunks(
    chunks_df: DataFrame,
    n_sources: int,
    bytes_per_source: int,
    fetch_bytes: int | None = None,
) -> dict[str, np.ndarray]:
    """Return each named array's flattened sum over up to ``n_sources`` task results of ``bytes_per_source`` each.

    ``fetch_bytes`` overrides ``MAX_FETCH_BYTES``.
    """
    while n_sources > 1 and n_sources * bytes_per_source > (
        fetch_bytes or MAX_FETCH_BYTES
    ):
        n_sources = math.ceil(n_sources / FAN_IN)
        keyed_df = chunks_df.withColumn("target", F.col("source") % n_sources)
        chunks_df = keyed_df.groupBy("name", "start", "target").applyInArrow(
            _sum_group, CHUNK_SCHEMA
        )

    chunks_by_name = defaultdict(list)
    for (name, _), values in _sum_chunks_by_key(chunks_df.toArrow()).items():
        chunks_by_name[name].append(values)
    return {name: np.concatenate(chunks) for name, chunks in chunks_by_name.items()}
