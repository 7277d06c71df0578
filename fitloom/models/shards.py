"""Shard training data across the cluster and aggregate per-task results.

Rows are converted once into *blocks* of NumPy arrays, stored in a compressed binary column. Later passes
transfer far fewer bytes and avoid repeating the conversion. Only aggregates leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.format import read_array, write_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import in_slices, flatten_lists, list_lengths, to_matrix
from fitloom.functions.hashing import random_below
from fitloom.functions.numeric import integer_divide
from fitloom.models.summation import CHUNK_SCHEMA, sum_chunks, to_chunks
from fitloom.workspace import (
    broadcast_arrays,
    cached,
    core_count,
    shuffle_width,
    temporary_dir,
)

Arrays = dict[str, np.ndarray]

BLOCK_SCHEMA = "shard bigint, n_rows bigint, block binary"
BLOCK_CODEC = "zstd"
# Intermediate block parts are short-lived, so favor speed over compression ratio.
PART_CODEC = "lz4"
# Smaller tasks are not worth the overhead of transferring parameters in both directions.
MIN_TASK_ROWS = 500
BLOCK_BYTES = 2**21
MAX_SHARD_CELLS = 2**25
# Duplicate rows stay co-located up to this fraction of a shard.
MAX_PIECE_FRACTION = 1 / 16

# Blocks are already compressed, and large enough that Parquet must check the page size after every row.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class ShardLayout(NamedTuple):
    """Partitioning of training rows into shards. A *wave* is a set of shards trained on in parallel.

    The layout depends only on the data and settings, so the trained model is independent of the cluster.
    """

    n_rows: int
    n_shards: int
    n_waves: int

    @classmethod
    def plan(
        cls,
        n_rows: int,
        min_shards: float,
        min_rows: int,
        wave_shards: int,
        max_waves: int,
    ) -> ShardLayout:
        """Plan at least ``min_shards`` shards in up to ``max_waves`` waves, targeting ``wave_shards`` per wave."""
        n_shards = max(math.ceil(min_shards), min(n_rows // min_rows, wave_shards), 2)
        n_waves = max(min(math.ceil(n_shards / max(wave_shards, 2)), max_waves), 1)
        return cls(n_rows, n_waves * math.ceil(n_shards / n_waves), n_waves)

    def shards_of(self, wave: int) -> range:
        """Return the shard IDs in the given wave."""
        return range(
            wave * self.n_shards // self.n_waves,
            (wave + 1) * self.n_shards // self.n_waves,
        )


def count_rows_and_size(examples: DataFrame, row_size: Column) -> tuple[int, int]:
    """Return the number of training rows and their total size."""
    n_rows, size = examples.agg(F.count("*"), F.sum(row_size)).first()
    return n_rows, size or 0


def assign_shards(examples: DataFrame, layout: ShardLayout, seed: int) -> DataFrame:
    """Assign each example a random ``shard``, repartition by shard and sort each shard by key.

    Duplicate rows are split into *pieces* much smaller than a shard. Each piece is assigned by hashing its key
    and piece ID, so the result is independent of the input partitioning. Most keys fit in a single piece,
    so only the rows of hot keys (fewer than ``1 / MAX_PIECE_FRACTION`` keys per shard) are pre-aggregated.
    """
    max_piece_rows = math.ceil(
        max(layout.n_rows, 1) / layout.n_shards * MAX_PIECE_FRACTION
    )
    hot_key_hashes = (
        examples.groupBy("key")
        .count()
        .filter(F.col("count") > max_piece_rows)
        .select(F.xxhash64("key"))
        .toArrow()
    )
    is_hot_key = F.xxhash64("key").isin(hot_key_hashes[0].to_pylist())
    pieces_df = examples.filter(~is_hot_key).selectExpr(
        "*", "0L AS _piece", "1L AS _copies"
    )
    if hot_key_hashes.num_rows:
        counts_df = (
            examples.filter(is_hot_key)
            .groupBy(examples.columns)
            .agg(F.count("*").alias("_copies"))
        )
        split_df = counts_df.withColumn(
            "_left", F.explode(F.sequence("_copies", F.lit(1), F.lit(-max_piece_rows)))
        )
        piece_id = F.xxhash64(*examples.columns, "_left")
        piece_size = F.least("_left", F.lit(max_piece_rows))
        pieces_df = pieces_df.union(
            split_df.select(*examples.columns, piece_id, piece_size)
        )

    shard = random_below(layout.n_shards, seed, "shard", "key", "_piece").cast("int")
    n_partitions = min(layout.n_shards, shuffle_width(examples.sparkSession))
    # Computing the shard in the scan of a wide table would make the generated method too large for the JVM to compile.
    sharded_df = pieces_df.repartitionById(n_partitions, shard).withColumn(
        "shard", shard
    )
    sharded_df = sharded_df.sortWithinPartitions("shard", "key", "_piece")
    return sharded_df.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
    ).drop("_piece", "_copies")


def group_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each shard ID with a lazy iterator over its batches. The input must be sorted by shard."""

    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for shard, start, length in zip(
                *np.unique(batch["shard"], return_index=True, return_counts=True)
            ):
                yield shard, batch.slice(start, length)

    for shard, group in groupby(split_by_shard(), itemgetter(0)):
        yield int(shard), map(itemgetter(1), group)


def concat_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's shard-sorted batches into one batch per shard."""
    return (
        pa.concat_batches(list(shard_batches))
        for _, shard_batches in group_batches_by_shard(batches)
    )


def feature_arrays(batch: pa.RecordBatch, width: int) -> Arrays:
    """Extract dense or sparse features from a batch as NumPy arrays."""
    if "features" in batch.column_names:
        return {"features": to_matrix(batch["features"], width)}
    return {
        "lengths": list_lengths(batch["indexes"]),
        "indexes": flatten_lists(batch["indexes"]),
        "values": flatten_lists(batch["values"]),
    }


def _compress(arrays: Arrays, codec: str = BLOCK_CODEC) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, codec) as stream:
        for array in (np.array(list(arrays)), *arrays.values()):
            write_array(stream, array)
    return sink.getvalue().to_pybytes()


def _decompress(content: bytes | pa.Buffer, codec: str = BLOCK_CODEC) -> Arrays:
    with pa.CompressedInputStream(pa.BufferReader(content), codec) as stream:
        return {name: read_array(stream) for name in read_array(stream).tolist()}


def _storage_dtype(name: str, values: np.ndarray, float_dtype: type) -> np.dtype:
    """Choose a storage dtype, casting floats to ``float_dtype`` if they fit and downcasting pixel-like features."""
    if values.dtype.kind == "f":
        return (
            np.dtype(float_dtype)
            if np.abs(values).max(initial=0) <= np.finfo(float_dtype).max
            else values.dtype
        )
    if name == "features" and values.size and values.min() >= 0:
        return np.min_scalar_type(values.max())
    return values.dtype


def _pack_block(
    batches: Iterable[pa.RecordBatch], shard: int, width: int, float_dtype: type
) -> pa.RecordBatch:
    """Pack all rows into one block, buffering them as compressed parts until the common dtypes are known."""
    parts, lengths, dtypes = [], {}, {}
    for batch in chain.from_iterable(map(in_slices, batches)):
        if batch["label"].null_count:
            raise ValueError(
                "every training row needs a label; filter out those without one"
            )
        arrays = feature_arrays(batch, width)
        arrays |= {
            name: batch[name].to_numpy()
            for name in ("label", "fold")
            if name in batch.column_names
        }
        for name, array in arrays.items():
            required_dtype = _storage_dtype(name, array, float_dtype)
            dtypes[name] = np.result_type(
                required_dtype, dtypes.get(name, required_dtype)
            )
            lengths[name] = lengths.get(name, 0) + len(array)
        parts.append(_compress(arrays, PART_CODEC))

    block = {
        name: np.empty((lengths[name], *array.shape[1:]), dtypes[name])
        for name, array in arrays.items()
    }
    unfilled = dict(block)
    for part in parts:
        for name, array in _decompress(part, PART_CODEC).items():
            destination, unfilled[name] = np.split(unfilled[name], [len(array)])
            destination[:] = array
    parts.clear()
    return pa.RecordBatch.from_pylist(
        [dict(shard=shard, n_rows=lengths["label"], block=_compress(block))]
    )


@dataclass(frozen=True)
class Shards:
    """Sharded training data stored as compressed blocks."""

    blocks: DataFrame
    n_rows: int
    n_shards: int
    n_waves: int = 1

    def wave(self, number: int) -> Shards:
        """Return the shards in one wave. Partition pruning skips the files of all other waves."""
        if self.n_waves == 1:
            return self
        blocks_df = self.blocks.filter(F.col("wave") == number % self.n_waves)
        return Shards(
            blocks_df, self.n_rows // self.n_waves, self.n_shards // self.n_waves
        )

    def total(
        self, shared_arrays: Arrays, map_fn: Callable[[int, Arrays, Arrays], Arrays]
    ) -> Arrays:
        """Broadcast ``shared_arrays`` and sum ``map_fn(shard, block, shared_arrays)`` over all blocks.

        ``map_fn`` must be a pure function so that task retries produce the same result.
        """
        broadcast = broadcast_arrays(self.blocks.sparkSession, shared_arrays)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: Arrays = {}
            for batch in batches:
                for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
                    for name, array in map_fn(
                        shard, _decompress(block.as_buffer()), broadcast.value
                    ).items():
                        sums[name] = sums[name] + array if name in sums else array
            yield from to_chunks(sums, TaskContext.get().partitionId())

        # A task's result (a gradient or a copy of the parameters) is roughly the size of the broadcast.
        task_bytes = max(sum(array.nbytes for array in shared_arrays.values()), 2**16)
        try:
            return sum_chunks(
                self.blocks.mapInArrow(aggregate_partition, CHUNK_SCHEMA),
                self.n_shards,
                task_bytes,
            )
        finally:
            broadcast.destroy()


@contextmanager
def blocks_in_place(examples: DataFrame, width: int) -> Iterator[Shards]:
    """Pack examples into double-precision blocks without a shuffle, for order-independent passes."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_blocks = min(math.ceil(batch.nbytes / BLOCK_BYTES), batch.num_rows)
            for start, stop in pairwise(
                np.linspace(0, batch.num_rows, n_blocks + 1).astype(int)
            ):
                yield _pack_block(
                    [batch[start:stop]],
                    TaskContext.get().partitionId(),
                    width,
                    np.float64,
                )

    spark = examples.sparkSession
    with cached(examples.mapInArrow(pack_partition, BLOCK_SCHEMA)) as blocks_df:
        n_rows, n_blocks, n_nonempty_partitions = blocks_df.agg(
            F.sum("n_rows"), F.count("*"), F.count_distinct("shard")
        ).first()
        n_rows = n_rows or 0
        n_tasks = max(
            min(math.ceil(n_rows / MIN_TASK_ROWS), n_blocks, core_count(spark)), 2
        )
        if n_nonempty_partitions >= min(n_tasks, n_blocks):
            yield Shards(blocks_df.coalesce(n_tasks), n_rows, n_tasks)
            return
        # The input has too few partitions to use all cores; write one file per block to increase parallelism.
        with temporary_dir(spark, "blocks") as temp_dir:
            blocks_df.write.options(maxRecordsPerFile=1, **BLOCK_WRITE_OPTIONS).parquet(
                f"{temp_dir}/blocks"
            )
            with cached(
                spark.read.schema(BLOCK_SCHEMA)
                .parquet(f"{temp_dir}/blocks")
                .coalesce(n_tasks)
            ) as rebalanced_df:
                yield Shards(rebalanced_df, n_rows, n_tasks)


def write_blocks_by_wave(
    blocks_df: DataFrame, layout: ShardLayout, output_dir: str
) -> DataFrame:
    """Write one block per shard to Parquet, partitioned by ``wave``, and read the result back."""
    with_wave_df = blocks_df.withColumn(
        "wave", integer_divide(F.col("shard"), len(layout.shards_of(0)))
    )
    with_wave_df.write.partitionBy("wave").options(**BLOCK_WRITE_OPTIONS).parquet(
        f"{output_dir}/blocks"
    )
    return blocks_df.sparkSession.read.schema(with_wave_df.schema).parquet(
        f"{output_dir}/blocks"
    )


@contextmanager
def dealt_shards(
    examples: DataFrame,
    width: int,
    *,
    min_rows: int,
    max_rows: int,
    wave_shards: int,
    max_waves: int,
    seed: int,
) -> Iterator[Shards]:
    """Shuffle examples into random shards of roughly ``min_rows`` to ``max_rows`` rows, one block per shard.

    If there are more than ``wave_shards`` shards, they are grouped into waves and written to shared storage,
    partitioned by wave. This scans a large table once instead of once per parameter synchronization.
    """
    spark = examples.sparkSession
    n_rows, n_cells = count_rows_and_size(
        examples, F.lit(width) if "features" in examples.columns else F.size("indexes")
    )
    layout = ShardLayout.plan(
        n_rows,
        max(n_rows / max_rows, n_cells / MAX_SHARD_CELLS),
        min_rows,
        wave_shards,
        max_waves,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_block(shard_batches, shard, width, np.float32)
            for shard, shard_batches in group_batches_by_shard(batches)
        )

    blocks_df = assign_shards(examples, layout, seed).mapInArrow(
        pack_partition, BLOCK_SCHEMA
    )
    if layout.n_waves == 1:
        with cached(blocks_df):
            yield Shards(blocks_df, *layout)
        return
    with temporary_dir(spark, "shards") as temp_dir:
        yield Shards(write_blocks_by_wave(blocks_df, layout, temp_dir), *layout)
