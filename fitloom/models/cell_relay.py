"""Pass factorization machine parameters between training waves without collecting them to the driver.

Used for models that are known to fit in one task but are averaged too often to collect each time. The model and each
shard's rows are serialized as single binary values in shared storage, so a cross join pairs them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.models.field_pairs import ParameterTable
from fitloom.models.shards import (
    BLOCK_CODEC,
    BLOCK_WRITE_OPTIONS,
    ShardLayout,
    write_blocks_by_wave,
    concat_shard_batches,
)
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import temporary_dir

Kernel = Callable[[Iterable[pa.RecordBatch], ParameterTable], Iterator[pa.RecordBatch]]

_SNAPSHOT_SCHEMA = "cells binary, error_keys array<bigint>, errors array<double>"


def _to_bytes(batch: pa.RecordBatch, codec: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _from_bytes(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_buffer()).read_all()


def _serialize_params(params: ParameterTable) -> bytes:
    column_names = ["key", *map(str, range(params.vectors.shape[1]))]
    return _to_bytes(
        pa.record_batch([params.keys, *params.vectors.T], names=column_names)
    )


def _serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in concat_shard_batches(batches):
        yield pa.record_batch(
            {
                "shard": [batch["shard"][0].as_py()],
                "lines": [_to_bytes(batch, BLOCK_CODEC)],
            }
        )


def _merge_wave_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upsert a wave's averaged parameters into the single serialized ``cells`` value. Negative keys hold errors."""
    table = pa.Table.from_batches(batches)
    current_params = ParameterTable.of(_from_bytes(table["cells"].drop_null()[0]))
    keys, vectors = ParameterTable.of(table.drop_columns("cells").drop_null())
    merged_params = current_params.updated(
        ParameterTable(keys[keys >= 0], vectors[keys >= 0])
    )
    errors = {"error_keys": [keys[keys < 0]], "errors": [vectors[keys < 0, 0]]}
    yield pa.record_batch({"cells": [_serialize_params(merged_params)], **errors})


class ParameterSnapshotStore:
    """Sharded rows and the latest parameter snapshot, stored in temporary directories until ``stack`` closes."""

    def __init__(
        self,
        lines: DataFrame,
        layout: ShardLayout,
        start: ParameterTable,
        stack: ExitStack,
    ):
        self.spark = lines.sparkSession
        tmp_dir = stack.enter_context(temporary_dir(self.spark, "lines"))
        self.blocks = write_blocks_by_wave(
            lines.mapInArrow(_serialize_shards, "shard bigint, lines binary"),
            layout,
            tmp_dir,
        )
        self.cells = create_dataframe(
            self.spark, [(_serialize_params(start),)], "cells binary"
        ).coalesce(1)
        self.version = stack.enter_context(ExitStack())

    def run(self, wave: int, kernel: Kernel, schema: StructType) -> DataFrame:
        """Apply a kernel to each shard in a wave, using the current parameters."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows_blob, params_blob in zip(batch["lines"], batch["cells"]):
                    yield from kernel(
                        _from_bytes(rows_blob).to_batches(),
                        ParameterTable.of(_from_bytes(params_blob)),
                    )

        # Without the hint, Spark would collect one side to the driver to broadcast it.
        joined_df = self.blocks.filter(F.col("wave") == wave).crossJoin(
            self.cells.hint("shuffle_replicate_nl")
        )
        return joined_df.mapInArrow(apply_kernel, schema)

    def keep(self, averaged_df: DataFrame) -> list[tuple[int, float]]:
        """Write a new snapshot with a wave's averaged parameters merged in, and return the wave's (key, error) pairs."""
        combined_df = (
            averaged_df.repartition(1)
            .unionByName(self.cells, allowMissingColumns=True)
            .coalesce(1)
        )
        with self.version.pop_all():
            tmp_dir = self.version.enter_context(temporary_dir(self.spark, "cells"))
            combined_df.mapInArrow(_merge_wave_updates, _SNAPSHOT_SCHEMA).write.options(
                **BLOCK_WRITE_OPTIONS
            ).parquet(f"{tmp_dir}/cells")
        snapshot_df = self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(
            f"{tmp_dir}/cells"
        )
        self.cells = snapshot_df.select("cells").coalesce(1)
        return list(zip(*snapshot_df.drop("cells").coalesce(1).first()))

    def fetch(self) -> ParameterTable:
        """Collect the latest parameters to the driver."""
        return ParameterTable.of(_from_bytes(self.cells.toArrow()["cells"][0]))
