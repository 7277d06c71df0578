"""Model checkpoints stored as three queryable Parquet tables.

``model_saves`` holds checkpoint metadata, ``model_weights`` the non-zero tensor entries and
``tree_nodes`` the trees. A checkpoint is committed only once it has a row with a ``finished_at``
timestamp. That row is written last, so a partially written checkpoint is never loaded.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fitloom import filesystem
from fitloom.functions.numeric import is_finite
from fitloom.functions.sql_text import string
from fitloom.operators.keyed import latest_per_key
from fitloom.sources.tables import (
    SCHEMAS,
    arrow_table,
    create_dataframe,
    table_path,
    write_small_file,
)
from fitloom.sources.versioned import Versions
from fitloom.workspace import broadcast_arrays, run_concurrently, core_count

SAVES = "model_saves"
WEIGHTS = "model_weights"
NODES = "tree_nodes"
CELL_SCHEMA = "tensor string, row_no int, col_no int, weight double"
# Checkpoints written here also record the network shape. External checkpoints lack that column, so it reads as null.
_SCHEMAS = SCHEMAS | {
    SAVES: f"{SCHEMAS[SAVES]}, shape struct<widths: array<int>, activation: string, output: string>"
}
# Tensors with more entries than this in total are written by the executors instead of the driver.
MAX_DIRECT_CELLS = 250_000

Shapes = Mapping[str, tuple[int, int]]
Tensors = Mapping[str, np.ndarray]
# Layer widths, hidden-layer activation and output type of a network.
NetworkShape = tuple[tuple[int, ...], str, str]


class ModelInput(NamedTuple):
    """A model input: a feature value or, if ``level`` is set, a one-hot indicator for that level."""

    feature: str | None
    level: float | None = None


class ModelCheckpoint(NamedTuple):
    """Metadata of a committed checkpoint."""

    save_id: int
    model: str
    step: int
    inputs: tuple[ModelInput, ...]
    shape: NetworkShape | None = None


def tensors_to_cells(
    tensors: Tensors, keep_zeros: bool = False, part: int = 0, n_parts: int = 1
) -> pa.Table:
    """Convert 2-D tensors to coordinate (COO) format, taking every ``n_parts``-th row starting at ``part``."""
    tables = []
    for name, tensor in tensors.items():
        shard = tensor[part::n_parts]
        rows, columns = np.nonzero(np.ones_like(shard) if keep_zeros else shard)
        cells = {
            "tensor": pa.repeat(name, len(rows)),
            "row_no": (rows * n_parts + part).astype(np.int32),
            "col_no": columns.astype(np.int32),
            "weight": shard[rows, columns].astype(np.float64),
        }
        tables.append(pa.table(cells))
    return pa.concat_tables(tables)


class ModelStore:
    """A directory of checkpoints, written by ``save``, copied by ``publish`` or provided externally."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        published = Versions(spark, folder)
        self.folder = next(map(published.path, published.live()), folder)
        self._last_id: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read one of the three tables, or return an empty DataFrame if it does not exist."""
        if filesystem.exists(self.spark, path := table_path(self.folder, name)):
            return (
                self.spark.read.schema(_SCHEMAS[name])
                .parquet(path)
                .selectExpr("save_id", "* EXCEPT (save_id)")
            )
        return create_dataframe(self.spark, [], _SCHEMAS[name])

    def weights(self) -> DataFrame:
        """Return the finite, non-zero weights. Missing and non-finite weights are treated as 0."""
        return self.table(WEIGHTS).filter(
            is_finite(F.col("weight")) & (F.col("weight") != 0)
        )

    def finished_saves(self) -> DataFrame:
        """Return the metadata rows of all committed checkpoints."""
        return self.table(SAVES).filter(F.col("finished_at").isNotNull())

    def current_saves(self) -> DataFrame:
        """Return the latest committed checkpoint per model, by step and then by id."""
        return latest_per_key(self.finished_saves(), ["model"], ["step", "save_id"])

    def finished(self, *models: str) -> list[ModelCheckpoint]:
        """Return all committed checkpoints of the given models, sorted by id."""
        checkpoints = _collect_checkpoints(
            self.finished_saves().filter(F.col("model").isin(*models))
        )
        return sorted(checkpoints, key=lambda checkpoint: checkpoint.save_id)

    def current(self, model: str) -> ModelCheckpoint | None:
        """Return a model's latest checkpoint, or None if it has none."""
        checkpoints_df = self.finished_saves().filter(F.col("model") == model)
        return next(
            iter(
                _collect_checkpoints(
                    checkpoints_df.orderBy(F.desc("step"), F.desc("save_id")).limit(1)
                )
            ),
            None,
        )

    def current_of(self, *models: str) -> list[ModelCheckpoint]:
        """Return the latest checkpoint of each model, skipping models that have none."""
        return [
            checkpoint
            for checkpoint in map(self.current, models)
            if checkpoint is not None
        ]

    def require(self, model: str) -> ModelCheckpoint:
        """Return a model's latest checkpoint, or raise ``LookupError`` if it has none."""
        checkpoint = self.current(model)
        if checkpoint is None:
            raise LookupError(f"{self.folder} holds no finished save of {model}")
        return checkpoint

    def load_tensors(
        self, shapes: Mapping[int, Shapes]
    ) -> dict[int, dict[str, np.ndarray]]:
        """Load dense tensors of the given shapes for each ``save_id``. Out-of-bounds entries are not collected."""
        bounds_predicates = [
            f"(save_id = {save_id} AND tensor = {string(name)} AND row_no < {n_rows} AND col_no < {n_columns})"
            for save_id, tensor_shapes in shapes.items()
            for name, (n_rows, n_columns) in tensor_shapes.items()
        ]
        cells = (
            self.weights()
            .filter(F.col("save_id").isin(*shapes))
            .filter(
                f"row_no >= 0 AND col_no >= 0 AND array_contains(array({', '.join(['false', *bounds_predicates])}), true)"
            )
            .toArrow()
        )

        def to_dense(save_id: int, name: str) -> np.ndarray:
            tensor_cells = cells.filter(
                pc.and_(
                    pc.equal(cells["save_id"], save_id), pc.equal(cells["tensor"], name)
                )
            )
            tensor = np.zeros(shapes[save_id][name])
            tensor[
                tensor_cells["row_no"].to_numpy(), tensor_cells["col_no"].to_numpy()
            ] = tensor_cells["weight"].to_numpy()
            return tensor

        return {
            save_id: {name: to_dense(save_id, name) for name in tensor_shapes}
            for save_id, tensor_shapes in shapes.items()
        }

    def load_tensor(
        self, checkpoint: ModelCheckpoint, name: str, shape: tuple[int, int]
    ) -> np.ndarray:
        """Load one dense tensor from a checkpoint, returning zeros if it is missing."""
        return self.load_tensors({checkpoint.save_id: {name: shape}})[
            checkpoint.save_id
        ][name]

    def save(
        self,
        model: str,
        step: int,
        weights: Tensors | DataFrame | None = None,
        nodes: pa.Table | None = None,
        inputs: Sequence[ModelInput] | None = None,
        shape: NetworkShape | None = None,
    ) -> ModelCheckpoint:
        """Write a checkpoint under an id that no previous attempt has used. Assumes a single writer."""
        save_id = self._last_id = self._free_id()

        def get_partition_path(name: str) -> str:
            return f"{table_path(self.folder, name)}/save_id={save_id}"

        if isinstance(weights, DataFrame):
            weights.write.parquet(get_partition_path(WEIGHTS))
        elif weights is not None:
            self._write_tensors(weights, get_partition_path(WEIGHTS))
        if nodes is not None:
            write_small_file(
                self.spark, nodes, f"{get_partition_path(NODES)}/nodes.parquet"
            )
        metadata = arrow_table(
            [(save_id, model, step, datetime.now(UTC), inputs, shape)], _SCHEMAS[SAVES]
        )
        write_small_file(
            self.spark,
            metadata.drop_columns("save_id"),
            f"{get_partition_path(SAVES)}/save.parquet",
        )
        return ModelCheckpoint(save_id, model, step, tuple(inputs or ()), shape)

    def _free_id(self) -> int:
        """Return the next unused id. Partitions are listed only if the cached last id is unset or stale."""
        if self._last_id is not None:
            table_paths = [
                table_path(self.folder, name) for name in (SAVES, WEIGHTS, NODES)
            ]
            if not any(
                filesystem.exists(self.spark, f"{path}/save_id={self._last_id + 1}")
                for path in table_paths
            ):
                return self._last_id + 1
        return max(self._used_ids(), default=0) + 1

    def _used_ids(self) -> Iterator[int]:
        for table in (SAVES, WEIGHTS, NODES):
            for name in filesystem.list_child_names(
                self.spark, table_path(self.folder, table)
            ):
                if name.startswith("save_id="):
                    yield int(name.removeprefix("save_id="))
                elif not name.startswith(("_", ".")):
                    raise ValueError(
                        f"{self.folder} was delivered as plain tables; publish it to add saves"
                    )

    def _write_tensors(self, tensors: Tensors, path: str) -> None:
        n_cells = sum(tensor.size for tensor in tensors.values())
        if n_cells <= MAX_DIRECT_CELLS:
            write_small_file(
                self.spark, tensors_to_cells(tensors), f"{path}/weights.parquet"
            )
            return
        n_parts = min(math.ceil(n_cells / MAX_DIRECT_CELLS), core_count(self.spark))
        broadcast_tensors = broadcast_arrays(self.spark, tensors)

        def generate_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch["id"].to_pylist():
                    yield from tensors_to_cells(
                        broadcast_tensors.value, part=part, n_parts=n_parts
                    ).to_batches()

        self.spark.range(n_parts, numPartitions=n_parts).mapInArrow(
            generate_cells, CELL_SCHEMA
        ).write.parquet(path)
        broadcast_tensors.destroy()

    def publish(self, folder: str) -> "ModelStore":
        """Copy each model's latest checkpoint to another store, atomically replacing the previous version."""
        versions = Versions(self.spark, folder)
        version = versions.next()
        target_store = ModelStore(self.spark, versions.path(version))

        def write_partitioned(name: str, df: DataFrame) -> None:
            df.write.partitionBy("save_id").parquet(
                table_path(target_store.folder, name), mode="overwrite"
            )

        write_partitioned(SAVES, self.current_saves())
        checkpoints_df = target_store.table(SAVES)
        run_concurrently(
            self.spark,
            lambda: write_partitioned(
                WEIGHTS, self.weights().join(checkpoints_df, "save_id", "left_semi")
            ),
            lambda: write_partitioned(
                NODES, self.table(NODES).join(checkpoints_df, "save_id", "left_semi")
            ),
        )
        versions.commit(version, whole=True)
        return target_store

    def parameters(self) -> DataFrame:
        """Return all committed model parameters, with tree columns unpivoted into tensors indexed by tree and node."""
        node_values_df = (
            self.table(NODES)
            .withColumnsRenamed({"tree_no": "row_no", "node_no": "col_no"})
            .unpivot(
                ["save_id", "row_no", "col_no"],
                ["feature_index", "threshold", "leaf_value"],
                "tensor",
                "weight",
            )
            .filter(is_finite(F.col("weight")))
        )
        return (
            self.weights()
            .unionByName(node_values_df)
            .join(self.finished_saves(), "save_id")
            .select("model", "save_id", "step", "tensor", "row_no", "col_no", "weight")
        )


def _collect_checkpoints(checkpoints_df: DataFrame) -> list[ModelCheckpoint]:
    def to_checkpoint(row: Row) -> ModelCheckpoint:
        inputs = tuple(
            ModelInput(*(entry or (None, None))) for entry in row.inputs or ()
        )
        return ModelCheckpoint(
            row.save_id,
            row.model,
            row.step,
            inputs,
            row.shape and (tuple(row.shape.widths), *row.shape[1:]),
        )

    return list(map(to_checkpoint, checkpoints_df.drop("finished_at").collect()))
