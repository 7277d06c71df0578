"""Scoring with dense networks. Parameters are broadcast, so rows are never shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fitloom.functions.arrays import derive_columns, flatten_lists, to_lists
from fitloom.functions.numeric import sigmoid
from fitloom.functions.sql_text import string
from fitloom.models.catalog import get_architecture, load_networks
from fitloom.models.network import (
    Architecture,
    InputMapper,
    Network,
    SparseMatrix,
    feature_matrix,
    forward,
)
from fitloom.models.shards import feature_arrays
from fitloom.operators.columns import feature_names, layout_columns
from fitloom.sources.model_store import ModelStore, ModelCheckpoint
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import MAX_BROADCAST_BYTES, broadcast_arrays

CHECKPOINT_SCHEMA = "save_id bigint, model string, step bigint"
MAX_SAVES_PER_PASS = 32
# Rows are multiplied in fixed-size tiles, so a row's result does not depend on its batch.
TILE_ROWS = 384


def _iter_tiles(
    source: np.ndarray | SparseMatrix,
) -> Iterator[np.ndarray | SparseMatrix]:
    """Yield fixed-size row tiles, zero-padding the last. Dense rows are cast to float64 one tile at a time."""
    for start in range(0, len(source), TILE_ROWS):
        rows = source[start : start + TILE_ROWS]
        if isinstance(rows, SparseMatrix):
            yield rows.padded(TILE_ROWS - len(rows))
        else:
            tile = np.zeros((TILE_ROWS, rows.shape[1]))
            tile[: len(rows)] = rows
            yield tile


def _compute_outputs(
    architecture: Architecture,
    parameters: np.ndarray,
    mapper: InputMapper | None,
    source: np.ndarray | SparseMatrix,
) -> np.ndarray:
    outputs = [
        forward(architecture, parameters, mapper(tile) if mapper else tile)
        for tile in _iter_tiles(source)
    ]
    return np.concatenate(outputs)[: len(source)]


def with_outputs(rows: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Replace the dense or sparse feature columns with one array column of outputs per network.

    Features are transferred once and shared by all networks. Also supports streaming DataFrames.
    """
    features = feature_names(rows)
    network_specs = {
        name: (
            network.architecture,
            None if network.inputs is None else InputMapper(network.inputs, features),
        )
        for name, network in networks.items()
    }
    width = (
        len(features)
        if features is not None
        else next(iter(networks.values())).architecture.widths[0]
    )
    parameters = broadcast_arrays(
        rows.sparkSession,
        {name: network.parameters for name, network in networks.items()},
    )

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        source = feature_matrix(feature_arrays(batch, width), width)
        return [
            to_lists(
                _compute_outputs(architecture, parameters.value[name], mapper, source)
            )
            for name, (architecture, mapper) in network_specs.items()
        ]

    return derive_columns(
        rows,
        layout_columns(rows),
        dict.fromkeys(networks, ArrayType(DoubleType())),
        score_batch,
    )


def with_expanded_outputs(
    rows: DataFrame, expand: Callable[[np.ndarray], np.ndarray], network: Network
) -> DataFrame:
    """Expand and score raw ``features``, replacing them with the resulting ``input_abs_sum`` and ``outputs``.

    Rows are expanded one tile at a time, so only raw values are transferred. Nulls are passed to ``expand`` as NaN.
    """
    architecture = network.architecture
    parameters = broadcast_arrays(rows.sparkSession, {0: network.parameters})

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        norms, outputs = [], []
        for inputs in map(
            expand,
            _iter_tiles(flatten_lists(batch["features"]).reshape(batch.num_rows, -1)),
        ):
            norms.append(np.abs(inputs).sum(axis=1))
            if not np.isfinite(norms[-1]).all():
                inputs = np.where(np.isfinite(inputs), inputs, 0)
            outputs.append(forward(architecture, parameters.value[0], inputs))
        return [
            pa.array(np.concatenate(norms)[: batch.num_rows]),
            to_lists(np.concatenate(outputs)[: batch.num_rows]),
        ]

    derived_types = {"input_abs_sum": DoubleType(), "outputs": ArrayType(DoubleType())}
    return derive_columns(rows, ["features"], derived_types, score_batch)


def scalar_output() -> Column:
    """Extract the binary classification logit or regression prediction from the ``outputs`` column."""
    return F.col("outputs")[0]


def probability() -> Column:
    """Compute a binary classifier's ``probability`` from the ``outputs`` column."""
    return sigmoid(scalar_output()).alias("probability")


def score_checkpoints(
    rows: DataFrame, store: ModelStore, checkpoints: Sequence[ModelCheckpoint]
) -> DataFrame:
    """Return one row per input row and checkpoint, with ``save_id``, ``model``, ``step`` and ``outputs``.

    Each pass scores multiple checkpoints, subject to the broadcast limit. With no checkpoints, the result is empty.
    """
    if not checkpoints:
        fields = StructType.fromDDL(f"{CHECKPOINT_SCHEMA}, outputs array<double>")
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in fields
        }
        return (
            rows.drop(*layout_columns(rows))
            .withColumns(null_columns)
            .filter(F.lit(False))
        )

    def score_group(group: Sequence[ModelCheckpoint]) -> DataFrame:
        networks = {
            f"_outputs_{index}": network
            for index, network in enumerate(load_networks(store, group))
        }
        structs_sql = ", ".join(
            f"struct({save_id}L AS save_id, {string(model)} AS model, {step}L AS step, {name} AS outputs)"
            for (save_id, model, step, *_), name in zip(group, networks)
        )
        return (
            with_outputs(rows, networks)
            .selectExpr("*", f"inline(array({structs_sql}))")
            .drop(*networks)
        )

    max_checkpoint_bytes = 8 * max(
        get_architecture(checkpoint).n_parameters for checkpoint in checkpoints
    )
    group_size = max(
        min(MAX_SAVES_PER_PASS, MAX_BROADCAST_BYTES // max_checkpoint_bytes), 1
    )
    return reduce(
        DataFrame.unionByName, map(score_group, batched(checkpoints, group_size))
    )


def score_latest_checkpoint(
    rows: DataFrame, store: ModelStore, model: str
) -> DataFrame:
    """Run ``score_checkpoints`` with the model's latest checkpoint, if it has one."""
    return score_checkpoints(rows, store, store.current_of(model))


def checkpoints_to_df(
    store: ModelStore, checkpoints: Sequence[ModelCheckpoint]
) -> DataFrame:
    """Return a DataFrame of each checkpoint's id, model and step, for use as grouping keys in reports."""
    return create_dataframe(
        store.spark,
        [(ckpt.save_id, ckpt.model, ckpt.step) for ckpt in checkpoints],
        CHECKPOINT_SCHEMA,
    )
