"""Field-aware factorization machines (FFM) for regression (Juan et al. 2016).

Rows have the array columns ``fields``, ``indexes`` and ``values``. The model grows with the vocabulary, so it
is stored as a table of parameter vectors (``cells``, see ``field_pairs``). A small table is broadcast; a large one
stays in shared storage, and each shard is joined to only the parameters its rows use. A small model that is
averaged many times also stays in storage between waves (see ``cell_relay``) and is collected only at the end.

Training alternates between local AdaGrad epochs on each shard and parameter averaging across a wave of shards.
The average is weighted by each shard's usage count, so updates to rare features are not diluted.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fitloom.functions.arrays import list_lengths
from fitloom.functions.hashing import DEFAULT_SEED, random_below
from fitloom.models.catalog import FFM
from fitloom.models.cell_relay import ParameterSnapshotStore, Kernel
from fitloom.models.field_pairs import (
    BIAS_KEY,
    KEY_BASE,
    ParameterTable,
    FFMBatch,
    downcast_ints,
)
from fitloom.models.shards import (
    MIN_TASK_ROWS,
    ShardLayout,
    assign_shards,
    count_rows_and_size,
    concat_shard_batches,
)
from fitloom.sources.cost_log import MetricsByStep
from fitloom.sources.model_store import CELL_SCHEMA, ModelStore, ModelCheckpoint
from fitloom.sources.tables import create_dataframe, write_table
from fitloom.workspace import (
    broadcast_arrays,
    cached,
    core_count,
    materialize,
    temporary_dir,
)

logger = logging.getLogger(__name__)

ENTRY_COLUMNS = ("fields", "indexes", "values")
N_FACTORS = 4
# Models with more values than this are joined instead of broadcast.
MAX_BROADCAST_NUMBERS = 2**24
# Collect the model after every averaging step only if the total values collected during training stay within this limit.
MAX_FETCHED_NUMBERS = 2**22
# Upper bound on entries times fields, summed over the rows of a shard.
MAX_SHARD_SLOTS = 2**22
SCORING_BATCH_ENTRIES = 8192
MAX_WAVES = 32
# Join each stored parameter once per group of this many shards, so frequently used parameters do not become hot keys.
SHARDS_PER_REQUEST = 256
# Trained models scale rows down toward this magnitude so that products of four values stay finite. See ``field_pairs``.
ROW_SCALE_THRESHOLD = 1e30
# Stored column indices are 32-bit, so factors for very large field IDs continue in additional tensors.
_PAGE_STRIDE = 2**31


@dataclass(frozen=True)
class FFMSettings:
    """Hyperparameters for AdaGrad on squared loss with an L2 penalty.

    Factors are initialized uniformly between 0 and ``start_scale``. Shards are averaged every ``sync_every``
    epochs in waves of ``wave_shards``, or more for large tables. If ``tolerance`` is set, training stops early
    with a warning once the relative RMSE improvement between averaging rounds no longer exceeds it.
    """

    n_factors: int = N_FACTORS
    rate: float = 0.2
    l2: float = 0.0002
    epochs: int = 80
    sync_every: int = 5
    wave_shards: int = 8
    batch_size: int = 64
    start_scale: float = 0.1
    tolerance: float = 0.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(
                self.n_factors,
                self.epochs,
                self.sync_every,
                self.wave_shards,
                self.batch_size,
            )
            < 1
        ):
            raise ValueError(
                "n_factors, epochs, sync_every, wave_shards and batch_size must be positive"
            )


@dataclass(frozen=True)
class FFMModel:
    """FFM parameters, in memory or as a stored table (key, c0, c1, ...). Training appends the AdaGrad accumulators."""

    cells: ParameterTable | DataFrame
    n_factors: int = N_FACTORS
    epochs: int = 0
    line_scale: float = math.inf


class ShardedExamples(NamedTuple):
    """Sharded training rows, with flags for whether the model is small enough to broadcast and to collect every wave."""

    rows: DataFrame
    layout: ShardLayout
    model_is_small: bool
    fetch_every_wave: bool


def _param_columns(width: int) -> list[str]:
    return [f"c{i}" for i in range(width)]


def _collect_params(cells: DataFrame) -> ParameterTable:
    """Collect a parameter table to the driver. The caller must check its size first."""
    return ParameterTable.of(cells.toArrow())


def _slot_count() -> Column:
    return (
        F.size("indexes").cast("bigint") * (F.size(F.array_distinct("fields")) + 1) + 1
    )


def _explode_param_keys(lines: DataFrame) -> DataFrame:
    """Explode each row into one row per parameter ``key`` it uses."""
    index_keys_sql = (
        f"transform(line_fields, field -> (index + 1L) * {KEY_BASE} + field + 1)"
    )
    return (
        lines.withColumn(
            "line_fields", F.expr("array_append(array_distinct(fields), -1)")
        )
        .withColumn(
            "keys", F.expr(f"flatten(transform(indexes, index -> {index_keys_sql}))")
        )
        .withColumn("key", F.expr(f"explode(array_append(keys, {BIAS_KEY}L))"))
    )


def _shared(
    spark: SparkSession, cells: ParameterTable | DataFrame
) -> Broadcast | DataFrame:
    return (
        broadcast_arrays(spark, cells._asdict())
        if isinstance(cells, ParameterTable)
        else cells
    )


def _run_kernel(
    lines: DataFrame, cells: Broadcast | DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply a kernel to rows and their parameters. Stored parameters are cogrouped with the rows by ``shard``."""
    if isinstance(cells, Broadcast):
        return lines.mapInArrow(
            lambda batches: kernel(batches, ParameterTable(**cells.value)), schema
        )

    requests_df = (
        _explode_param_keys(lines)
        .groupBy("key", F.expr(f"shard DIV {SHARDS_PER_REQUEST}"))
        .agg(F.collect_set("shard").alias("shards"))
    )

    def apply_kernel(shard_rows: pa.Table, shard_params: pa.Table) -> pa.Table:
        params = ParameterTable.of(shard_params.drop_columns("shard"))
        return pa.Table.from_batches(list(kernel(shard_rows.to_batches(), params)))

    shard_params_df = requests_df.join(cells, "key").select(
        F.explode("shards").alias("shard"), *cells.columns
    )
    return (
        lines.groupBy("shard")
        .cogroup(shard_params_df.groupBy("shard"))
        .applyInArrow(apply_kernel, schema)
    )


def with_prediction(lines: DataFrame, model: FFMModel, key: str) -> DataFrame:
    """Replace the feature entry columns with a ``prediction`` column. Parameters missing from the model default to 0."""
    passthrough_fields = [
        field for field in lines.schema if field.name not in ENTRY_COLUMNS
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    n_factors = model.n_factors
    row_scale = model.line_scale

    def predict(
        batches: Iterable[pa.RecordBatch], cells: ParameterTable
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(list_lengths(batch["indexes"])) // SCORING_BATCH_ENTRIES
            )
            for start, length in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                chunk = batch.slice(start, length)
                ffm_batch = FFMBatch(chunk, row_scale)
                predictions = ffm_batch.predict(
                    cells.fill(
                        ffm_batch.keys, np.zeros((len(ffm_batch.keys), n_factors))
                    )
                )
                yield chunk.select(passthrough_cols).append_column(
                    "prediction", pa.array(predictions)
                )

    if isinstance(model.cells, DataFrame):
        n_slots = lines.agg(F.sum(_slot_count())).first()[0] or 0
        n_shards = max(
            math.ceil(n_slots / MAX_SHARD_SLOTS), core_count(lines.sparkSession)
        )
        lines = lines.withColumn(
            "shard", random_below(n_shards, DEFAULT_SEED, "shard", key)
        )
    schema = StructType([*passthrough_fields, StructField("prediction", DoubleType())])
    return _run_kernel(lines, _shared(lines.sparkSession, model.cells), predict, schema)


@contextmanager
def sharded_lines(
    examples: DataFrame, settings: FFMSettings
) -> Iterator[ShardedExamples]:
    """Partition rows with ``key`` and ``label`` columns into cached shards of bounded size."""
    n_rows, n_slots = count_rows_and_size(examples, _slot_count())
    layout = ShardLayout.plan(
        n_rows,
        n_slots / MAX_SHARD_SLOTS,
        MIN_TASK_ROWS,
        settings.wave_shards,
        MAX_WAVES,
    )
    max_broadcast_keys = MAX_BROADCAST_NUMBERS // (2 * settings.n_factors + 1)
    n_syncs = layout.n_waves * math.ceil(settings.epochs / settings.sync_every)
    max_collected_keys = min(
        MAX_FETCHED_NUMBERS // (2 * settings.n_factors + 1) // n_syncs,
        max_broadcast_keys,
    )
    with cached(assign_shards(examples, layout, settings.seed)) as sharded_df:
        n_keys = (
            n_slots
            if n_slots <= max_collected_keys
            else _explode_param_keys(sharded_df).select("key").distinct().count()
        )
        yield ShardedExamples(
            sharded_df,
            layout,
            n_keys <= max_broadcast_keys,
            n_keys <= max_collected_keys,
        )


def _init_params(keys: np.ndarray, settings: FFMSettings) -> np.ndarray:
    """Initialize parameters and the square roots of their AdaGrad accumulators.

    Factors are derived from a hash of their key, so initialization is identical across shards.
    """
    hashes = keys.astype(np.uint64)[:, np.newaxis] * np.uint64(settings.n_factors)
    hashes = hashes + np.arange(settings.n_factors, dtype=np.uint64)
    for multiplier in np.random.default_rng(settings.seed).integers(
        2**64, size=3, dtype=np.uint64
    ):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * (multiplier | np.uint64(1))
    is_factor = (keys % KEY_BASE != 0)[:, np.newaxis]
    return np.hstack(
        [is_factor * settings.start_scale * (hashes / 2.0**64), np.ones(hashes.shape)]
    )


def _adagrad_step(
    batch: FFMBatch, labels: np.ndarray, state: np.ndarray, settings: FFMSettings
) -> float:
    """Apply one AdaGrad step in place to the batch's parameters and accumulators. Return the pre-update squared error."""
    vectors = state[:, : settings.n_factors]
    accum_sqrt = state[:, settings.n_factors :]
    errors, gradient = batch.errors_and_gradient(vectors, labels)
    gradient += (
        settings.l2 * (batch.uses * (batch.keys != BIAS_KEY))[:, np.newaxis] * vectors
    )
    with np.errstate(over="ignore"):
        accum = accum_sqrt * accum_sqrt + gradient * gradient
    # ``hypot`` is several times slower, so use it only when squaring overflows.
    if accum.max() < math.inf:
        np.sqrt(accum, out=accum_sqrt)
    else:
        np.hypot(accum_sqrt, gradient, out=accum_sqrt)
    vectors -= settings.rate * (gradient / accum_sqrt)
    return errors @ errors


def _train_shard(
    lines: pa.RecordBatch, cells: ParameterTable, settings: FFMSettings, epochs: range
) -> pa.RecordBatch:
    """Train one shard for the given epochs. Return its parameters weighted by usage count and each epoch's squared error."""
    rng = np.random.default_rng(
        [settings.seed, lines["shard"][0].as_py(), epochs.start]
    )
    lines = lines.sort_by("key").take(rng.permutation(lines.num_rows))
    chunks = [
        lines.slice(start, settings.batch_size)
        for start in range(0, lines.num_rows, settings.batch_size)
    ]
    batches = [FFMBatch(chunk, ROW_SCALE_THRESHOLD) for chunk in chunks]
    labels = [chunk["label"].to_numpy() for chunk in chunks]
    keys = np.unique(np.concatenate([batch.keys for batch in batches]))
    param_indices = [
        downcast_ints(np.searchsorted(keys, batch.keys)) for batch in batches
    ]
    usage_counts = np.zeros(len(keys))
    for indices, batch in zip(param_indices, batches):
        usage_counts[indices] += batch.uses

    state = cells.fill(keys, _init_params(keys, settings))
    squared_errors = np.zeros((len(epochs), state.shape[1]))
    for epoch in range(len(epochs)):
        for batch_idx in rng.permutation(len(batches)):
            batch_state = np.asfortranarray(
                state.take(param_indices[batch_idx], axis=0)
            )
            squared_errors[epoch, 0] += _adagrad_step(
                batches[batch_idx], labels[batch_idx], batch_state, settings
            )
            state[param_indices[batch_idx]] = batch_state

    # Append squared errors under negative keys so the same weighted average yields each epoch's MSE.
    keys = np.concatenate([keys, -1 - np.array(epochs)])
    values = np.vstack([state * usage_counts[:, np.newaxis], squared_errors])
    usage_counts = np.concatenate([usage_counts, np.full(len(epochs), lines.num_rows)])
    return pa.record_batch(
        [keys, usage_counts, *values.T],
        names=["key", "uses", *_param_columns(state.shape[1])],
    )


class _Trainer:
    """Holds and updates model parameters during training. For a stored table, only the latest version is retained."""

    def __init__(
        self, shards: ShardedExamples, settings: FFMSettings, stack: ExitStack
    ):
        self.shards = shards
        self.settings = settings
        self.storage = stack
        self.cells: ParameterTable | DataFrame = ParameterTable(
            np.empty(0, np.int64), np.empty((0, 2 * settings.n_factors))
        )
        use_snapshots = shards.model_is_small and not shards.fetch_every_wave
        self.relay = (
            ParameterSnapshotStore(shards.rows, shards.layout, self.cells, stack)
            if use_snapshots
            else None
        )

    def final_cells(self) -> ParameterTable | DataFrame:
        """Return the parameters in a form that remains valid after temporary training storage is cleaned up."""
        if self.relay:
            return self.relay.fetch()
        return (
            self.cells
            if self.shards.model_is_small
            else materialize(self.cells, "cells")
        )

    def _keep_in_memory(self, updates_df: DataFrame) -> list[tuple[int, float]]:
        keys, vectors = _collect_params(updates_df)
        self.cells = self.cells.updated(
            ParameterTable(keys[keys >= 0], vectors[keys >= 0])
        )
        return list(zip(keys[keys < 0].tolist(), vectors[keys < 0, 0]))

    def _keep_in_storage(self, updates_df: DataFrame) -> list[tuple[int, float]]:
        if isinstance(self.cells, DataFrame):
            merged_cols = [
                F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                for name in updates_df.columns[1:]
            ]
            updates_df = (
                updates_df.alias("new")
                .join(self.cells.alias("old"), "key", "full")
                .select("key", *merged_cols)
            )
        with self.storage.pop_all():
            tmp_dir = self.storage.enter_context(
                temporary_dir(updates_df.sparkSession, "cells")
            )
            stored_df = write_table(updates_df, f"{tmp_dir}/cells")
        self.cells = stored_df.filter("key >= 0")
        return stored_df.filter("key < 0").select("key", "c0").collect()

    def _train_wave(self, wave: int, epochs: range) -> dict[int, float]:
        """Train a wave's shards in parallel and average their parameters. Return each epoch's mean squared error."""
        settings = self.settings
        param_cols = _param_columns(2 * self.settings.n_factors)

        def train_shards(
            batches: Iterable[pa.RecordBatch], params: ParameterTable
        ) -> Iterator[pa.RecordBatch]:
            return (
                _train_shard(shard_rows, params, settings, epochs)
                for shard_rows in concat_shard_batches(batches)
            )

        schema = StructType.fromDDL(
            ", ".join(
                ["key bigint", *(f"{name} double" for name in ["uses", *param_cols])]
            )
        )
        weighted_means = [
            F.expr(f"sum({name}) / sum(uses) AS {name}") for name in param_cols
        ]
        if self.relay:
            errors = self.relay.keep(
                self.relay.run(wave, train_shards, schema)
                .groupBy("key")
                .agg(*weighted_means)
            )
            return {-1 - key: mse for key, mse in errors}

        shard_ids = self.shards.layout.shards_of(wave)
        wave_df = self.shards.rows.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        )
        shared_params = _shared(wave_df.sparkSession, self.cells)
        upsert_params = (
            self._keep_in_memory
            if self.shards.model_is_small
            else self._keep_in_storage
        )
        try:
            errors = upsert_params(
                _run_kernel(wave_df, shared_params, train_shards, schema)
                .groupBy("key")
                .agg(*weighted_means)
            )
        finally:
            if isinstance(shared_params, Broadcast):
                shared_params.destroy()
        return {-1 - key: mse for key, mse in errors}

    def train(self, epochs: range) -> MetricsByStep:
        """Train each wave in turn and return the RMSE per epoch. Waves are equal in size, so their MSEs get equal weight."""
        wave_errors = list(
            filter(
                None,
                (
                    self._train_wave(wave, epochs)
                    for wave in range(self.shards.layout.n_waves)
                ),
            )
        )
        return {
            epoch: {
                "rmse": math.sqrt(np.mean([errors[epoch] for errors in wave_errors]))
            }
            for epoch in epochs
            if wave_errors
        }


def fit_shards(
    shards: ShardedExamples,
    settings: FFMSettings,
    on_metrics: Callable[[MetricsByStep], None] | None = None,
) -> FFMModel:
    """Train on the output of ``sharded_lines``, or a subset of its rows, reporting per-epoch RMSE to ``on_metrics``."""
    with ExitStack() as stack:
        trainer, rmse = _Trainer(shards, settings, stack), math.inf
        for start_epoch in range(0, settings.epochs, settings.sync_every):
            epochs = range(
                start_epoch, min(start_epoch + settings.sync_every, settings.epochs)
            )
            metrics = trainer.train(epochs)
            if on_metrics:
                on_metrics(metrics)
            previous_rmse, rmse = rmse, metrics[epochs[-1]]["rmse"] if metrics else 0.0
            if settings.tolerance and rmse >= (1 - settings.tolerance) * previous_rmse:
                logger.warning(
                    "the error has settled at %g after %d of %d epochs",
                    rmse,
                    epochs.stop,
                    settings.epochs,
                )
                break
        params = trainer.final_cells()
    return FFMModel(params, settings.n_factors, epochs.stop, ROW_SCALE_THRESHOLD)


def fit_ffm(
    examples: DataFrame,
    settings: FFMSettings = FFMSettings(),
    on_metrics: Callable[[MetricsByStep], None] | None = None,
) -> FFMModel:
    """Train an FFM on rows with ``key`` and ``label`` columns."""
    with sharded_lines(
        examples.select("key", "label", *ENTRY_COLUMNS), settings
    ) as shards:
        return fit_shards(shards, settings, on_metrics)


def _params_to_df(spark: SparkSession, model: FFMModel) -> DataFrame:
    if isinstance(model.cells, DataFrame):
        return model.cells
    param_cols = _param_columns(model.n_factors)
    return spark.createDataFrame(
        pa.table(
            {"key": model.cells.keys, **dict(zip(param_cols, model.cells.vectors.T))}
        )
    )


def save_ffm(store: ModelStore, model: FFMModel) -> ModelCheckpoint:
    """Save the bias as ``w0[0, 0]``, weights as ``w[index, 0]`` and factors as ``v[index, n * field + k]``."""
    exploded_df = _params_to_df(store.spark, model).selectExpr(
        f"key div {KEY_BASE} - 1 AS index",
        f"key % {KEY_BASE} - 1 AS field",
        f"posexplode(array({', '.join(_param_columns(model.n_factors))})) AS (factor, weight)",
    )
    weights_df = (
        exploded_df.filter("weight != 0")
        .withColumn("place", F.expr(f"greatest(field, 0) * {model.n_factors} + factor"))
        .selectExpr(
            f"CASE WHEN index < 0 THEN 'w0' WHEN field < 0 THEN 'w' WHEN place < {_PAGE_STRIDE} THEN 'v' "
            f"ELSE concat('v.', place div {_PAGE_STRIDE}) END AS tensor",
            "int(greatest(index, 0)) AS row_no",
            f"int(place % {_PAGE_STRIDE}) AS col_no",
            "weight",
        )
    )
    row_scale_df = create_dataframe(
        store.spark, [("line_scale", 0, 0, model.line_scale)], CELL_SCHEMA
    )
    return store.save(FFM, model.epochs, weights=weights_df.union(row_scale_df))


def load_ffm(
    store: ModelStore, checkpoint: ModelCheckpoint, n_factors: int = N_FACTORS
) -> FFMModel:
    """Load a model saved by ``save_ffm``. Entries outside the model's tensors are ignored."""
    is_factor = "(tensor RLIKE r'\\Av(\\.[0-9]{1,4})?\\z')"
    weights_df = (
        store.weights()
        .filter(f"save_id = {checkpoint.save_id} AND row_no >= 0 AND col_no >= 0")
        .filter(
            f"{is_factor} OR (col_no = 0 AND (tensor = 'w' OR (tensor = 'w0' AND row_no = 0)))"
        )
        .withColumn(
            "place",
            F.expr(
                f"if(tensor LIKE 'v.%', bigint(substring(tensor, 3)), 0L) * {_PAGE_STRIDE} + col_no"
            ),
        )
        .selectExpr(
            f"if(tensor = 'w0', {BIAS_KEY}, (row_no + 1L) * {KEY_BASE})"
            f" + if({is_factor}, place div {n_factors} + 1, 0) AS key",
            f"place % {n_factors} AS factor",
            "weight",
        )
    )
    param_cols = _param_columns(n_factors)
    pivot_exprs = [
        F.expr(f"sum(if(factor = {i}, weight, 0D)) AS {name}")
        for i, name in enumerate(param_cols)
    ]
    params = weights_df.groupBy("key").agg(*pivot_exprs)
    is_small = weights_df.count() * (n_factors + 1) <= MAX_BROADCAST_NUMBERS
    row_scale = store.load_tensor(checkpoint, "line_scale", (1, 1)).item()
    params = _collect_params(params) if is_small else materialize(params, "cells")
    return FFMModel(params, n_factors, checkpoint.step, row_scale or math.inf)
