"""Ablation feature importance for binary classifiers, measured by masking one feature at a time as missing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_matrix
from fitloom.models.network import InputMapper, Network, forward
from fitloom.operators.columns import SENTINEL, feature_names
from fitloom.operators.metrics import evaluate_all_groups
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import broadcast_arrays

CHUNK_ROWS = 1024
_SUM_COLUMNS = ("n_rows", "n_changed", "base_loss", "loss", "shift")


def _total_log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return np.logaddexp(0, np.where(labels == 1, -logits, logits)).sum()


def ablation_importance(examples: DataFrame, network: Network) -> DataFrame:
    """Return each feature's non-missing count, baseline and ablated mean log loss, and mean probability shift.

    ``examples`` must be dense rows of named, imputed features with a 0/1 ``label``. All features are evaluated
    in a single pass, and only partial sums are shuffled. The means are null if the input is empty.
    """
    features = feature_names(examples)
    architecture = network.architecture
    mapper = InputMapper(network.inputs, features)
    broadcast = broadcast_arrays(
        examples.sparkSession, {"parameters": network.parameters}
    )

    def compute_logits(rows: np.ndarray) -> np.ndarray:
        return forward(architecture, broadcast.value["parameters"], mapper(rows))[:, 0]

    def ablate_features(rows: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        base_logits = compute_logits(rows)
        base_loss = _total_log_loss(base_logits, labels)
        for index in range(len(features)):
            is_present = rows[:, index] != SENTINEL
            ablated_rows = rows[is_present]
            logits = base_logits.copy()
            ablated_rows[:, index] = SENTINEL
            logits[is_present] = compute_logits(ablated_rows)
            probability_shift = (
                np.abs(np.tanh(logits / 2) - np.tanh(base_logits / 2)).sum() / 2
            )
            yield len(rows), len(ablated_rows), base_loss, _total_log_loss(
                logits, labels
            ), probability_shift

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(features), len(_SUM_COLUMNS)))
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                sums += list(
                    ablate_features(
                        to_matrix(chunk["features"], len(features)),
                        chunk["label"].to_numpy(),
                    )
                )
        yield pa.record_batch([features, *sums.T], names=["feature", *_SUM_COLUMNS])

    schema = ", ".join(["feature string", *(f"{name} double" for name in _SUM_COLUMNS)])
    mean_columns = {
        "base_log_loss": "base_loss",
        "log_loss": "loss",
        "mean_shift": "shift",
    }
    metrics = {"n_changed": F.coalesce(F.sum("n_changed").cast("bigint"), F.lit(0))}
    metrics |= {
        name: F.try_divide(F.sum(sum_column), F.sum("n_rows"))
        for name, sum_column in mean_columns.items()
    }
    groups_df = create_dataframe(examples.sparkSession, zip(features), "feature string")
    return evaluate_all_groups(
        examples.select("label", "features").mapInArrow(aggregate_partition, schema),
        groups_df,
        metrics,
    )
