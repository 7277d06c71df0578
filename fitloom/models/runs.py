"""Training runs of dense networks, as whole-table ``descent`` and ``minibatch`` training share them.

Examples are dense or sparse rows with a ``label``. Any number of runs can be trained in the same
passes over them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fitloom.models.network import (
    Architecture,
    InputMapper,
    Network,
    SparseMatrix,
    feature_matrix,
)
from fitloom.models.settings import TrainingSettings, init_parameters
from fitloom.models.shards import Arrays
from fitloom.models.state import TrainingState
from fitloom.sources.model_store import ModelInput


class TrainingRun(NamedTuple):
    """One network being trained. With ``held_out`` it never learns from the examples of that ``fold``."""

    state: TrainingState
    settings: TrainingSettings
    held_out: int | None = None


class TrainingProgress(NamedTuple):
    """A run's state after a stretch of training, and the readings of that stretch by step."""

    state: TrainingState
    readings: dict[int, dict[str, float | None]]


def create_run(
    architecture: Architecture,
    settings: TrainingSettings,
    inputs: Sequence[ModelInput] | None = None,
    held_out: int | None = None,
) -> TrainingRun:
    """A run from the settings' start values."""
    network = Network(
        architecture, init_parameters(architecture, settings), inputs and tuple(inputs)
    )
    state = TrainingState.of(network, settings)
    if settings.input_divisor != 1:
        state = replace(
            state,
            scaling=np.outer(
                [0.0, settings.input_divisor], np.ones(architecture.widths[0])
            ),
        )
    return TrainingRun(state, settings, held_out)


@dataclass(frozen=True)
class LearnerSpec:
    """What a task needs to know about a run, apart from its broadcast vectors."""

    architecture: Architecture
    settings: TrainingSettings
    input_map: InputMapper | None
    scaling: np.ndarray | None
    held_out: int | None
    input_group: int

    @classmethod
    def of_all(
        cls, runs: Sequence[TrainingRun], features: Sequence[str] | None
    ) -> list[LearnerSpec]:
        """One learner per run. Runs with the same inputs and scaling get the same ``input_group``."""
        input_maps = {
            inputs: InputMapper(inputs, features)
            for inputs in {run.state.inputs for run in runs} - {None}
        }
        groups, learners = {}, []
        for state, settings, held_out in runs:
            scaling = None if state.scaling is None else state.scaling.tobytes()
            group = groups.setdefault((state.inputs, scaling), len(groups))
            input_map = input_maps.get(state.inputs)
            learners.append(
                cls(
                    state.architecture,
                    settings,
                    input_map,
                    state.scaling,
                    held_out,
                    group,
                )
            )
        return learners

    def rows(self, block: Arrays) -> np.ndarray:
        """The places of the block's rows that this run may learn from."""
        if self.held_out is None:
            return np.arange(len(block["label"]))
        return np.flatnonzero(block["fold"] != self.held_out)

    def inputs(
        self, block: Arrays, precision: type, max_bytes: float = math.inf
    ) -> np.ndarray | SparseMatrix | LazyInputs:
        """The block's rows as the first layer reads them; pending, if they would take more than ``max_bytes``."""
        width = self.architecture.widths[0]
        features = feature_matrix(block, width)
        if isinstance(features, SparseMatrix) and self.scaling is None:
            return features
        if len(features) * width * np.dtype(precision).itemsize > max_bytes:
            return LazyInputs(self, features, precision)
        return self.prepare(features, precision)

    def prepare(
        self, features: np.ndarray | SparseMatrix, precision: type
    ) -> np.ndarray:
        """Widen and scale stored features."""
        inputs = features.dense() if isinstance(features, SparseMatrix) else features
        if self.input_map:
            inputs = self.input_map(inputs)
        inputs = inputs.astype(precision, order="C", copy=self.scaling is not None)
        if self.scaling is not None:
            shift, divisor = self.scaling.astype(precision)
            inputs -= shift
            inputs /= divisor
        return inputs


@dataclass(frozen=True)
class LazyInputs:
    """Stored features that become a learner's inputs only as rows are picked from them."""

    learner: LearnerSpec
    features: np.ndarray | SparseMatrix
    precision: type

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return self.learner.prepare(self.features[rows], self.precision)


def iter_learner_inputs(
    learners: Sequence[LearnerSpec], block: Arrays, precision: type
) -> Iterator[tuple[int, LearnerSpec, np.ndarray | SparseMatrix]]:
    """Each learner's number and inputs; learners that read a block alike share one matrix."""
    by_group = defaultdict(list)
    for number, learner in enumerate(learners):
        by_group[learner.input_group].append(number)
    for numbers in by_group.values():
        inputs = learners[numbers[0]].inputs(block, precision)
        for number in numbers:
            yield number, learners[number], inputs


def group_learners(learners: Sequence[LearnerSpec]) -> list[dict[int, LearnerSpec]]:
    """The learners by number, in groups that hold out the same fold and read a block alike."""
    groups = defaultdict(dict)
    for number, learner in enumerate(learners):
        groups[learner.input_group, learner.held_out][number] = learner
    return list(groups.values())


def source_width(runs: Sequence[TrainingRun], features: Sequence[str] | None) -> int:
    """How many features a stored row has, before any input list widens it."""
    return (
        runs[0].state.architecture.widths[0]
        if runs[0].state.inputs is None
        else len(features)
    )


def metrics_from_loss_stats(
    run: TrainingRun, tally: np.ndarray, n_batches: float = 1
) -> dict[str, float | None]:
    """What is logged for a tally: the loss that the run descends as ``cost``, and a regression's ``mae``."""
    n_rows, loss, absolute_error = map(float, tally)
    readings = {
        "cost": (
            loss / (n_batches if run.settings.summed_loss else n_rows)
            if n_rows
            else None
        )
    }
    if run.state.architecture.output == "linear":
        readings["mae"] = absolute_error / n_rows if n_rows else None
    return readings
