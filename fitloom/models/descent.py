"""Full-batch gradient descent: every update uses the exact gradient over all rows, in double precision.

Results are independent of the cluster and the table's storage layout, up to floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from fitloom.models.network import forward, summed_gradient, loss_stats_and_gradients
from fitloom.models.runs import (
    LearnerSpec,
    TrainingProgress,
    TrainingRun,
    source_width,
    metrics_from_loss_stats,
    iter_learner_inputs,
)
from fitloom.models.settings import apply_update, l2_penalty
from fitloom.models.shards import Arrays, Shards, blocks_in_place
from fitloom.operators.columns import feature_names


def train_full_batch(
    examples: DataFrame, runs: Sequence[TrainingRun]
) -> Iterator[list[TrainingProgress]]:
    """Run full-batch gradient descent, without dropout, until ``steps`` updates are complete.

    Yields every run's progress before each update and after the last, with metrics evaluated at the yielded state.
    """
    features = feature_names(examples)
    learners = LearnerSpec.of_all(runs, features)
    with blocks_in_place(examples, source_width(runs, features)) as shards:
        while True:
            is_finished = runs[0].state.done >= runs[0].settings.steps
            sums = _sum_gradients(
                shards, learners, runs, with_gradients=not is_finished
            )
            progress = []
            for run_idx, run in enumerate(runs):
                metrics = metrics_from_loss_stats(
                    run, sums.get(f"tally {run_idx}", np.zeros(3))
                )
                if run.settings.l2:
                    metrics["penalty"] = l2_penalty(
                        run.state.architecture, run.state.vectors[0], run.settings
                    )
                progress.append(TrainingProgress(run.state, {run.state.step: metrics}))
            yield progress
            if is_finished:
                return
            runs = [
                _apply_gradient_step(
                    run, sums.get(f"gradient {run_idx}"), shards.n_rows
                )
                for run_idx, run in enumerate(runs)
            ]


def _sum_gradients(
    shards: Shards,
    learners: Sequence[LearnerSpec],
    runs: Sequence[TrainingRun],
    with_gradients: bool,
) -> Arrays:
    def compute_block_sums(_: int, block: Arrays, params_by_run: Arrays) -> Arrays:
        sums = {}
        for run_idx, learner, inputs in iter_learner_inputs(
            learners, block, np.float64
        ):
            architecture = learner.architecture
            params = params_by_run[run_idx]
            if with_gradients:
                loss_stats, sums[f"gradient {run_idx}"] = summed_gradient(
                    architecture, params, inputs, block["label"]
                )
            else:
                loss_stats, _ = loss_stats_and_gradients(
                    architecture.output,
                    forward(architecture, params, inputs),
                    block["label"],
                )
            sums[f"tally {run_idx}"] = loss_stats
        return sums

    return shards.total(
        {run_idx: run.state.vectors[0] for run_idx, run in enumerate(runs)},
        compute_block_sums,
    )


def _apply_gradient_step(
    run: TrainingRun, gradient: np.ndarray | None, n_rows: int
) -> TrainingRun:
    vectors = run.state.vectors.copy()
    gradient = np.zeros_like(vectors[0]) if gradient is None else gradient
    apply_update(
        run.state.architecture,
        run.settings,
        vectors,
        gradient,
        max(n_rows, 1),
        run.state.done + 1,
    )
    return run._replace(state=run.state.advanced(vectors, 1))
