"""Resumable training state, with support for saving and restoring checkpoints."""

from dataclasses import astuple, dataclass, replace

import numpy as np

from fitloom.models.network import Architecture, Network
from fitloom.models.settings import OPTIMIZER_MOMENTS, TrainingSettings
from fitloom.sources.model_store import ModelInput, ModelStore, ModelCheckpoint, Tensors


@dataclass(frozen=True)
class TrainingState:
    """A network's parameters, optimizer state and training progress.

    vectors: model parameters in the first row and optimizer moments in the remaining rows.
    scaling: optional two-row array holding the offset and divisor of each input. If set, the
        parameters apply to the scaled inputs.
    step: total training steps completed across all runs.
    done: steps completed in the current run.
    n_trained: number of rows trained on in completed runs.
    first_step: the step at which the parameters were initialized.
    run_length: for a restored state, the planned number of steps in the checkpointed run.
    """

    architecture: Architecture
    vectors: np.ndarray
    inputs: tuple[ModelInput, ...] | None = None
    scaling: np.ndarray | None = None
    step: int = 0
    done: int = 0
    n_trained: int = 0
    first_step: int = 0
    run_length: int = 0

    @classmethod
    def of(
        cls, network: Network, settings: TrainingSettings, step: int = 0
    ) -> "TrainingState":
        """Create a run's initial state from the network's parameters, with optimizer moments set to 0."""
        vectors = np.zeros(
            (1 + len(OPTIMIZER_MOMENTS[settings.rule]), len(network.parameters))
        )
        vectors[0] = network.parameters
        return cls(network.architecture, vectors, network.inputs, step=step)

    @classmethod
    def restore(
        cls,
        store: ModelStore,
        checkpoint: ModelCheckpoint,
        architecture: Architecture,
        settings: TrainingSettings,
    ) -> "TrainingState":
        """Load the state from a checkpoint. A weights-only checkpoint starts a new run from those weights."""
        prefixes = ["", *(f"{moment}." for moment in OPTIMIZER_MOMENTS[settings.rule])]
        shapes = {
            prefix + name: shape
            for prefix in prefixes
            for name, shape in architecture.shapes.items()
        }
        shapes |= {"scaling": (2, architecture.widths[0]), "progress": (1, 3)}
        tensors = store.load_tensors({checkpoint.save_id: shapes})[checkpoint.save_id]

        scaling = tensors["scaling"] if tensors["scaling"].any() else None
        if scaling is not None:
            tensors["b1"] += scaling[0] @ tensors["w1"]
            tensors["w1"] *= scaling[1][:, np.newaxis]
        vectors = np.stack(
            [architecture.vector(tensors, prefix) for prefix in prefixes]
        )
        completed_steps, n_trained, run_length = map(int, tensors["progress"][0])
        inputs = (
            checkpoint.inputs
            if len(checkpoint.inputs) == architecture.widths[0]
            else None
        )
        return cls(
            architecture,
            vectors,
            inputs,
            scaling,
            checkpoint.step,
            completed_steps,
            n_trained,
            run_length=run_length,
        )

    def resumed(self) -> "TrainingState":
        """Return the state to resume from, resetting moments and run progress if the checkpointed run finished."""
        if self.done < self.run_length:
            return self
        return replace(
            self,
            vectors=np.vstack([self.vectors[0], np.zeros_like(self.vectors[1:])]),
            done=0,
        )

    def save(
        self,
        store: ModelStore,
        model_name: str,
        settings: TrainingSettings,
        extra_tensors: Tensors | None = None,
    ) -> ModelCheckpoint:
        """Checkpoint the model with its architecture, optimizer moments, scaling, progress and any extra tensors."""
        tensors = {
            **self.architecture.tensors(self.network().parameters),
            **(extra_tensors or {}),
        }
        for moment, vector in zip(OPTIMIZER_MOMENTS[settings.rule], self.vectors[1:]):
            tensors |= {
                f"{moment}.{name}": tensor
                for name, tensor in self.architecture.tensors(vector).items()
            }
        tensors["progress"] = np.array(
            [[self.done, self.n_trained, settings.length]], dtype=float
        )
        if self.scaling is not None:
            tensors["scaling"] = self.scaling
        return store.save(
            model_name,
            self.step,
            weights=tensors,
            inputs=self.inputs,
            shape=astuple(self.architecture),
        )

    def network(self) -> Network:
        """Return the current network, with any input scaling folded into its first layer."""
        parameters = self.vectors[0].astype(np.float64)
        if self.scaling is not None:
            weights, biases = self.architecture.layers(parameters)[0]
            weights /= self.scaling[1][:, np.newaxis]
            biases -= self.scaling[0] @ weights
        return Network(self.architecture, parameters, self.inputs)

    def advanced(self, vectors: np.ndarray, n_steps: int) -> "TrainingState":
        """Return a copy with the updated vectors and the step counters advanced by ``n_steps``."""
        return replace(
            self, vectors=vectors, step=self.step + n_steps, done=self.done + n_steps
        )
