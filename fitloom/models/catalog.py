"""Model names and network architectures used by the model store."""

from collections.abc import Sequence
from dataclasses import astuple

from fitloom.datasets import accounts, digits
from fitloom.models.network import Architecture, Network
from fitloom.sources.model_store import ModelStore, ModelCheckpoint

CLAIM_NET = "claim_net"
DIGIT_SOFTMAX = "digit_softmax"
DIGIT_NET = "digit_net"
VALUE_NET = "value_net"
NUMERIC_NET = "numeric_net"
FFM = "ffm"
TREES = "trees"

ARCHITECTURES = {
    DIGIT_SOFTMAX: Architecture(
        (digits.N_PIXELS, digits.N_CLASSES), "sigmoid", "softmax"
    ),
    DIGIT_NET: Architecture(
        (digits.N_PIXELS, 100, 30, digits.N_CLASSES), "sigmoid", "softmax"
    ),
    VALUE_NET: Architecture((accounts.N_FEATURES, 512, 128, 1), "relu", "linear"),
}


def claim_architecture(n_inputs: int) -> Architecture:
    """Return the claim network architecture, whose input size depends on the fitted features."""
    return Architecture((n_inputs, 50, 50, 1), "relu", "sigmoid")


def get_architecture(checkpoint: ModelCheckpoint) -> Architecture:
    """Return the checkpoint's architecture. Externally supplied checkpoints record none and use the model's default."""
    if checkpoint.shape:
        return Architecture(*checkpoint.shape)
    return (
        claim_architecture(len(checkpoint.inputs))
        if checkpoint.model == CLAIM_NET
        else ARCHITECTURES[checkpoint.model]
    )


def load_networks(
    store: ModelStore, checkpoints: Sequence[ModelCheckpoint]
) -> list[Network]:
    """Load networks from checkpoints in a single scan of the store."""
    tensors = store.load_tensors(
        {
            checkpoint.save_id: get_architecture(checkpoint).shapes
            for checkpoint in checkpoints
        }
    )

    def build_network(checkpoint: ModelCheckpoint) -> Network:
        architecture = get_architecture(checkpoint)
        inputs = checkpoint.inputs if checkpoint.model == CLAIM_NET else None
        return Network(
            architecture, architecture.vector(tensors[checkpoint.save_id]), inputs
        )

    return [build_network(checkpoint) for checkpoint in checkpoints]


def save_network(
    store: ModelStore, model: str, step: int, network: Network
) -> ModelCheckpoint:
    """Save a network for inference, without the state needed to resume training."""
    weights = network.architecture.tensors(network.parameters)
    return store.save(
        model, step, weights, inputs=network.inputs, shape=astuple(network.architecture)
    )
