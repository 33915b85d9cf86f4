"""Serialization and inference for a trained dense neural network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SELU activation constants (Klambauer et al., 2017).
SELU_SCALE = 1.0507009873554805
SELU_ALPHA = 1.6732632423543772

# Forward-pass batch sizes, chosen so that the activations fit in the CPU cache.
_GROUP_ROWS, _SHARED_ROWS = 500, 224

Layer = tuple[np.ndarray, np.ndarray]


def compute_activations(
    layers: Sequence[Layer], inputs: np.ndarray
) -> list[np.ndarray]:
    """Run a forward pass and return the inputs followed by each layer's outputs. All layers but the last apply SELU.

    Layers and inputs may have a leading axis that stacks multiple networks.
    """
    activations = [inputs]
    for layer_no, (weights, bias) in enumerate(layers, start=1):
        pre_activation = activations[-1] @ weights
        pre_activation += bias[..., None, :]
        activations.append(
            pre_activation
            if layer_no == len(layers)
            else _selu_in_place(pre_activation)
        )
    return activations


def _selu_in_place(x: np.ndarray) -> np.ndarray:
    negative = np.minimum(x, np.zeros(x.shape, x.dtype))
    x -= negative
    np.exp(negative, out=negative)
    negative -= 1
    negative *= SELU_ALPHA
    x += negative
    x *= SELU_SCALE
    return x


@dataclass(frozen=True)
class Network:
    """A dense network with input scaling. Each layer is a weight matrix of shape (inputs, units) and a bias vector."""

    features: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray
    layers: tuple[Layer, ...]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of a matrix whose columns are `features`."""
        batches = np.split(values, range(_GROUP_ROWS, len(values), _GROUP_ROWS))
        outputs = [
            compute_activations(self.layers, (batch - self.center) / self.spread)[-1]
            for batch in batches
        ]
        return np.concatenate(outputs)[:, 0]

    def to_tables(self) -> tuple[pa.Table, pa.Table]:
        """Serialize the network to the `net_inputs` and `net_units` tables."""
        positions = np.arange(1, len(self.features) + 1)
        inputs = {
            "feature": self.features,
            "input_no": positions,
            "center": self.center,
            "spread": self.spread,
        }
        units = [
            {
                "layer_no": layer_no,
                "unit_no": unit + 1,
                "bias": bias[unit],
                "weights": weights[:, unit].tolist(),
            }
            for layer_no, (weights, bias) in enumerate(self.layers, start=1)
            for unit in range(len(bias))
        ]
        return pa.table(inputs), pa.Table.from_pylist(
            [{"unit_id": n, **unit} for n, unit in enumerate(units)]
        )

    @classmethod
    def from_tables(cls, inputs: pa.Table, units: pa.Table) -> "Network":
        """Load a network from the `net_inputs` and `net_units` tables."""
        if not inputs.num_rows or not units.num_rows:
            raise ValueError("it has no inputs or no units")
        inputs, layers, width = inputs.sort_by("input_no"), [], inputs.num_rows
        for layer_no in sorted(pc.unique(units["layer_no"]).to_pylist()):
            layer = units.filter(pc.field("layer_no") == layer_no).sort_by("unit_no")
            weights = layer["weights"].to_pylist()
            if any(len(unit_weights) != width for unit_weights in weights):
                raise ValueError(
                    f"the units of layer {layer_no} do not have {width} weights each"
                )
            layers.append((np.array(weights).T, layer["bias"].to_numpy()))
            width = layer.num_rows
        if width != 1:
            raise ValueError("its last layer is not a single unit")
        center = inputs["center"].to_numpy()
        spread = inputs["spread"].to_numpy()
        return cls(tuple(inputs["feature"].to_pylist()), center, spread, tuple(layers))


def predict_all(
    networks: Sequence[Network], values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield predictions for each of many networks, such as the per-epoch snapshots of a training run.

    Consecutive networks with the same input scaling reuse the scaled inputs. Activations have one row per unit plus
    a row of ones for the bias, and SELU's constant scale and offset are folded into the next layer's weights.
    """
    for _, group in groupby(
        networks, lambda network: (network.center.tolist(), network.spread.tolist())
    ):
        group = list(group)
        scaled = np.vstack(
            [((values - group[0].center) / group[0].spread).T, np.ones(len(values))]
        )
        padded = np.pad(scaled, [(0, 0), (0, -len(values) % _SHARED_ROWS)])
        batches = padded.reshape(len(scaled), -1, _SHARED_ROWS).swapaxes(0, 1).copy()
        for network in group:
            yield _compute_outputs(network.layers, batches)[: len(values)]


def _compute_outputs(layers: Sequence[Layer], batches: np.ndarray) -> np.ndarray:
    folded_layers = [
        (SELU_SCALE * w, bias - SELU_SCALE * SELU_ALPHA * w.sum(axis=0))
        for w, bias in layers[1:]
    ]
    *hidden_weights, output_weights = (
        np.vstack(layer).T.copy() for layer in [layers[0], *folded_layers]
    )
    buffers = [np.ones((len(weights) + 1, _SHARED_ROWS)) for weights in hidden_weights]
    outputs = np.empty((len(batches), 1, _SHARED_ROWS))
    for activations, output in zip(batches, outputs):
        for weights, buffer in zip(hidden_weights, buffers):
            pre_activation = np.matmul(weights, activations, out=buffer[:-1]).ravel()
            activations = buffer
            # An exponential costs more than a unit's entire dot product, so compute it only for negative values.
            (negative_indices,) = (pre_activation < 0).nonzero()
            exp_values = pre_activation.take(negative_indices)
            np.exp(exp_values, out=exp_values)
            exp_values *= SELU_ALPHA
            pre_activation += SELU_ALPHA
            pre_activation[negative_indices] = exp_values
        np.matmul(output_weights, activations, out=output)
    return outputs.ravel()
