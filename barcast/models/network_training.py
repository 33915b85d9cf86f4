"""Data-parallel training of the network by model averaging (Zinkevich et al., 2010).

Each worker has its own copy of the weights and runs mini-batch RMSprop on its own shard. At a fixed interval the
copies are averaged, weighted by row count, and all workers resume from the average. Tasks return only weights.

A single mini-batch is too small to amortise NumPy's call overhead, so steps are vectorised across a task's workers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from barcast.functions.numeric import double_array
from barcast.models.arrays import VECTOR_SCHEMA, tree_sum_vectors, to_matrix, vector_row
from barcast.models.network import SELU_ALPHA, SELU_SCALE, Layer, Network, predict_all
from barcast.models.training_set import TrainingSet
from barcast.operators.statistics import Scaling
from barcast.sources.scratch import cached, checkpoint_rows

# Keeps RMSprop from dividing by zero for a weight whose gradient has always been zero.
_MIN_MEAN_SQUARE = 1e-14

# A worker's steps run sequentially, so capping its rows caps the number of steps per epoch.
MAX_WORKER_ROWS = 4_096

# RMSprop updates this many weights at a time, so that they stay in the CPU cache for the whole update.
_WEIGHTS_PER_GROUP = 32_768

# Maximum number of workers per vectorised step. More would evict each other's weights from the CPU cache.
_WORKERS_PER_GROUP = 48


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for network training.

    Worker weights are averaged every `epochs_per_average` epochs. Higher values need fewer Spark jobs but let the
    workers diverge further.
    """

    hidden: tuple[int, ...] = (64, 32, 16, 8)
    epochs: int = 164
    batch_size: int = 8
    learning_rate: float = 0.001
    decay: float = 0.9
    epochs_per_average: int = 4
    seed: int = 7


def train_network(
    training: TrainingSet,
    features: Sequence[str],
    settings: NetworkSettings = NetworkSettings(),
) -> list[Network]:
    """Train the network and return a snapshot per epoch; the last one is the final model.

    Inputs and label are standardised for training, which makes the learning rate independent of the
    price level. The label's scale is folded back into the output layer.
    """
    packed_df = training.spread((*features, "label"))
    stats = Scaling.standard(training.rows, (*features, "label"))
    # Round to single precision to remove noise from the order in which tasks summed their moments.
    scaling = replace(
        stats,
        center=_round_to_float32(stats.center),
        spread=_round_to_float32(stats.spread),
    )
    layer_sizes = (len(features), *settings.hidden, 1)
    num_tasks = training.tasks_in_waves()
    weights = _init_weights(layer_sizes, np.random.default_rng(settings.seed))
    mean_square, history = np.zeros_like(weights), []
    with cached(
        checkpoint_rows(_distribute_shards(packed_df, scaling, num_tasks))
    ) as shards_df:
        for epochs in batched(range(settings.epochs), settings.epochs_per_average):
            train_fn = _make_training_task(
                weights, mean_square, epochs, layer_sizes, settings
            )
            averaged = (
                tree_sum_vectors(
                    shards_df.mapInArrow(train_fn, VECTOR_SCHEMA), num_tasks
                )
                / training.count
            )
            mean_square, *snapshots = averaged.reshape(-1, len(weights))
            weights = snapshots[-1]
            history += _build_networks(snapshots, layer_sizes, scaling)
    return history


def train_in_task(
    datasets: Sequence[tuple[np.ndarray, np.ndarray]],
    features: Sequence[str],
    settings: NetworkSettings,
) -> Iterator[list[Network]]:
    """Train a network on each symbol's dataset like `train_network`, but with one worker each and no averaging."""
    matrices = [np.column_stack(dataset) for dataset in datasets]
    scalings = []
    for rows in matrices:
        stddevs = np.where(np.ptp(rows, axis=0) > 0, rows.std(axis=0), 0.0)
        scalings.append(
            Scaling((*features, "label"), tuple(rows.mean(axis=0)), tuple(stddevs), 0.0)
        )
    layer_sizes = (len(features), *settings.hidden, 1)
    weights = _init_weights(layer_sizes, np.random.default_rng(settings.seed))
    shards = list(map(_standardise, matrices, scalings))
    results = _train_workers(
        shards,
        weights,
        np.zeros_like(weights),
        range(settings.epochs),
        layer_sizes,
        settings,
    )
    return (
        _build_networks(result[1:], layer_sizes, scaling)
        for result, scaling in zip(results, scalings)
    )


def compute_epoch_losses(examples: DataFrame, history: Sequence[Network]) -> DataFrame:
    """Compute the train and test mean squared error of each epoch's network in a single pass."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, labels = to_matrix(batch["features"]), batch["label"].to_numpy()
            is_test = batch["is_test"].to_numpy(zero_copy_only=False)
            errors = np.array(
                [
                    np.bincount(is_test, (pred - labels) ** 2, 2)
                    for pred in predict_all(history, values)
                ]
            )
            counts = np.tile(np.bincount(is_test, minlength=2), (len(history), 1))
            yield pa.record_batch(
                [np.arange(1, len(history) + 1), *counts.T, *errors.T],
                names=list(fields),
            )

    fields = {
        "epoch": "bigint",
        "train": "bigint",
        "test": "bigint",
        "train_error": "double",
        "test_error": "double",
    }
    features = double_array(history[0].features).alias("features")
    return (
        examples.select(features, "label", (col("split") == "test").alias("is_test"))
        .mapInArrow(
            sum_squared_errors,
            ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
        )
        .groupBy(col("epoch").cast("int").alias("epoch"))
        .agg(
            F.sum("train").alias("train_rows"),
            F.sum("test").alias("test_rows"),
            try_divide(F.sum("train_error"), F.sum("train")).alias("train_mse"),
            try_divide(F.sum("test_error"), F.sum("test")).alias("test_mse"),
        )
    )


def get_layer_views(params: np.ndarray, layer_sizes: Sequence[int]) -> list[Layer]:
    """Split the last axis of `params` into per-layer weight and bias views. Writing to them modifies `params`."""
    layers, start = [], 0
    for inputs, units in pairwise(layer_sizes):
        end = start + (inputs + 1) * units
        block = params[..., start:end].reshape(*params.shape[:-1], inputs + 1, units)
        layers.append((block[..., :-1, :], block[..., -1, :]))
        start = end
    return layers


class _ForwardBackwardPass:
    """Forward and backward passes through `layers` for a fixed batch shape.

    Buffers, views and constants are preallocated, as creating them per batch would cost as much as the arithmetic.
    """

    def __init__(self, layers: Sequence[Layer], batch_shape: tuple[int, ...]):
        dtype = layers[0][0].dtype
        shapes = [(*batch_shape, bias.shape[-1]) for _, bias in layers]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self._whole = [_aligned_zeros(ends[-1], dtype) for _ in range(4)]
        outputs, derivs, errors, zeros = (
            list(map(np.reshape, np.split(buf, ends), shapes)) for buf in self._whole
        )
        *self._hidden, self._last = [
            (weights, bias[..., None, :], *bufs)
            for (weights, bias), *bufs in zip(layers, outputs, errors, zeros)
        ]
        self._back = [
            (w.mT, output.mT, *bufs)
            for (w, _), output, *bufs in zip(layers[1:], outputs, derivs, errors)
        ]
        self._selu = tuple(
            np.array(constant, dtype) for constant in (1, SELU_ALPHA, SELU_SCALE)
        )
        self._steepest = np.array(SELU_SCALE * SELU_ALPHA, dtype)
        self._kink = np.array(self._steepest - SELU_SCALE)

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Compute the outputs for a batch of inputs."""
        one, alpha, scale = self._selu
        for weights, bias, buf, negative, zeros in self._hidden:
            x = np.matmul(x, weights, buf)
            x += bias
            x -= np.minimum(x, zeros, out=negative)
            np.exp(negative, negative)
            negative -= one
            negative *= alpha
            x += negative
            x *= scale
        weights, bias, output, _, _ = self._last
        return np.add(np.matmul(x, weights, output), bias, output)

    def backward(
        self, inputs: np.ndarray, error: np.ndarray, into: Sequence[Layer]
    ) -> None:
        """Write parameter gradients to `into`, given the output gradient `error`. Call `forward(inputs)` first."""
        outputs, derivs, corrections, zeros = self._whole
        # SELU's derivative is linear in a negative activation, and drops to a constant at zero.
        np.minimum(outputs, zeros, out=derivs)
        derivs += self._steepest
        derivs -= np.multiply(outputs > zeros, self._kink, corrections)
        for (weights, output, deriv, error_buf), (weight_grad, bias_grad) in zip(
            self._back[::-1], into[::-1]
        ):
            np.matmul(output, error, weight_grad)
            np.add.reduce(error, -2, out=bias_grad)
            error = np.matmul(error, weights, error_buf)
            error *= deriv
        weight_grad, bias_grad = into[0]
        np.matmul(inputs.mT, error, weight_grad)
        np.add.reduce(error, -2, out=bias_grad)


def backpropagate(
    layers: Sequence[Layer],
    inputs: np.ndarray,
    labels: np.ndarray,
    into: Sequence[Layer],
    passes: _ForwardBackwardPass | None = None,
) -> None:
    """Write the gradient of a batch's mean squared error to `into`, which has the same shapes as `layers`.

    If all arguments have an extra leading axis, each network along it gets the gradient of its own batch.
    """
    passes = passes or _ForwardBackwardPass(layers, labels.shape[:-1])
    passes.backward(
        inputs, (passes.forward(inputs) - labels) * (2 / labels.shape[-2]), into
    )


def _aligned_zeros(size: int, kind: np.dtype = np.dtype(np.float32)) -> np.ndarray:
    """Allocate a zeroed array aligned to 64 bytes, so that SIMD instructions do not straddle cache lines."""
    buf = np.zeros(size * kind.itemsize + 64, np.uint8)
    return np.frombuffer(buf, kind, size, -buf.ctypes.data % 64)


def _round_to_float32(values: Sequence[float]) -> tuple[float, ...]:
    return tuple(np.float32(values).tolist())


def _standardise(rows: np.ndarray, scaling: Scaling) -> np.ndarray:
    return (
        (rows - scaling.center) / [scale or np.inf for scale in scaling.spread]
    ).astype(np.float32)


def _split_into_shards(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / MAX_WORKER_ROWS))


def _distribute_shards(
    spread: DataFrame, scaling: Scaling, num_tasks: int
) -> DataFrame:
    """Pack each worker's standardised shard into one row and repartition. Shards do not depend on `num_tasks`."""

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := [
            _standardise(to_matrix(batch["features"]), scaling) for batch in batches
        ]:
            partition_id = TaskContext.get().partitionId()
            shards = _split_into_shards(np.concatenate(blocks))
            for shard_idx, shard in enumerate(shards, start=partition_id * len(shards)):
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "turn": [shard_idx],
                        "rows": [shard.tobytes()],
                    }
                )

    df = spread.mapInArrow(pack_shards, "part bigint, turn bigint, rows binary")
    return (
        df.repartitionById(num_tasks, col("turn").cast("int"))
        .sortWithinPartitions("part", "turn")
        .select("rows")
    )


def _init_weights(layer_sizes: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Return a flat parameter vector with Glorot-uniform weights and zero biases."""
    params = np.zeros(
        sum((inputs + 1) * units for inputs, units in pairwise(layer_sizes))
    )
    for weights, _ in get_layer_views(params, layer_sizes):
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(weights.shape))
    return params


class _WorkerGroup:
    """A group of workers trained in lockstep on mini-batches of `batch_size` rows.

    Each worker has one row of `weights` and of `mean_square`, which are updated in place.
    """

    def __init__(
        self,
        weights: np.ndarray,
        mean_square: np.ndarray,
        gradient: np.ndarray,
        sizes: Sequence[int],
        batch_size: int,
    ):
        self.weights, self.mean_square, gradient = (
            weights,
            mean_square,
            gradient[: len(weights)],
        )
        self._layers = get_layer_views(weights, sizes)
        self._slopes = get_layer_views(gradient, sizes)
        self._passes = _ForwardBackwardPass(self._layers, (len(weights), batch_size))
        buf = _aligned_zeros(_WEIGHTS_PER_GROUP)
        starts = range(_WEIGHTS_PER_GROUP, weights.size, _WEIGHTS_PER_GROUP)
        groups = zip(
            *(
                np.split(array.reshape(-1), starts)
                for array in (weights, mean_square, gradient)
            )
        )
        self._groups = [(*group, buf[: len(group[0])]) for group in groups]

    def step(self, batches: np.ndarray, settings: NetworkSettings) -> None:
        """Apply one RMSprop update."""
        backpropagate(
            self._layers,
            batches[..., :-1],
            batches[..., -1:],
            self._slopes,
            self._passes,
        )
        for weights, mean_square, gradient, update in self._groups:
            np.square(gradient, update)
            update += _MIN_MEAN_SQUARE
            update -= mean_square
            update *= 1 - settings.decay
            mean_square += update
            np.divide(gradient, np.sqrt(mean_square, update), update)
            update *= settings.learning_rate
            weights -= update


def _train_workers(
    shards: Sequence[np.ndarray],
    weights: np.ndarray,
    mean_square: np.ndarray,
    epochs: Sequence[int],
    layer_sizes: Sequence[int],
    settings: NetworkSettings,
) -> np.ndarray:
    """Train one worker per shard and return, for each, its RMSprop state followed by its weights after each epoch.

    An epoch visits every row once. Workers process their full batches in lockstep, then their final partial batches.
    """
    longest_first = np.argsort([-len(shard) for shard in shards])
    lengths = [len(shards[worker]) for worker in longest_first]
    batch_size = settings.batch_size
    full_batches, remainders = np.divmod(lengths, batch_size)
    state = [
        _aligned_zeros(len(shards) * len(weights)).reshape(len(shards), -1)
        for _ in range(3)
    ]
    state[0][:], state[1][:] = weights, mean_square
    weights, mean_square, gradient = state
    active_counts = (
        (full_batches > np.arange(full_batches[0])[:, None]).sum(axis=1).tolist()
    )
    groups = {
        n: _WorkerGroup(weights[:n], mean_square[:n], gradient, layer_sizes, batch_size)
        for n in set(active_counts)
    }
    shuffled = np.empty((len(shards), lengths[0], layer_sizes[0] + 1), np.float32)
    results = np.empty((len(shards), 1 + len(epochs), weights.shape[1]), np.float32)
    for snapshot_idx, epoch in enumerate(epochs, start=1):
        orders = {
            length: np.random.default_rng([settings.seed, epoch]).permutation(length)
            for length in set(lengths)
        }
        for rows, worker, length in zip(shuffled, longest_first, lengths):
            shards[worker].take(orders[length], axis=0, out=rows[:length], mode="clip")
        for step, count in enumerate(active_counts):
            groups[count].step(
                shuffled[:count, step * batch_size : (step + 1) * batch_size], settings
            )
        for remainder in set(remainders.tolist()) - {0}:
            (idx,) = np.nonzero(remainders == remainder)
            group = _WorkerGroup(
                weights[idx], mean_square[idx], gradient, layer_sizes, remainder
            )
            group.step(
                shuffled[
                    idx[:, None],
                    full_batches[idx, None] * batch_size + np.arange(remainder),
                ],
                settings,
            )
            weights[idx], mean_square[idx] = group.weights, group.mean_square
        results[longest_first, snapshot_idx] = weights
    results[longest_first, 0] = mean_square
    return results


def _make_training_task(
    weights: np.ndarray,
    mean_square: np.ndarray,
    epochs: Sequence[int],
    sizes: Sequence[int],
    settings: NetworkSettings,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that sums a partition's `_train_workers` results, weighted by shard row count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.frombuffer(block.as_buffer(), np.float32)
            for batch in batches
            for block in batch["rows"]
        )
        if shards := [
            shard
            for block in blocks
            for shard in _split_into_shards(block.reshape(-1, sizes[0] + 1))
        ]:
            groups = batched(
                shards,
                math.ceil(len(shards) / math.ceil(len(shards) / _WORKERS_PER_GROUP)),
            )
            results = (
                result
                for group in groups
                for result in _train_workers(
                    group, weights, mean_square, epochs, sizes, settings
                )
            )
            yield vector_row(
                sum(
                    result.astype(float).ravel() * len(shard)
                    for result, shard in zip(results, shards)
                )
            )

    return train_partition


def _build_networks(
    snapshots: Sequence[np.ndarray], layer_sizes: Sequence[int], scaling: Scaling
) -> list[Network]:
    """Convert each weight snapshot, in standardised units, to a network that maps raw features to prices."""
    layers = get_layer_views(np.array(snapshots, float), layer_sizes)
    center = np.array(scaling.center)
    scale = np.array(scaling.spread)
    (first_weights, _), (last_weights, last_bias) = layers[0], layers[-1]
    is_constant = scale[:-1] == 0
    first_weights[:, is_constant] = 0.0
    last_weights *= scale[-1]
    last_bias[:] = last_bias * scale[-1] + center[-1]
    input_scaling = (
        scaling.features[:-1],
        center[:-1],
        np.where(is_constant, 1.0, scale[:-1]),
    )
    return [
        Network(*input_scaling, epoch_layers)
        for epoch_layers in zip(*(zip(*layer) for layer in layers))
    ]
