"""Vectorized workers match individually trained ones, and the worker count scales with the row count."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from barcast.models import network_training
from barcast.models.network import Network, predict_all
from barcast.models.network_training import (
    MAX_WORKER_ROWS,
    NetworkSettings,
    train_in_task,
)

SETTINGS = NetworkSettings(hidden=(3,), epochs=3)


def test_vectorized_training_matches_individual_training():
    rng = np.random.default_rng(0)
    datasets = [
        (rng.normal(size=(num_rows, 2)), rng.normal(size=num_rows))
        for num_rows in (3, 27, 16, 1, 19)
    ]
    for dataset, vectorized in zip(
        datasets, train_in_task(datasets, "ab", SETTINGS), strict=True
    ):
        (individual,) = train_in_task([dataset], "ab", SETTINGS)
        np.testing.assert_array_equal(
            vectorized[-1].predict(dataset[0]), individual[-1].predict(dataset[0])
        )


def test_larger_task_takes_no_extra_steps_and_processes_each_row_once(monkeypatch):
    backprop_spy = Mock(wraps=network_training.backpropagate)
    monkeypatch.setattr(network_training, "backpropagate", backprop_spy)
    rows = np.linspace([0, 0], [1, 1], 3 * MAX_WORKER_ROWS, dtype=np.float32)
    training_task = network_training._make_training_task(
        np.ones(2), np.zeros(2), [0], (1, 1), SETTINGS
    )
    list(training_task(iter([pa.record_batch({"rows": [rows.tobytes()]})])))
    labels = np.array([call.args[2] for call in backprop_spy.call_args_list])
    assert labels.shape == (MAX_WORKER_ROWS // 8, 3, 8, 1)
    np.testing.assert_array_equal(np.sort(labels.ravel()), rows[:, 1])


def test_training_step_does_not_copy_weights():
    sizes, rng = (60, 64, 1), np.random.default_rng(0)
    weights = np.tile(
        network_training._init_weights(sizes, rng).astype(np.float32), (30, 1)
    )
    worker_group = network_training._WorkerGroup(
        weights, np.zeros_like(weights), np.zeros_like(weights), sizes, 8
    )
    batches = rng.normal(size=(30, 8, 61)).astype(np.float32)
    initial_weights = weights.copy()
    tracemalloc.start()
    worker_group.step(batches, SETTINGS)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 4
    assert (weights != initial_weights).all()


@pytest.mark.parametrize("hidden", [(), (5, 3)])
@pytest.mark.parametrize("rows", [1, 500])
def test_predict_all_matches_individual_predictions(hidden, rows):
    rng = np.random.default_rng(0)
    datasets = [(rng.normal(size=(20, 2)), rng.normal(size=20)) for _ in range(2)]
    first, second = train_in_task(
        datasets, "ab", NetworkSettings(hidden=hidden, epochs=2)
    )
    inputs = rng.normal(size=(rows, 2))
    expected = [network.predict(inputs) for network in first + second]
    np.testing.assert_allclose(
        list(predict_all(first + second, inputs)), expected, rtol=0, atol=1e-12
    )


def test_worker_group_size_is_capped_without_changing_results(monkeypatch):
    rng, sizes = np.random.default_rng(0), (2, 3, 1)
    weights = network_training._init_weights(sizes, rng)
    shards = rng.normal(size=(100, 11, 3)).astype(np.float32)
    training_args = weights, np.zeros_like(weights), [0, 1], sizes, SETTINGS
    single_group_sum = sum(
        state.astype(float).ravel() * 11
        for state in network_training._train_workers(shards, *training_args)
    )
    backprop_spy = Mock(wraps=network_training.backpropagate)
    monkeypatch.setattr(network_training, "backpropagate", backprop_spy)
    batch = pa.record_batch({"rows": [shard.tobytes() for shard in shards]})
    (result,) = network_training._make_training_task(*training_args)(iter([batch]))
    assert max(len(call.args[2]) for call in backprop_spy.call_args_list) <= 48
    np.testing.assert_array_equal(result["vector"][0].as_py(), single_group_sum)


def test_predict_all_skips_exp_for_positive_preactivations(monkeypatch):
    layers = (np.ones((1, 1)), np.ones(1)), (np.ones((1, 1)), np.zeros(1))
    exp_spy = Mock(wraps=np.exp)
    monkeypatch.setattr(np, "exp", exp_spy)
    list(
        predict_all(
            [Network(("a",), np.zeros(1), np.ones(1), layers)],
            np.array([[-3.0], [2.0], [5.0]]),
        )
    )
    assert sum(call.args[0].size for call in exp_spy.call_args_list) == 1
