"""Test training against brute-force references and synthetic signals, and saved models against trained ones."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest

from barcast.models import arrays, store
from barcast.models.network import compute_activations
from barcast.models.network_training import backpropagate, get_layer_views
from barcast.models.symbol_models import predict_per_symbol
from barcast.operators.dataset import train_rows
from barcast.sources.scratch import checkpoint_rows
from tests.support import table, values, week

FEATURE_NAMES = ("strong", "weak", "noise", "flat")
SCHEMA = "symbol string, ts date, split string, label double, " + ", ".join(
    f"{name} double" for name in FEATURE_NAMES
)

_RNG = np.random.default_rng(3)
INPUTS = np.column_stack([_RNG.integers(0, 12, (3000, 3)), np.full(3000, 0.1)])
LABELS = (
    100 + 5 * INPUTS[:, 0] + 0.2 * (INPUTS[:, 1] - 6) ** 2 + _RNG.normal(0, 0.3, 3000)
)
IS_TRAIN = np.arange(3000) < 2400


def make_example_rows(inputs=INPUTS, labels=LABELS):
    splits = np.where(IS_TRAIN, "train", "test").tolist()
    return [
        (f"S{n % 3}", week(n), splits[n], labels[n], *inputs[n])
        for n in range(len(labels))
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return checkpoint_rows(table(spark, SCHEMA, make_example_rows()))


def fit_reference_tree(inputs, residuals, depth, error_reductions):
    """Fit an exact greedy tree with an L2 penalty of 1 and return each row's leaf value.

    Each split's reduction in squared error is appended to `error_reductions`.
    """

    def score(node_residuals):
        return node_residuals.sum() ** 2 / (len(node_residuals) + 1)

    left_masks = (
        [column <= value for column in inputs.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    gains = [
        score(residuals[left]) + score(residuals[~left]) - score(residuals)
        for left in left_masks
    ]
    fitted = np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    if gains and max(gains) > 1e-6:
        child_masks = left_masks[np.argmax(gains)], ~left_masks[np.argmax(gains)]
        error_reductions.append(
            len(residuals) * residuals.var()
            - sum(mask.sum() * residuals[mask].var() for mask in child_masks)
        )
        for mask in child_masks:
            fitted[mask] = fit_reference_tree(
                inputs[mask], residuals[mask], depth - 1, error_reductions
            )
    return fitted


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = (3, 4, 2, 1)
    weights = rng.normal(size=29)
    gradient = np.empty(29)
    inputs = rng.normal(size=(5, 3))
    labels = rng.normal(size=(5, 1))
    backpropagate(
        get_layer_views(weights, sizes),
        inputs,
        labels,
        get_layer_views(gradient, sizes),
    )

    def loss(flat_weights):
        return np.mean(
            (
                compute_activations(get_layer_views(flat_weights, sizes), inputs)[-1]
                - labels
            )
            ** 2
        )

    numeric_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(29)
    ]
    np.testing.assert_allclose(gradient, numeric_gradient, atol=1e-6)


def test_tree_sum_aggregates_vectors_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(arrays, "FAN_IN", 2)
    vectors_df = spark.range(0, 7, 1, 7).selectExpr("array(double(id), 1D) AS vector")
    assert arrays.tree_sum_vectors(vectors_df, 7).tolist() == [21, 7]


def test_per_symbol_forest_uses_only_its_own_training_rows(spark, examples):
    def collect_predictions(df):
        return (
            predict_per_symbol(df, FEATURE_NAMES)
            .toPandas()
            .sort_values(["ts", "symbol"], ignore_index=True)
        )

    is_s0_train = IS_TRAIN & (np.arange(3000) % 3 == 0)
    perturbed_rows = make_example_rows(
        np.where(is_s0_train[:, None], INPUTS, -INPUTS),
        np.where(is_s0_train, LABELS, 0),
    )
    before = collect_predictions(examples)
    after = collect_predictions(
        table(
            spark, SCHEMA, [*perturbed_rows, ("new", week(3000), "test", 1, 1, 1, 1, 1)]
        )
    )
    np.testing.assert_array_equal(
        after["prediction"][:3000][is_s0_train], before["prediction"][is_s0_train]
    )
    assert np.isnan(after["prediction"][3000])
    assert before["prediction"].between(LABELS.min(), LABELS.max()).all()
    assert (before["prediction"] - before["label"])[
        ~IS_TRAIN
    ].std() < 0.3 * LABELS.std()
