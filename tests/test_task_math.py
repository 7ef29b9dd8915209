"""Tests for executor-side NumPy routines, using brute-force references and synthetic data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidecast.models import lstm, per_series, trees
from tidecast.models.trees import Boosting, Forest
from tidecast.operators.features import FeatureSet


def make_noisy_step_data(n_rows, seed):
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, (n_rows, 3))
    return x, 5.0 * (x[:, 0] > 0) * (x[:, 1] > 0) + x[:, 2] + rng.normal(0, 0.1, n_rows)


def fit(learner, x, y):
    return learner.fit([(x, y)])[0]


def reference_tree_predictions(x, y, depth):
    """Fit a tree by exhaustive split search and return its in-sample predictions."""
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if depth == 0 or not splits:
        return np.full(len(y), y.mean())
    left = min(splits, key=lambda s: y[s].var() * s.sum() + y[~s].var() * (~s).sum())
    fitted = np.empty(len(y))
    for mask in (left, ~left):
        fitted[mask] = reference_tree_predictions(x[mask], y[mask], depth - 1)
    return fitted


@pytest.mark.parametrize("seed", range(5))
def test_boosting_matches_exhaustive_search_with_one_bin_per_value(seed):
    x, y = make_noisy_step_data(50, seed)
    expected = np.full(len(y), y.mean())
    for _ in range(4):
        expected += 0.5 * reference_tree_predictions(x, y - expected, depth=3)
    model = fit(Boosting(n_trees=4, rate=0.5, depth=3, min_leaf=1), x, y)
    np.testing.assert_allclose(model.predict(x), expected)


@pytest.mark.parametrize("depth", [2, 4, None])
def test_forest_tree_matches_exhaustive_search_on_bootstrap_sample(depth):
    x, y = make_noisy_step_data(150, 5)
    idx = np.random.default_rng(42).integers(150, size=150)
    expected = (
        y[idx] if depth is None else reference_tree_predictions(x[idx], y[idx], depth)
    )
    np.testing.assert_allclose(
        fit(Forest(1, max_depth=depth), x, y).predict(x[idx]), expected, 1e-6
    )


def test_boosted_predictions_are_not_clamped():
    model = fit(Boosting(20), *make_noisy_step_data(100, 0))
    assert (model.low, model.high) == (-np.inf, np.inf)


@pytest.mark.parametrize("learner", [Boosting(), Forest(50)])
def test_learners_recover_interaction_on_holdout_and_are_deterministic(learner):
    (x, y), (x_test, y_test) = make_noisy_step_data(1000, 1), make_noisy_step_data(
        300, 2
    )
    predicted = fit(learner, x, y).predict(x_test)
    assert np.abs(predicted - y_test).mean() < 0.15 * y_test.std()
    np.testing.assert_array_equal(predicted, fit(learner, x, y).predict(x_test))


def test_early_stopping_selects_tree_count_with_lowest_validation_error():
    x, y = make_noisy_step_data(200, 3)
    y += np.random.default_rng(0).normal(0, 2, 200)
    n_trees = len(fit(Boosting(500, 0.3, patience=10), x, y).root)
    errors = [
        np.square(
            fit(Boosting(size, 0.3), x[:160], y[:160]).predict(x[160:]) - y[160:]
        ).sum()
        for size in range(n_trees + 11)
    ]
    assert 0 < n_trees < 100 and np.argmin(errors) == n_trees


@pytest.mark.parametrize("learner", [Boosting(30), Boosting(100, 0.3, patience=5)])
def test_batched_fit_matches_individual_fits(learner):
    samples = [make_noisy_step_data(n_rows, n_rows) for n_rows in (2, 300, 41)]
    samples += [(samples[1][0], 1e9 * samples[1][1]), (samples[2][0], np.ones(41))]
    for sample, batched_model in zip(samples, learner.fit(samples)):
        np.testing.assert_equal(tuple(batched_model), tuple(fit(learner, *sample)))


@pytest.mark.parametrize("learner", [Boosting(50), Forest(10)])
def test_splits_are_stable_under_floating_point_noise(learner):
    x, y = (values.round(1) for values in make_noisy_step_data(200, 4))
    rng = np.random.default_rng(0)
    perturbed = [values * rng.choice([1, 1 + 2e-16], values.shape) for values in (x, y)]
    np.testing.assert_array_equal(
        fit(learner, *perturbed).value, fit(learner, x, y).value
    )


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=40))
def test_predictions_stay_near_target_range(values):
    y = np.array(values)
    x = make_noisy_step_data(len(y), 0)[0]
    x_test = 10 * make_noisy_step_data(20, 1)[0]
    forest = fit(Forest(5), x, y).predict(x_test)
    boosted = fit(Boosting(20, 0.5), x, y).predict(x_test)
    assert y.min() <= forest.min() and forest.max() <= y.max()
    assert (
        2 * y.min() - y.max() <= boosted.min()
        and boosted.max() <= 2 * y.max() - y.min()
    )


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(lstm.initialize_weights(0)))
    windows = rng.random((6, 5))
    targets = rng.random(6)

    def loss(params):
        return 0.5 * np.square(lstm.predict(params, windows) - targets).mean()

    deltas = 1e-6 * np.eye(len(weights))
    numeric = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    np.testing.assert_allclose(
        lstm.compute_gradient(weights, windows, targets), numeric, atol=1e-8
    )


def test_untrained_lstm_predicts_last_value():
    windows = np.random.default_rng(0).random((3, 30))
    np.testing.assert_array_equal(
        lstm.predict(lstm.initialize_weights(0), windows), windows[:, -1]
    )


@pytest.mark.parametrize(("n_rows", "nodes_per_tree"), [(30, 1), (50, 3)])
def test_boosted_model_stores_only_reachable_nodes(n_rows, nodes_per_tree):
    model = fit(Boosting(20), *make_noisy_step_data(n_rows, 0))
    assert (len(model.root), len(model.value)) == (20, 20 * nodes_per_tree)


@pytest.fixture
def searches(monkeypatch):
    """Record the node count and NumPy buffer size of each split search."""
    calls = []
    original_search = trees._TreeGrower._best_cells

    def search_spy(grower, histograms, width):
        calls.append((len(histograms), np.getbufsize()))
        return original_search(grower, histograms, width)

    monkeypatch.setattr(trees._TreeGrower, "_best_cells", search_spy)
    return calls


def test_split_search_avoids_buffering_and_restores_buffer_size(searches):
    original_bufsize = np.getbufsize()
    fit(Boosting(2), *make_noisy_step_data(600, 0))
    assert max(size for _, size in searches) < 3 * Boosting().n_bins
    assert np.getbufsize() == original_bufsize


@pytest.mark.parametrize(("n_rows", "n_levels"), [(30, 0), (50, 1)])
def test_trees_stop_at_first_unsplittable_level(searches, n_rows, n_levels):
    fit(Boosting(20), *make_noisy_step_data(n_rows, 0))
    assert [n_nodes for n_nodes, _ in searches] == [1] * 20 * n_levels


def test_histograms_exclude_validation_rows(monkeypatch):
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda x, *args: sizes.append(len(x)) or bincount(x, *args)
    )
    fit(Boosting(3, patience=5), *make_noisy_step_data(200, 0))
    assert max(sizes) == 3 * 160


def test_early_stopping_ends_training_when_patience_is_exhausted(searches):
    x, y = make_noisy_step_data(200, 3)
    y += np.random.default_rng(0).normal(0, 2, 200)
    model = fit(Boosting(500, 0.5, patience=3, depth=1), x, y)
    assert len(searches) == len(model.root) + 3


@pytest.mark.parametrize("offset", [0, 1])
def test_batched_forecasts_exactly_match_per_series_forecasts(offset):
    features = FeatureSet((1,), (14,), (9,))
    rng = np.random.default_rng(0)
    learners = [Boosting(150), Boosting(0), Forest(7), Boosting(9)]
    models = [
        fit(learner, *make_noisy_step_data(90, seed))
        for seed, learner in enumerate(learners)
    ]
    histories = [rng.uniform(-1, 1, n_days) for n_days in (40, 15, 3, 0)]
    forecasts = per_series.forecast_recursive_batch(
        models, features, offset, histories, 12
    )
    for model, values, forecast in zip(models, histories, forecasts):
        values = np.append(values, np.full(15, np.nan))
        for _ in range(12):
            row = per_series._next_features(values[None, offset:], features)
            values = np.append(model.predict(np.nan_to_num(row)), values)
        np.testing.assert_array_equal(forecast, values[11::-1])


def test_only_smaller_child_is_scanned_for_histograms_below_root(monkeypatch):
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda x, *args: sizes.append(len(x)) or bincount(x, *args)
    )
    fit(Boosting(4), *make_noisy_step_data(2000, 0))
    assert sizes.count(3 * 2000) == 4


@pytest.mark.parametrize(
    "learner", [Boosting(40), Boosting(40, 1.0, 5, min_leaf=1, n_bins=13)]
)
def test_split_tie_breaking_matches_full_histogram_recomputation(monkeypatch, learner):
    walk = np.random.default_rng(0).normal(size=700).cumsum().round()
    x = np.column_stack([walk[:-1], -walk[:-1], walk[:-1] // 2, np.arange(699) % 7])
    samples = [(x[:n_rows], walk[1 : n_rows + 1]) for n_rows in (5, 45, 130, 699)]
    models = learner.fit(samples)
    original_search = trees._TreeGrower._best_cells

    def force_recompute(grower, histograms, width):
        return *original_search(grower, histograms, width)[:2], np.ones(
            len(histograms), bool
        )

    monkeypatch.setattr(trees._TreeGrower, "_best_cells", force_recompute)
    np.testing.assert_equal(
        list(map(tuple, models)), list(map(tuple, learner.fit(samples)))
    )


def test_ten_long_series_use_one_boosting_batch_but_multiple_forest_batches(searches):
    samples = [make_noisy_step_data(3000, seed) for seed in range(10)]

    def get_batches(learner):
        return list(
            per_series.batch_groups(
                iter(samples), [learner], lambda sample: len(sample[1])
            )
        )

    assert list(map(len, get_batches(Forest()))) == [4, 4, 2]
    for batch in get_batches(Boosting()):
        Boosting(2, depth=1).fit(batch)
    assert [n_nodes for n_nodes, _ in searches] == [10, 10]
