"""Tests for sparse changepoints and shared seasonality against reference optimisation solutions."""

import numpy as np
import pytest

from tests.builders import KEY, day, series, weekly
from tidecast.models.shared_seasons import SharedSeasonForecaster


def waves(days):
    seasonalities = ((7, 3), (365.25, 10))
    angles = [
        np.outer(days, np.arange(1, n + 1)) * 2 * np.pi / period
        for period, n in seasonalities
    ]
    return np.hstack(
        [trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)]
    )


def make_changepoint_series(n_days, noise, seed=0):
    time = np.arange(n_days)
    trend = 0.05 * time - 0.12 * np.maximum(time - 0.32 * n_days, 0)
    return (
        trend
        + weekly(n_days, seed, noise=noise)
        + 6 * np.sin(2 * np.pi * time / 365.25)
    )


def test_shared_seasonality_matches_joint_regression_with_per_series_trends(spark):
    with_gaps = [
        None if i % 5 == 0 or i < 30 else y
        for i, y in enumerate(make_changepoint_series(200, 1, 2))
    ]
    varying = {
        "a": make_changepoint_series(800, 1),
        "b": 1e9 + 50 * make_changepoint_series(90, 2, 1),
        "gappy": with_gaps,
        "pair": [1, 3],
    }
    edge_cases = {
        "flat": [0.1] * 20,
        "single": [None, 4],
        "overflow": [1e308, -1e308] * 5,
    }
    model = SharedSeasonForecaster()
    models = model.fit(series(spark, **varying, **edge_cases), KEY)
    actual = model.project_components(models, KEY, 9).toPandas().sort_values("step")
    actual = actual.set_index("series_id")[["trend", "weekly", "yearly", "forecast"]]
    assert set(actual.index) == {*varying, "flat"}
    assert (actual.loc["flat"] == [0.1, 0, 0, 0.1]).all(axis=None)

    histories = [np.array(y, float) for y in varying.values()]
    design = [np.hstack([np.zeros((26, 8)), 0.1 * np.eye(26)])]
    target = [np.zeros(26)]
    for one_hot, y in zip(np.eye(4), histories):
        days = np.flatnonzero(~np.isnan(y))
        design.append(
            np.hstack([np.kron(one_hot, np.column_stack([days**0, days])), waves(days)])
        )
        target.append((y[days] - np.nanmean(y)) / np.nanstd(y, ddof=1))
    trend_coefs, seasonal_coefs = np.split(
        np.linalg.lstsq(np.vstack(design), np.hstack(target))[0], [8]
    )
    for name, y, (intercept, slope) in zip(
        varying, histories, trend_coefs.reshape(4, 2)
    ):
        days = np.arange(len(y), len(y) + 9)
        scale = np.nanstd(y, ddof=1)
        terms = np.split(scale * waves(days) * seasonal_coefs, [6], axis=1)
        components = [
            np.nanmean(y) + scale * (intercept + slope * days),
            *(t.sum(axis=1) for t in terms),
        ]
        np.testing.assert_allclose(
            actual.loc[name].T, [*components, sum(components)], 0, 1e-6 * scale
        )
