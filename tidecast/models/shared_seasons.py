"""Per-series linear trends with weekly and yearly seasonality shared across all series.

The trends and seasonalities form one least-squares problem, with two unknowns per series.
Projecting out the trends (Frisch and Waugh 1933) leaves equations in the seasonal coefficients
alone, built from sums over days and series. Only solving those 26 equations runs outside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    cos,
    count,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    sin,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from tidecast.functions.columns import constant_array
from tidecast.functions.numbers import null_if_non_finite
from tidecast.models.additive import MIN_ROWS, SEASONS, TrendAndSeasons
from tidecast.models.least_squares import solve_least_squares
from tidecast.models.pooled import model_number
from tidecast.session import materialize, spread

N_FOURIER_TERMS = sum(2 * harmonics for _, harmonics in SEASONS.values())
# The weekly and yearly seasonalities have a common period of 28 years.
_CYCLE_DAYS = 10_227


@dataclass(frozen=True)
class SharedSeasonForecaster(TrendAndSeasons):
    """Shared seasonality with a ``ridge`` penalty on its Fourier coefficients.

    Seasonality is in units of each series' sample standard deviation, so shifting or rescaling
    one series does not affect the others.
    """

    ridge: float = 0.01
    name: str = "shared_seasons"

    def fit(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit an additive model without changepoints for each key with at least two values.

        Constant series are excluded from the seasonal fit and have no seasonality. Series whose
        values overflow get no model.
        """
        observations = rows.filter(isnotnull("y")).select(
            *keys, unix_date("ds").alias("day"), "y"
        )
        trends = materialize(_fit_linear_trends(observations, keys))
        regression_rows = _build_seasonal_regression_rows(
            observations, trends.filter(col("scale") > 0), keys
        )
        coefficients = array_repeat(lit(0.0), N_FOURIER_TERMS)
        for model_id, solution in solve_least_squares(
            regression_rows, N_FOURIER_TERMS, self.ridge
        ).items():
            matches_model = model_number(keys) == model_id
            coefficients = when(
                matches_model, constant_array(solution, "double")
            ).otherwise(coefficients)
        return self._as_models(trends.withColumn("seasons", coefficients), keys)

    def _as_models(self, trends: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build model rows, removing the seasonal contribution from each trend's mean and slope."""

        def compute_seasonal_effect(col_name: str) -> Column:
            products = zip_with(
                col_name, "seasons", lambda term, coefficient: term * coefficient
            )
            return aggregate(products, lit(0.0), lambda acc, x: acc + x)

        origin = col("first_day") - pmod("first_day", _CYCLE_DAYS)
        span_days = col("last_day") - origin
        empty_changepoints = array().cast("array<double>")
        daily_slope = col("rise") - compute_seasonal_effect("wave_rises")
        n_weekly = 2 * SEASONS["weekly"][1]
        return trends.select(
            *keys,
            lit(self.name).alias("model_name"),
            "n_train",
            date_from_unix_date(origin).alias("origin"),
            span_days.alias("span_days"),
            "level",
            "scale",
            (
                daily_slope * (origin - col("middle"))
                - compute_seasonal_effect("wave_means")
            ).alias("intercept"),
            (daily_slope * span_days).alias("slope"),
            empty_changepoints.alias("bend_at"),
            empty_changepoints.alias("bend_by"),
            F.slice("seasons", 1, n_weekly).alias("weekly_terms"),
            F.slice("seasons", n_weekly + 1, N_FOURIER_TERMS).alias("yearly_terms"),
        )


def _fourier_terms(day: Column) -> list[Column]:
    return [
        trig_fn(pmod(day, period) * (2 * math.pi * harmonic / period))
        for period, harmonics in SEASONS.values()
        for trig_fn in (sin, cos)
        for harmonic in range(1, harmonics + 1)
    ]


def _fit_linear_trends(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress the standardized values and each Fourier term on time, per series."""
    series_window = Window.partitionBy(*keys)
    y = col("y")
    day = col("day")
    is_constant = F.min(y).over(series_window) == F.max(y).over(series_window)
    series_stats = {
        "level": when(is_constant, y).otherwise(avg(y).over(series_window)),
        "scale": when(is_constant, 0.0).otherwise(
            null_if_non_finite(stddev_samp(y).over(series_window))
        ),
        "middle": avg(day).over(series_window),
    }
    time, value = col("time"), col("value")
    regression_cols = {
        "time": day - col("middle"),
        "value": zeroifnull(try_divide(y - col("level"), "scale")),
        "waves": array(_fourier_terms(day)),
    }
    fourier_terms = [col("waves")[i] for i in range(N_FOURIER_TERMS)]
    time_sum_squares = F.sum(time * time)

    def compute_slope(column: Column) -> Column:
        return try_divide(F.sum(column * time), time_sum_squares)

    return (
        spread(observations, *keys)
        .withColumns(series_stats)
        .withColumns(regression_cols)
        .groupBy(*keys, *series_stats)
        .agg(
            count("*").alias("n_train"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            time_sum_squares.alias("spread_of_time"),
            compute_slope(value).alias("rise"),
            array([F.sum(term) / count("*") for term in fourier_terms]).alias(
                "wave_means"
            ),
            array(*map(compute_slope, fourier_terms)).alias("wave_rises"),
        )
        .filter((col("n_train") >= MIN_ROWS) & isnotnull("scale"))
    )


def _build_seasonal_regression_rows(
    observations: DataFrame, trends: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build weighted regression rows whose normal equations give the seasonal coefficients.

    Each day contributes the mean of its standardized values. Each series adds two negatively
    weighted rows that subtract the variation explained by its own level and slope.
    """
    standardized_value = (col("y") - col("level")) / col("scale")
    model_id = model_number(keys)
    daily_rows = (
        observations.join(trends.select(*keys, "level", "scale"), list(keys))
        .groupBy(model_id, "day")
        .agg(avg(standardized_value).alias("label"), count("*").alias("weight"))
        .select(
            "model",
            array(_fourier_terms(col("day"))).alias("features"),
            "label",
            "weight",
        )
    )
    level_rows = trends.select(model_id, "wave_means", lit(0.0), -col("n_train"))
    slope_rows = trends.select(model_id, "wave_rises", "rise", -col("spread_of_time"))
    return daily_rows.union(level_rows).union(slope_rows)
