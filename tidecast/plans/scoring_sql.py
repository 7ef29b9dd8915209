"""DuckDB reference SQL for the queries in ``scoring``."""

from tidecast.plans.shared_sql import FORECAST_PAIRS_CTE, SERIES_CTE, finite

RUN_METRICS = f"""
WITH {FORECAST_PAIRS_CTE}
SELECT series_id, model_name, origin, count(*) AS n, avg(abs(y - forecast)) AS mae,
    sqrt(avg((y - forecast) ** 2)) AS rmse,
    CASE WHEN bool_and(y + 1e-9 <> 0) THEN 100 * avg(abs((y - forecast) / (y + 1e-9))) END AS mape
FROM pairs GROUP BY series_id, model_name, origin"""

ERROR_BY_HORIZON = f"""
WITH {FORECAST_PAIRS_CTE}, origins AS (
    SELECT series_id, ds AS origin, y AS naive FROM daily_series WHERE isfinite(y)
)
SELECT model_name, (ds - origin)::INT AS step, count(*) AS n, avg(abs(y - forecast)) AS mae,
    avg(abs(y - naive)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
FROM pairs JOIN origins USING (series_id, origin) WHERE ds > origin GROUP BY model_name, step"""

FORECAST_BIAS = f"""
WITH {FORECAST_PAIRS_CTE}, earlier AS (
    SELECT series_id, ds + 1 AS ds, y AS previous FROM daily_series WHERE isfinite(y)
)
SELECT series_id, model_name, count(*) AS n, avg(forecast - y) AS bias,
    CASE WHEN count(DISTINCT forecast) > 1 AND count(DISTINCT y) > 1
        THEN corr(forecast, y) END AS corr_actual,
    CASE WHEN count(DISTINCT forecast) FILTER (previous IS NOT NULL) > 1
        AND count(DISTINCT previous) > 1 THEN corr(forecast, previous) END AS corr_previous
FROM pairs LEFT JOIN earlier USING (series_id, ds) GROUP BY series_id, model_name"""

ERROR_HISTOGRAM = f"""
WITH {FORECAST_PAIRS_CTE}, scores AS (
    SELECT series_id, model_name, avg(abs(y - forecast)) AS mae FROM pairs GROUP BY ALL
), bounds AS (SELECT model_name, min(mae) AS lo, max(mae) AS hi FROM scores GROUP BY model_name),
counts AS (
    SELECT model_name, count(*) AS n,
        CASE WHEN hi = lo THEN 0 ELSE least(9, floor(10 * (mae - lo) / (hi - lo) + 1e-9)) END AS bin
    FROM scores JOIN bounds USING (model_name) GROUP BY ALL
)
SELECT model_name, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 10 AS bin_high, coalesce(n, 0) AS n_series
FROM (SELECT *, unnest(range(10)) AS bin FROM bounds) LEFT JOIN counts USING (model_name, bin)"""

ACTUALS_AND_FORECASTS = f"""
SELECT series_id, ds, 'actual' AS kind, '' AS model_name, {finite("y")} AS actual,
    NULL::DOUBLE AS forecast
FROM daily_series
UNION ALL SELECT DISTINCT series_id, ds, 'forecast', model_name, NULL, {finite("forecast")}
FROM stored_forecasts QUALIFY origin = max(origin) OVER (PARTITION BY series_id, model_name)"""

# Covers every output column except the explanation text.
FORECAST_EXPLANATIONS = f"""
WITH {SERIES_CTE}, runs AS (
    SELECT series_id, model_name, origin, avg(f) AS forecast_mean, avg(abs(y - f)) AS mae,
        sqrt(avg((y - f) ** 2)) AS rmse
    FROM (SELECT DISTINCT *, {finite("forecast")} AS f FROM stored_forecasts)
    LEFT JOIN series USING (series_id, ds) GROUP BY ALL
), levels AS (
    SELECT runs.*, count(ds) AS n_points, list_avg(list(y ORDER BY ds DESC)[:30]) AS recent_mean
    FROM runs LEFT JOIN series ON series.series_id = runs.series_id AND ds <= origin GROUP BY ALL
)
SELECT series_id, model_name, origin, n_points, recent_mean, forecast_mean, mae, rmse,
    CASE WHEN forecast_mean - recent_mean > 0.02 * abs(recent_mean) THEN 'increase'
        WHEN recent_mean - forecast_mean > 0.02 * abs(recent_mean) THEN 'decrease'
        WHEN forecast_mean - recent_mean IS NOT NULL THEN 'similar' END AS trend
FROM levels"""
