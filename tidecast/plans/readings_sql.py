"""DuckDB reference SQL for the queries in ``readings``."""

from tidecast.plans.shared_sql import (
    PARSED_CELLS_CTE,
    READINGS_CTE,
    date_spine,
    forward_fill,
    finite,
    leading_number,
    parsed_date,
    strict_number,
)

PARSED_DATES = f"SELECT seq, {parsed_date('date_text')} AS ts FROM raw_readings"

PARSED_NUMBERS = f"""
SELECT seq, {strict_number("value_text")} AS strict_number,
    {leading_number("value_text")} AS leading_number,
    {leading_number("replace(replace(value_text, ',', ''), '%', '')")} AS edited_number
FROM raw_readings"""

CLEANING_REPORT = f"""
WITH {PARSED_CELLS_CTE}, marked AS (SELECT *, ts IS NOT NULL AND value IS NOT NULL AS kept FROM parsed)
SELECT series_id, CASE WHEN bool_or(kept) THEN 'ok' ELSE 'no_valid_rows' END AS status,
    count(*) AS n_rows, count(*) FILTER (ts IS NULL) AS n_bad_date,
    count(ts) FILTER (value IS NULL) AS n_bad_value, count(*) FILTER (kept) AS n_kept,
    min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts,
    avg(value) FILTER (kept) AS mean_value
FROM marked GROUP BY series_id"""

SORTED_READINGS = f"""
WITH {READINGS_CTE}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) - 1 AS position,
    seq, ts, reading
FROM readings"""

LATEST_READINGS = f"""
WITH {READINGS_CTE}
SELECT series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY ts DESC, seq DESC)::INT AS recency,
    seq, ts, reading
FROM readings QUALIFY recency <= 200"""

FILLED_READINGS = f"""
WITH {READINGS_CTE}
SELECT seq, series_id, ts,
    last_value(reading IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts, seq) AS y,
    reading IS NULL AND y IS NOT NULL AS was_filled
FROM readings"""

DAILY_GRID = f"""
WITH {READINGS_CTE}, days AS (
    SELECT series_id, ts::DATE AS ds, count(reading) AS n, avg(reading) AS mean
    FROM readings GROUP BY ALL
)
SELECT series_id, ds, coalesce(n, 0) AS n_readings, {forward_fill("mean", "series_id")} AS y
FROM {date_spine("days", "series_id")} LEFT JOIN days USING (series_id, ds)"""

HOURLY_GRID = f"""
WITH hours AS (
    SELECT user_id, date_trunc('hour', ts) AS ds, count({finite("value")}) AS n,
        avg({finite("value")}) AS mean
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT user_id, ds, coalesce(n, 0) AS n_values, {forward_fill("mean", "user_id")} AS y
FROM {date_spine("hours", "user_id", "TIMESTAMP", "HOUR")} LEFT JOIN hours USING (user_id, ds)"""

EXACT_GRID = f"""
WITH {READINGS_CTE}, points AS (
    SELECT series_id, ts AS ds, seq, reading FROM readings
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY seq DESC) = 1
)
SELECT series_id, ds, seq IS NOT NULL AS matched, reading AS y
FROM {date_spine("points", "series_id", "TIMESTAMP")} LEFT JOIN points USING (series_id, ds)"""

REFRESHED_GRID = f"""
WITH {READINGS_CTE}, early AS (
    SELECT series_id, ts::DATE AS ds, count(reading) AS n
    FROM readings WHERE loaded_on < DATE '2024-01-01' GROUP BY ALL
), first_grid AS (
    SELECT series_id, ds, coalesce(n, 0) AS n_before
    FROM {date_spine("early", "series_id")} LEFT JOIN early USING (series_id, ds)
)
SELECT series_id, ds, y, n_readings, n_before
FROM ({DAILY_GRID}) LEFT JOIN first_grid USING (series_id, ds)"""
