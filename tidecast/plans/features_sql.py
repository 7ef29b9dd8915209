"""DuckDB reference SQL for the queries in ``features``."""

from tidecast.plans.readings_sql import DAILY_GRID
from tidecast.plans.shared_sql import READINGS_CTE, SERIES_CTE, feature_columns

_LAGS, _WINDOWS = (1, 2, 3, 7, 14, 30), (3, 7, 14)
_TWELVE_FEATURES = feature_columns("y", _LAGS, _WINDOWS, _WINDOWS)
_DAILY_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY series_id ORDER BY ds)"

DAILY_FEATURES = f"""
WITH {SERIES_CTE}
SELECT series_id, ds, y, {feature_columns("y", _LAGS, (*_WINDOWS, 30), (*_WINDOWS, 30))}
FROM series {_DAILY_WINDOW_CLAUSE}"""

READING_FEATURES = f"""
WITH {READINGS_CTE}
SELECT seq, series_id, ts, reading, {feature_columns("reading", (1, 2, 3, 7), (3, 7), (3, 7))}
FROM readings WHERE reading IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY ts, seq)"""

TRAINING_SPLIT = f"""
WITH {SERIES_CTE}, features AS (SELECT series_id, ds, y, {_TWELVE_FEATURES} FROM series {_DAILY_WINDOW_CLAUSE})
SELECT *, row_number() OVER w > count(*) OVER (PARTITION BY series_id) * 4 // 5 AS is_validation
FROM features WHERE COLUMNS(*) IS NOT NULL {_DAILY_WINDOW_CLAUSE}"""

NEXT_DAY_FEATURES = f"""
WITH {SERIES_CTE}, extended AS (
    SELECT series_id, ds, y, false AS is_next FROM series
    UNION ALL SELECT series_id, max(ds) + 1, NULL, true FROM series GROUP BY series_id
), features AS (SELECT series_id, ds, {_TWELVE_FEATURES} FROM extended {_DAILY_WINDOW_CLAUSE} QUALIFY is_next)
SELECT series_id, ds, coalesce(COLUMNS('^((?:lag|roll)_.*)'), 0) AS "\\1",
    (12 - list_count([*COLUMNS('^(lag|roll)_')]))::INT AS n_missing
FROM features"""

SEQUENCE_WINDOWS = f"""
WITH {SERIES_CTE}, bounds AS (
    SELECT series_id, min(y) AS lo, max(y) AS hi FROM series WHERE i < n * 4 // 5 GROUP BY series_id
), scaled AS (
    SELECT *, (y - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS target
    FROM series JOIN bounds USING (series_id)
)
SELECT series_id, ds, list(target) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS inputs,
    target, lo, hi, i >= n * 4 // 5 AS is_validation
FROM scaled {_DAILY_WINDOW_CLAUSE} QUALIFY count(target) OVER (w ROWS 30 PRECEDING) = 31"""

ELIGIBILITY = f"""
WITH days AS (
    SELECT series_id, count(*) OVER (PARTITION BY series_id) AS n, row_number() OVER w AS day_no,
        least(30, greatest(1, n // 10)) AS held, count(y) OVER (w ROWS 7 PRECEDING) = 8 AS complete
    FROM ({DAILY_GRID}) {_DAILY_WINDOW_CLAUSE}
)
SELECT series_id, count(day_no) AS n_points, coalesce(max(held), 0) AS n_test,
    count(*) FILTER (complete AND day_no <= n - held) AS n_train,
    CASE WHEN n_points < 30 THEN 'too_short' WHEN n_train < 8 THEN 'insufficient_features'
        ELSE 'ok' END AS status
FROM (SELECT DISTINCT series_id FROM observations) LEFT JOIN days USING (series_id)
GROUP BY series_id"""

HOLDOUT_SPLIT = f"""
WITH {SERIES_CTE}
SELECT series_id, ds, y, i >= n - least(30, greatest(1, n // 10)) AS is_test FROM series"""

ROLLING_ORIGIN_FOLDS = f"""
WITH {SERIES_CTE}, folds AS (
    SELECT series_id, unnest(generate_series(1000, n - 30, 30)) AS fold_end FROM series WHERE i = 0
)
SELECT series_id, fold_end, ds, y, i >= fold_end AS is_test
FROM series JOIN folds USING (series_id) WHERE i < fold_end + 30"""
