"""DuckDB reference SQL for the baseline and linear model queries in ``forecasting``."""

from tidecast.plans.shared_sql import SERIES_CTE


def baseline_rule(history: str) -> str:
    """Return SQL for the baseline prediction from a list of lagged values, most recent first."""
    weekly_mean = f"CASE WHEN list_count({history}[:7]) = 7 THEN list_avg({history}[:7]) ELSE 0 END"
    return (
        f"(coalesce({history}[1], 0) + coalesce({history}[7], 0) + {weekly_mean}) / 3"
    )


RULE_FORECASTS = f"""
WITH RECURSIVE {SERIES_CTE}, paths AS (
    SELECT series_id, unnest(['next', 'last']) AS feature_row, unnest([1, 2]) AS start,
        0 AS step, max(ds) AS ds, list(y ORDER BY ds DESC)[:8] AS recent
    FROM series GROUP BY series_id
    UNION ALL
    SELECT series_id, feature_row, start, step + 1, ds + 1,
        [{baseline_rule("recent[start:]")}] || recent[:7]
    FROM paths WHERE step < 30
)
SELECT series_id, feature_row, step, ds, recent[1] AS forecast FROM paths WHERE step > 0"""

RULE_BACKTEST = f"""
WITH RECURSIVE {SERIES_CTE}, days AS (
    SELECT *, list(y) OVER (
        PARTITION BY series_id ORDER BY ds DESC ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS known
    FROM series
), paths AS (
    SELECT series_id, i AS fold_end, i, known AS recent FROM days
    WHERE i >= 1000 AND (i - 1000) % 90 = 0 AND i + 30 <= n
    UNION ALL
    SELECT series_id, fold_end, i + 1, [{baseline_rule("recent")}] || recent[:6]
    FROM paths WHERE i < fold_end + 29
)
SELECT series_id, fold_end, count(y) AS n_test,
    avg(abs(y - {baseline_rule("known")})) AS one_step_mae,
    avg(abs(y - {baseline_rule("recent")})) AS recursive_mae
FROM paths JOIN days USING (series_id, i) GROUP BY series_id, fold_end"""

# Solves the three normal equations with Cramer's rule, which assumes a unique solution.
LINEAR_MODEL_TRIAL = f"""
WITH RECURSIVE {SERIES_CTE}, days AS (
    SELECT *, lag(y) OVER w AS a, lag(y, 7) OVER w AS b,
        CASE WHEN count(y) OVER week = 7 THEN avg(y) OVER week END AS c,
        i >= n - least(30, greatest(1, n // 10)) AS is_test
    FROM series WINDOW w AS (PARTITION BY series_id ORDER BY ds),
        week AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), complete AS (FROM days WHERE y + a + b + c IS NOT NULL), fits AS (
    SELECT 'backtest' AS stage,
        min(ds) + unnest(range(1000, max(ds) - min(ds) - 28, 90))::INT AS cut FROM series
    UNION ALL VALUES ('holdout', NULL), ('forecast', NULL)
), sums AS (
    SELECT stage, cut, sum(a * a) aa, sum(a * b) ab, sum(a * c) ac, sum(b * b) bb, sum(b * c) bc,
        sum(c * c) cc, sum(a * y) ay, sum(b * y) AS "by", sum(c * y) cy
    FROM fits, complete
    WHERE CASE stage WHEN 'backtest' THEN ds < cut WHEN 'holdout' THEN NOT is_test ELSE true END
    GROUP BY ALL
), models AS (
    SELECT stage, cut, bb * cc - bc * bc AS p, ac * bc - ab * cc AS q, ab * bc - ac * bb AS r,
        ab * ac - aa * bc AS s, aa * p + ab * q + ac * r AS det,
        (p * ay + q * "by" + r * cy) / det AS wa,
        (q * ay + (aa * cc - ac * ac) * "by" + s * cy) / det AS wb,
        (r * ay + s * "by" + (aa * bb - ab * ab) * cy) / det AS wc
    FROM sums
), paths AS (
    SELECT stage, series_id, wa, wb, wc, 0 AS step, max(ds) AS last_day,
        count(*) FILTER (stage = 'forecast' OR NOT is_test) AS n_seen,
        list(y ORDER BY ds DESC) FILTER (stage = 'forecast' OR NOT is_test)[:7] AS recent
    FROM models, days WHERE cut IS NULL GROUP BY stage, series_id, wa, wb, wc
    UNION ALL
    SELECT stage, series_id, wa, wb, wc, step + 1, last_day, n_seen, list_prepend(
        wa * coalesce(recent[1], 0) + wb * coalesce(recent[7], 0)
            + wc * CASE WHEN list_count(recent) = 7 THEN list_avg(recent) ELSE 0 END, recent[:6])
    FROM paths WHERE step < 30
)
SELECT stage, paths.series_id, coalesce(ds, last_day + step) AS ds, y AS actual,
    recent[1] AS prediction
FROM paths LEFT JOIN days ON days.series_id = paths.series_id AND i = n_seen + step - 1
WHERE step > 0 AND (stage = 'forecast' OR is_test)
UNION ALL
SELECT stage, series_id, ds, y, wa * a + wb * b + wc * c
FROM models JOIN complete ON ds BETWEEN cut AND cut + 29"""

# Column 26 is the target. Every column is linearly detrended per series, then the seasonal
# coefficients are computed by Gauss-Jordan elimination.
SHARED_SEASON_FORECASTS = f"""
WITH RECURSIVE {SERIES_CTE}, known AS (
    SELECT series_id, ds - DATE '1970-01-01' AS t, y,
        CASE WHEN min(y) OVER own < max(y) OVER own THEN stddev_samp(y) OVER own ELSE 0 END AS s
    FROM series WHERE y IS NOT NULL WINDOW own AS (PARTITION BY series_id)
    QUALIFY count(*) OVER own >= 2
), waves AS (
    SELECT t, j, 2 * pi() * t * if(j < 6, (j // 2 + 1) / 7, (j // 2 - 2) / 365.25) AS angle,
        if(j % 2 = 0, sin(angle), cos(angle)) AS v
    FROM (SELECT unnest(range(min(t), max(t) + 31)) AS t FROM known), range(26) AS terms(j)
), detrended AS (
    SELECT series_id, t, j, v - regr_intercept(v, t) OVER own - t * regr_slope(v, t) OVER own AS v
    FROM (
        SELECT series_id, t, j, v FROM known JOIN waves USING (t) WHERE s > 0
        UNION ALL SELECT series_id, t, 26, y / s FROM known WHERE s > 0
    ) WINDOW own AS (PARTITION BY series_id, j)
), equations AS (
    SELECT 0 AS k, a.j AS i, b.j, sum(a.v * b.v) + if(a.j = b.j, 0.01, 0) AS v
    FROM detrended a JOIN detrended b USING (series_id, t) WHERE a.j < 26 GROUP BY a.j, b.j
    UNION ALL
    SELECT k + 1, i, j, v - (max(v) FILTER (j = k) OVER (PARTITION BY i) - (i = k)::INT)
        * max(v) FILTER (i = k) OVER (PARTITION BY j) / max(v) FILTER (i = k AND j = k) OVER ()
    FROM equations WHERE k < 26
), seasons AS (
    SELECT t, sum(w.v * e.v) FILTER (i < 6) AS week, sum(w.v * e.v) FILTER (i >= 6) AS year
    FROM waves w JOIN equations e ON e.i = w.j WHERE k = 26 AND e.j = 26 GROUP BY t
), future AS (
    SELECT series_id, s, unnest(range(1, 31))::INT AS step, max(t) + unnest(range(1, 31)) AS t,
        regr_intercept(y - s * (week + year), t) AS start,
        regr_slope(y - s * (week + year), t) AS rise
    FROM known JOIN seasons USING (t) GROUP BY series_id, s
)
SELECT series_id, step, DATE '1970-01-01' + t::INT AS ds, start + rise * t AS trend,
    s * week AS weekly, s * year AS yearly, trend + weekly + yearly AS forecast
FROM future JOIN seasons USING (t)"""
