"""DuckDB reference SQL for the queries in ``diagnostics``."""

from tidecast.plans.shared_sql import SERIES_CTE, finite

MISSING_REPORT = f"""
WITH days AS (SELECT DISTINCT series_id, ts::DATE AS ds FROM observations WHERE ts IS NOT NULL),
gaps AS (
    SELECT series_id, ds + 1 AS gap_start,
        lead(ds) OVER (PARTITION BY series_id ORDER BY ds) - ds - 1 AS gap
    FROM days QUALIFY gap > 0
), longest AS (
    SELECT *, sum(gap) OVER (PARTITION BY series_id) AS absent FROM gaps
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY gap DESC, gap_start) = 1
)
SELECT series_id, count(*) AS n_rows, count(*) - count(ts) AS n_undated,
    count(*) - count({finite("reading")}) AS n_missing,
    min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
    coalesce(max(absent), 0)::BIGINT AS absent_days, coalesce(max(gap), 0) AS longest_gap,
    max(gap_start) AS gap_start
FROM observations LEFT JOIN longest USING (series_id) GROUP BY series_id"""

WEEKLY_DECOMPOSITION = f"""
WITH {SERIES_CTE}, trends AS (
    SELECT *, i % 7 AS phase, CASE WHEN count(y) OVER w = 7 THEN avg(y) OVER w END AS trend
    FROM series
    WINDOW w AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), phases AS (SELECT series_id, phase, avg(y - trend) AS mean FROM trends GROUP BY ALL),
seasons AS (
    SELECT *, CASE WHEN count(mean) OVER w = 7 THEN mean - avg(mean) OVER w END AS seasonal
    FROM phases WINDOW w AS (PARTITION BY series_id)
)
SELECT series_id, ds, y, trend, seasonal, y - trend - seasonal AS residual
FROM trends JOIN seasons USING (series_id, phase)"""

AUTOCORRELATION = f"""
WITH {SERIES_CTE}, centred AS (
    SELECT series_id, i, y, y - avg(y) OVER (PARTITION BY series_id) AS c FROM series
), lagged AS (SELECT *, unnest(generate_series(1, 30))::INT AS lag FROM centred)
SELECT a.series_id, lag, count(a.c * b.c) AS n_pairs,
    CASE WHEN min(a.y) < max(a.y) THEN sum(a.c * b.c) / sum(a.c * a.c) END AS acf
FROM lagged a LEFT JOIN centred b ON a.series_id = b.series_id AND b.i = a.i - lag
GROUP BY a.series_id, lag"""

RETURN_DISTRIBUTION = f"""
WITH {SERIES_CTE}, returns AS (
    SELECT series_id, y / nullif(lag(y) OVER (PARTITION BY series_id ORDER BY ds), 0) - 1 AS r
    FROM series QUALIFY r IS NOT NULL
), stats AS (
    SELECT series_id, min(r) AS lo, max(r) AS hi, avg(r) AS mean_return,
        stddev_samp(r) AS std_return, median(r) AS median_return
    FROM returns GROUP BY series_id
), counts AS (
    SELECT series_id, count(*) AS n,
        CASE WHEN hi = lo THEN 0 ELSE least(19, floor(20 * (r - lo) / (hi - lo) + 1e-9)) END AS bin
    FROM returns JOIN stats USING (series_id) GROUP BY ALL
)
SELECT series_id, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_low, coalesce(n, 0) AS n,
    mean_return, std_return, median_return
FROM (SELECT *, unnest(range(20)) AS bin FROM stats) LEFT JOIN counts USING (series_id, bin)"""

SERIES_SUMMARIES = f"""
WITH {SERIES_CTE}
SELECT series_id, count(*) AS n_points, avg(y) FILTER (i >= n - 30) AS recent_mean,
    list(struct_pack(date := ds::VARCHAR, value := y) ORDER BY ds) FILTER (i >= n - 500) AS preview
FROM series GROUP BY series_id"""
