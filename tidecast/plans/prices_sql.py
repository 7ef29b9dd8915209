"""DuckDB reference SQL for the queries in ``prices``."""

from tidecast.plans import diagnostics_sql
from tidecast.plans.shared_sql import (
    CURRENT_BARS_CTE,
    DAILY_CLOSES_CTE,
    date_spine,
    forward_fill,
    finite,
)

FINITE_PRICES = ", ".join(
    f"{finite(column)} AS {column}"
    for column in ("open_price", "high_price", "low_price", "close_price", "adj_close")
)

DAILY_CLOSING_SERIES = f"WITH {DAILY_CLOSES_CTE} SELECT * FROM closes"

PRICE_REPORT = f"""
WITH {DAILY_CLOSES_CTE}, daily_series AS (
    SELECT struct_pack(feed, symbol) AS series_id, ds, y, close_price IS NULL AS is_missing,
        count(close_price) OVER (PARTITION BY feed, symbol ORDER BY ds) AS n_known
    FROM closes LEFT JOIN bars USING (feed, symbol, ds)
), gaps AS (
    SELECT series_id, sum(n)::BIGINT AS n_days, sum(gap)::BIGINT AS n_missing,
        max(gap)::BIGINT AS longest_gap
    FROM (
        SELECT series_id, count(*) AS n, count_if(is_missing) AS gap
        FROM daily_series GROUP BY series_id, n_known
    ) GROUP BY ALL
), seasons AS (
    SELECT series_id, max(seasonal) - min(seasonal) AS weekly_swing,
        stddev_samp(residual) AS residual_std
    FROM ({diagnostics_sql.WEEKLY_DECOMPOSITION}) GROUP BY ALL
), memory AS (
    SELECT series_id, max(acf) FILTER (lag = 1) AS acf_1, max(acf) FILTER (lag = 7) AS acf_7,
        max(acf) FILTER (lag = 30) AS acf_30
    FROM ({diagnostics_sql.AUTOCORRELATION}) GROUP BY ALL
), changes AS (
    SELECT series_id, mean_return, std_return, median_return
    FROM ({diagnostics_sql.RETURN_DISTRIBUTION}) WHERE bin = 0
)
SELECT series_id.feed, series_id.symbol, * EXCLUDE (series_id)
FROM gaps JOIN seasons USING (series_id) JOIN memory USING (series_id)
    LEFT JOIN changes USING (series_id)"""

DISTINCT_BARS = f"""
SELECT DISTINCT bar_id, feed, symbol, trade_date, {FINITE_PRICES}, volume FROM price_bars"""

REQUESTED_PRICES = f"""
WITH {CURRENT_BARS_CTE}
SELECT request_id, ds AS trade_date, symbol, close_price, volume
FROM forecast_requests JOIN bars USING (symbol)
WHERE feed = 'primary' AND ds >= start_date AND ds < end_date"""

FIRST_FEED_PRICES = f"""
WITH {CURRENT_BARS_CTE}, tickers AS (
    SELECT DISTINCT symbol AS ticker FROM forecast_requests WHERE symbol IS NOT NULL
), candidates(ticker, priority, feed, symbol) AS (
    SELECT ticker, 1, 'primary', ticker FROM tickers
    UNION ALL SELECT ticker, 2, 'local', ticker FROM tickers
    UNION ALL SELECT ticker, 3, 'local', upper(ticker) FROM tickers
    UNION ALL SELECT ticker, 4, 'local', lower(ticker) FROM tickers
    UNION ALL SELECT ticker, 5, 'secondary',
        CASE WHEN regexp_full_match(ticker, '[A-Z0-9]+') THEN lower(ticker) || '.us' ELSE ticker END
    FROM tickers
)
SELECT ticker, ds AS trade_date, feed, symbol AS source_symbol, close_price
FROM candidates JOIN bars USING (feed, symbol)
WHERE feed = 'local' OR ds BETWEEN DATE '2015-01-01' AND DATE '2023-12-31'
QUALIFY priority = min(priority) OVER (PARTITION BY ticker)"""

CALENDAR_GRIDS = f"""
WITH {CURRENT_BARS_CTE}, own AS (SELECT * FROM bars WHERE feed = 'primary'),
days AS {date_spine("own", "symbol")}, slots AS (
    SELECT *, 'business_day' AS freq FROM days WHERE isodow(ds) <= 5
    UNION ALL SELECT *, 'week' FROM days WHERE isodow(ds) = 5
    UNION ALL SELECT *, 'month' FROM days WHERE ds = last_day(ds)
)
SELECT symbol, freq, ds, close_price, {forward_fill("close_price", "symbol, freq")} AS y
FROM slots LEFT JOIN own USING (symbol, ds)"""

REFRESHED_FEATURES = f"""
WITH {DAILY_CLOSES_CTE}, early AS (
    SELECT symbol, trade_date AS ds, {finite("close_price")} AS close_price FROM price_bars
    WHERE feed = 'primary' AND trade_date IS NOT NULL AND loaded_on < DATE '2023-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
), first_table AS (
    SELECT symbol, ds, true AS was_there, {forward_fill("close_price", "symbol")} AS y_before
    FROM {date_spine("early", "symbol")} LEFT JOIN early USING (symbol, ds)
)
SELECT symbol, ds, y, lag(y) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7,
    CASE WHEN count(y) OVER week = 7 THEN avg(y) OVER week END AS roll_7,
    CASE WHEN was_there IS NULL THEN 'new'
        WHEN bool_or(y IS DISTINCT FROM y_before) OVER (w ROWS 7 PRECEDING) THEN 'revised'
        ELSE 'same' END AS change
FROM closes LEFT JOIN first_table USING (symbol, ds) WHERE feed = 'primary'
WINDOW w AS (PARTITION BY symbol ORDER BY ds),
    week AS (PARTITION BY symbol ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""
