"""Scalar expressions and CTEs shared by the DuckDB reference queries."""

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE_PATTERN = "([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DAY_FIRST_DATE_PATTERN = "([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4}|[0-9]{2})"
_QUOTED_CELL_PATTERN = '"((?:[^"]|"")*)"'
_CELL_PATTERN = f'(?:{_QUOTED_CELL_PATTERN}(?:[^",][^,]*)?|[^",][^,]*|)'


def finite(expr: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def leading_number(expr: str, pattern_suffix: str = "") -> str:
    """Return SQL that parses the decimal number at the start of a string."""
    return finite(
        f"try_cast(regexp_extract(trim({expr}, ' '), '^{_DECIMAL_PATTERN}{pattern_suffix}') AS DOUBLE)"
    )


def strict_number(expr: str) -> str:
    """Return SQL that parses a decimal number only if the entire trimmed string matches."""
    return leading_number(expr, "$")


def parsed_date(expr: str) -> str:
    """Return SQL that parses an ISO or day-first date string as a timestamp."""
    expr = f"trim({expr}, ' ')"
    day, month, year = (
        f"regexp_extract({expr}, '^{_DAY_FIRST_DATE_PATTERN}$', {group})"
        for group in (1, 2, 3)
    )
    return f"""try_cast(CASE
        WHEN regexp_full_match({expr}, '{_ISO_DATE_PATTERN}') AND {expr} NOT LIKE '0000%' THEN {expr}
        WHEN {year} NOT IN ('', '0000') THEN lpad({year}, 4, '20') || '-' || {month} || '-' || {day}
        END AS TIMESTAMP)"""


def feature_columns(
    value_col: str, lags: tuple, mean_windows: tuple, std_windows: tuple
) -> str:
    """Return SQL for lag and rolling features over a window named ``w``."""

    def build_rolling_expr(statistic: str, window_size: int) -> str:
        values = f"[{', '.join(f'lag({value_col}, {k}) OVER w' for k in range(1, window_size + 1))}]"
        return f"CASE WHEN list_count({values}) = {window_size} THEN list_{statistic}({values}) END"

    return ", ".join(
        [
            *(f"lag({value_col}, {k}) OVER w AS lag_{k}" for k in lags),
            *(
                f"{build_rolling_expr('avg', size)} AS roll_mean_{size}"
                for size in mean_windows
            ),
            *(
                f"{build_rolling_expr('stddev_samp', size)} AS roll_std_{size}"
                for size in std_windows
            ),
        ]
    )


def forward_fill(value_col: str, keys: str) -> str:
    """Return SQL that forward-fills a column within each series, ordered by ``ds``."""
    return (
        f"last_value({value_col} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY ds)"
    )


def date_spine(
    table: str, keys: str, data_type: str = "DATE", unit: str = "DAY"
) -> str:
    """Return SQL for a date spine from the first to the last ``ds`` of each series in ``table``."""
    timestamps = (
        f"generate_series(min(ds)::TIMESTAMP, max(ds)::TIMESTAMP, INTERVAL 1 {unit})"
    )
    return f"(SELECT {keys}, unnest({timestamps})::{data_type} AS ds FROM {table} GROUP BY {keys})"


def yoy_comparison_query(
    keys: str, start_year: int = 2019, end_year: int = 2024
) -> str:
    """Return year-over-year SQL for a ``yearly`` table with ``year``, ``value`` and ``count``."""
    return f"""
    SELECT {keys}, year, value, coalesce(count, 0)::BIGINT AS count,
        value - lag(value) OVER w AS diff,
        100 * (value - lag(value) OVER w) / nullif(abs(lag(value) OVER w), 0) AS pct
    FROM (
        SELECT *, unnest(generate_series({start_year}, {end_year}))::INT AS year
        FROM (SELECT DISTINCT {keys} FROM yearly)
    ) LEFT JOIN yearly USING ({keys}, year)
    WINDOW w AS (PARTITION BY {keys} ORDER BY year)"""


SERIES_CTE = f"""series AS (
    SELECT series_id, ds, {finite("y")} AS y,
        row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS i,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM daily_series
)"""

READINGS_CTE = f"""readings AS (
    SELECT seq, series_id, ts, {finite("reading")} AS reading, loaded_on
    FROM observations WHERE ts IS NOT NULL
)"""

PARSED_CELLS_CTE = f"""parsed AS (
    SELECT series_id, {parsed_date("date_text")} AS ts, {leading_number("value_text")} AS value
    FROM raw_readings
)"""

CURRENT_BARS_CTE = f"""bars AS (
    SELECT feed, symbol, trade_date AS ds, {finite("close_price")} AS close_price, volume
    FROM price_bars WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, symbol, trade_date ORDER BY bar_id DESC) = 1
)"""

DAILY_CLOSES_CTE = f"""{CURRENT_BARS_CTE}, closes AS (
    SELECT feed, symbol, ds, {forward_fill("close_price", "feed, symbol")} AS y
    FROM {date_spine("bars", "feed, symbol")} LEFT JOIN bars USING (feed, symbol, ds)
)"""

FORECAST_PAIRS_CTE = """pairs AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_forecasts) JOIN daily_series USING (series_id, ds)
    WHERE isfinite(forecast) AND isfinite(y)
)"""

CSV_FILES_CTE = f"""lines AS (
    SELECT file_path, line_no,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row_no,
        CASE WHEN row_no = 0 AND starts_with(line_text, chr(65279)) THEN substr(line_text, 2)
            ELSE line_text END || ',' AS line
    FROM csv_lines
    WHERE file_path LIKE 'data/%' AND file_path LIKE '%.csv' AND trim(line_text, ' ') <> ''
), split AS (
    SELECT file_path, line_no, row_no, regexp_full_match(line, '(?:{_CELL_PATTERN},)*') AS is_closed,
        list_transform(regexp_extract_all(line, '({_CELL_PATTERN}),', 1), lambda raw: trim(
            CASE WHEN raw LIKE '"%'
                THEN replace(regexp_extract(raw, '^{_QUOTED_CELL_PATTERN}', 1), '""', '"')
                    || regexp_replace(raw, '^{_QUOTED_CELL_PATTERN}', '')
                ELSE raw END, ' ')) AS cells
    FROM lines
), files AS (
    SELECT file_path, arg_min(cells, row_no) AS header, count(*) - 1 AS n_rows
    FROM split GROUP BY file_path
    HAVING bool_and(is_closed) AND max(len(cells)) = len(header)
), scanned AS (
    SELECT file_path, string_split(file_path, '/')[-1][:-5] AS name,
        CASE WHEN header IS NULL THEN 'unreadable' ELSE 'ok' END AS status, header, n_rows
    FROM (
        SELECT DISTINCT file_path FROM csv_lines
        WHERE file_path LIKE 'data/%' AND file_path LIKE '%.csv'
    ) LEFT JOIN files USING (file_path)
)"""

CSV_CELLS_CTE = f"""{CSV_FILES_CTE}, names AS (
    SELECT file_path, n_rows, unnest(header) AS column_name,
        unnest(range(len(header)))::INT AS position
    FROM files
), cells AS (
    SELECT *, {parsed_date("cell")} AS ts, {strict_number("cell")} AS number,
        {leading_number("cell")} AS leading_number
    FROM (
        SELECT file_path, line_no, row_no, position, column_name,
            coalesce(cells[position + 1], '') AS cell
        FROM split JOIN names USING (file_path) WHERE row_no > 0
    )
), profile AS (
    SELECT file_path, position, column_name, n_rows, count(nullif(cell, '')) AS n_filled,
        count(number) AS n_numbers, count(ts) AS n_dates, count(number) > 0 AS is_numeric
    FROM names LEFT JOIN cells USING (file_path, position, column_name)
    GROUP BY file_path, position, column_name, n_rows
)"""
