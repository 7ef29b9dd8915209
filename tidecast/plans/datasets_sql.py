"""DuckDB reference SQL for the queries in ``datasets``."""

from tidecast.plans.shared_sql import CSV_CELLS_CTE, date_spine, forward_fill

_CLASSES_CTE = f"""{CSV_CELLS_CTE}, found AS (
    SELECT file_path, n_rows,
        min(position) FILTER (name IN ('date', 'ds', 'timestamp', 'time')) AS date_at,
        min(position) FILTER (name = 'user_id') AS user_at,
        min(position) FILTER (name = 'item_id') AS item_at,
        min(position) FILTER (name = 'rating') AS rating_at,
        coalesce(min(position) FILTER (name = 'text'), min(position) FILTER (name = 'description'),
            min(position) FILTER (name = 'title')) AS text_at
    FROM (SELECT *, lower(column_name) AS name FROM names) GROUP BY file_path, n_rows
), classes AS (
    SELECT *, CASE WHEN n_dates >= 8 AND value_at IS NOT NULL THEN 'time_series'
        WHEN user_at + item_at + rating_at IS NOT NULL THEN 'ratings'
        WHEN item_at + text_at IS NOT NULL THEN 'items' ELSE 'table' END AS type
    FROM (
        SELECT found.*, max(n_dates) FILTER (position = date_at) AS n_dates,
            min(position) FILTER (is_numeric AND position <> date_at) AS value_at
        FROM found JOIN profile USING (file_path) GROUP BY ALL
    )
)"""

_IDS_CTE = f"""{_CLASSES_CTE}, ids AS (
    SELECT *, CASE WHEN bool_and(whole IS NOT NULL) OVER (PARTITION BY file_path, position)
        THEN whole::VARCHAR ELSE nullif(cell, '') END AS id
    FROM (
        SELECT *, try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) AS whole
        FROM cells JOIN classes USING (file_path)
    )
)"""

_PRICE_COLUMNS_CTE = f"""{CSV_CELLS_CTE}, date_candidates AS (
    SELECT file_path, position, 1 AS step, 'name' AS rule, 0 AS n_dates FROM profile
    WHERE lower(column_name) IN ('date', 'day', 'timestamp', 'ds')
    UNION ALL SELECT file_path, position, 2, 'content', n_dates FROM profile
    WHERE n_dates > 1 AND n_dates * 10 > n_rows
    UNION ALL SELECT file_path, position, 3, 'first', 0 FROM profile
    WHERE position = 0 AND n_dates > 0
), date_columns AS (
    SELECT file_path, position AS date_position, rule AS date_rule FROM date_candidates
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY step, n_dates DESC, position) = 1
), dated AS (
    SELECT file_path, line_no, ts AS ds, date_position
    FROM cells JOIN date_columns USING (file_path) WHERE position = date_position AND ts IS NOT NULL
), target_candidates AS (
    SELECT file_path, position, column_name, list_position(
        ['Close', 'close', 'Adj Close', 'Adj_Close', 'adjclose', 'AdjClose'], column_name) AS step
    FROM names JOIN date_columns USING (file_path) WHERE position <> date_position AND step > 0
    UNION SELECT file_path, position, column_name, 7
    FROM cells JOIN dated USING (file_path, line_no)
    WHERE position <> date_position AND number IS NOT NULL
), targets AS (
    SELECT file_path, position AS target_position, column_name AS target_name FROM target_candidates
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY step, position) = 1
)"""

ROLES_CTE = f"""{CSV_CELLS_CTE}, hits AS (
    SELECT file_path, position, count(ts) >= greatest(1, count(*) // 4) AS is_date,
        count(leading_number) >= greatest(1, count(*) // 4) AS is_number
    FROM cells WHERE row_no <= 80 GROUP BY file_path, position
), date_roles AS (
    SELECT file_path, least(n_rows, 80)::INT AS n_examined, len(header) AS width,
        coalesce(max(position) FILTER (is_date), 0) AS date_position
    FROM files LEFT JOIN hits USING (file_path) GROUP BY ALL
), roles AS (
    SELECT file_path, n_examined, date_position,
        coalesce(max(position) FILTER (is_number AND position <> date_position),
            CASE WHEN width = 1 OR date_position = 1 THEN 0 ELSE 1 END) AS value_position
    FROM date_roles LEFT JOIN hits USING (file_path)
    GROUP BY file_path, n_examined, width, date_position
)"""

INFERRED_ROLES = f"WITH {ROLES_CTE} SELECT * FROM roles"

COLUMN_PROFILES = f"WITH {CSV_CELLS_CTE} SELECT * FROM profile"

CATALOGUE = f"""
WITH {_CLASSES_CTE}
SELECT file_path, name, status, type, scanned.n_rows
FROM scanned LEFT JOIN classes USING (file_path)"""

DATASET_CLASSES = f"""
WITH {_CLASSES_CTE}
SELECT file_path, type, CASE WHEN type = 'time_series' THEN date_at END AS date_position,
    CASE WHEN type = 'time_series' THEN value_at END AS value_position,
    CASE WHEN type = 'items' THEN text_at END AS text_position
FROM classes"""

TYPE_COUNTS = f"""
WITH {_CLASSES_CTE}
SELECT type, count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM classes GROUP BY type"""

NORMALIZED_RATINGS = f"""
WITH {_IDS_CTE}
SELECT file_path, line_no, max(id) FILTER (position = user_at) AS user_id,
    max(id) FILTER (position = item_at) AS item_id,
    coalesce(max(number) FILTER (position = rating_at), 0) AS rating
FROM ids WHERE type = 'ratings' GROUP BY file_path, line_no"""

NORMALIZED_ITEMS = f"""
WITH {_IDS_CTE}
SELECT file_path, line_no, max(id) FILTER (position = item_at) AS item_id,
    max(cell) FILTER (position = text_at) AS text
FROM ids WHERE type = 'items' GROUP BY file_path, line_no"""

DETECTED_PRICE_COLUMNS = f"""
WITH {_PRICE_COLUMNS_CTE}
SELECT file_path, date_position, date_rule, target_position, target_name
FROM files LEFT JOIN date_columns USING (file_path) LEFT JOIN targets USING (file_path)"""

FOLDER_SERIES = f"""
WITH {_PRICE_COLUMNS_CTE}, points AS (
    SELECT file_path, ds, number
    FROM dated JOIN cells USING (file_path, line_no) JOIN targets USING (file_path)
    WHERE position = target_position
    QUALIFY row_number() OVER (PARTITION BY file_path, ds ORDER BY line_no DESC) = 1
)
SELECT file_path, ds, {forward_fill("number", "file_path")} AS y
FROM {date_spine("points", "file_path", "TIMESTAMP")} LEFT JOIN points USING (file_path, ds)"""

FLATTENED_CELLS = f"""
WITH {CSV_CELLS_CTE}, levels AS (
    SELECT file_path, position, concat_ws('_', nullif(column_name, ''), nullif(cell, '')) AS joined
    FROM cells WHERE row_no = 1
    QUALIFY bool_or(position = 0 AND cell = 'Ticker') OVER (PARTITION BY file_path)
)
SELECT file_path, line_no, position, joined AS column_name,
    first_value(cell) OVER (PARTITION BY file_path, line_no ORDER BY position) AS date_text, cell
FROM cells JOIN levels USING (file_path, position) WHERE row_no > 1
QUALIFY position > 0 AND cell <> ''"""

QUOTED_PREVIEWS = f"""
WITH {CSV_CELLS_CTE}
SELECT file_path, row_no::INT AS row_no, string_agg(
    CASE WHEN cell = '' THEN '' ELSE '"' || replace(cell, '"', '""') || '"' END,
    ',' ORDER BY position) AS csv_line
FROM cells WHERE row_no <= 500 GROUP BY file_path, row_no"""
