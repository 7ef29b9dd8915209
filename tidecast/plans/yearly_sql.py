"""DuckDB reference SQL for the queries in ``yearly``."""

from tidecast.plans.datasets_sql import ROLES_CTE
from tidecast.plans.shared_sql import (
    READINGS_CTE,
    yoy_comparison_query,
    finite,
    leading_number,
)

_OBSERVED_CTE = f"""{READINGS_CTE}, observed AS (
    SELECT series_id, year(ts)::INT AS year, count(*) AS count,
        unnest(['avg', 'sum', 'last']) AS agg,
        unnest([avg(reading), sum(reading), last(reading ORDER BY ts, seq)]) AS value
    FROM readings WHERE reading IS NOT NULL GROUP BY series_id, year
)"""

_TOTALS_CTE = """totals AS (
    SELECT series_id, entry_year AS year, entry_value AS value, coalesce(entry_count, 1) AS count,
        entry_id
    FROM yearly_entries
    WHERE entry_year IS NOT NULL AND isfinite(entry_value) AND coalesce(entry_count, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY series_id, entry_year ORDER BY entry_id DESC) = 1
)"""

_UPLOADED_CTE = f"""split AS (
    SELECT *, string_split(line_text, ',') AS cells,
        list_transform(string_split(line_text, ','), lambda cell:
            try_cast(regexp_extract(trim(cell, ' '), '^[+-]?[0-9]+') AS INT)) AS integers,
        line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_first
    FROM yearly_lines WHERE trim(line_text, ' ') <> ''
), uploaded AS (
    SELECT upload_id, line_no, series_id, integers[1] AS year,
        {leading_number("cells[2]")} AS value,
        CASE WHEN len(cells) = 2 THEN 1 ELSE coalesce(integers[3], 0) END::BIGINT AS count
    FROM split
    WHERE len(cells) >= 2 AND integers[1] IS NOT NULL
        AND NOT (is_first AND list_count(integers) < len(cells))
)"""

ORDER_VALUE_BY_YEAR = f"""
WITH yearly AS (
    SELECT o_orderpriority, year(o_orderdate)::INT AS year, avg(o_totalprice) AS value,
        count(*) AS count
    FROM orders
    WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
) {yoy_comparison_query("o_orderpriority", 1995, 2002)}"""

FULL_YEAR_COMPARISON = f"""
WITH {_OBSERVED_CTE}, yearly AS (FROM observed) {yoy_comparison_query("series_id, agg")}"""

PARTIAL_YEAR_COMPARISON = f"""
WITH {READINGS_CTE}, days AS (
    SELECT *, strftime(ts, '%m-%d') AS month_day FROM readings WHERE reading IS NOT NULL
), marked AS (
    SELECT *, unnest(['early', 'summer']) AS period,
        unnest([dayofyear(ts) <= 60, month_day BETWEEN '06-15' AND '09-15']) AS inside
    FROM days
), yearly AS (
    SELECT series_id, period, year(ts)::INT AS year, avg(reading) FILTER (inside) AS value,
        count(*) FILTER (inside) AS count
    FROM marked GROUP BY ALL
) {yoy_comparison_query("series_id, period")}"""

MERGED_ENTRIES = f"WITH {_TOTALS_CTE} SELECT * FROM totals"

DATED_OR_MANUAL_COMPARISON = f"""
WITH {_OBSERVED_CTE}, {_TOTALS_CTE}, yearly AS (
    SELECT series_id, year, count, agg, value, 'dated' AS basis FROM observed
    UNION ALL
    SELECT series_id, year, greatest(count, 1), unnest(['avg', 'sum', 'last']),
        unnest([value / greatest(count, 1), value, value]), 'manual'
    FROM totals ANTI JOIN observed USING (series_id)
) {yoy_comparison_query("series_id, agg, basis")}"""

# Numeric results, before the export formats them as strings.
TOTALS_COMPARISON = f"""
WITH {_TOTALS_CTE}, yearly AS (SELECT series_id, year, value, greatest(count, 1) AS count FROM totals)
{yoy_comparison_query("series_id")}"""

UPLOAD_COMPARISON = f"""
WITH {ROLES_CTE}, kept AS (
    SELECT file_path, max(ts) FILTER (position = date_position) AS moment,
        max(leading_number) FILTER (position = value_position) AS reading
    FROM cells JOIN roles USING (file_path) GROUP BY file_path, line_no
    HAVING moment IS NOT NULL AND reading IS NOT NULL
), yearly AS (
    SELECT file_path, year(moment)::INT AS year, avg(reading) AS value, count(*) AS count
    FROM kept GROUP BY ALL
) {yoy_comparison_query("file_path")}"""

UPLOADED_YEARS = f"WITH {_UPLOADED_CTE} SELECT * FROM uploaded"

IMPORTED_COMPARISON = f"""
WITH {_UPLOADED_CTE}, latest AS (
    FROM uploaded QUALIFY row_number() OVER (
        PARTITION BY series_id, year ORDER BY upload_id DESC, line_no DESC) = 1
), yearly AS (
    SELECT series_id, year, CASE WHEN count > 0 THEN value / count ELSE value END AS value,
        CASE WHEN value IS NULL THEN 0 WHEN count > 0 THEN count ELSE 1 END AS count
    FROM latest
) {yoy_comparison_query("series_id")}"""

# Replays each series' edit log sequentially, keeping the table state as a list of structs.
CORRECTED_YEARS = f"""
WITH RECURSIVE {_TOTALS_CTE}, edits AS (
    SELECT series_id, edit_kind, edit_year, coalesce(new_year, edit_year) AS target,
        {finite("new_value")} AS new_value, coalesce(new_count, 0) AS new_count,
        {finite("new_diff")} AS new_diff, {finite("new_pct")} AS new_pct,
        row_number() OVER (PARTITION BY series_id ORDER BY edit_id) AS turn
    FROM year_edits
    WHERE edit_kind = 'clear' OR (edit_kind IN ('save', 'delete') AND edit_year IS NOT NULL)
), states AS (
    SELECT series_id, 1::BIGINT AS turn, coalesce(list(struct_pack(
        year, value, count, typed := NULL::DOUBLE[])) FILTER (year IS NOT NULL), []) AS held
    FROM (SELECT series_id FROM totals UNION SELECT series_id FROM edits)
    LEFT JOIN totals USING (series_id) GROUP BY series_id
    UNION ALL
    SELECT series_id, turn + 1, CASE edit_kind WHEN 'clear' THEN []
        WHEN 'delete' THEN list_filter(held, lambda r: r.year <> edit_year)
        ELSE list_filter(held, lambda r: r.year NOT IN (edit_year, target)) || [struct_pack(
            year := target, value := new_value, count := new_count,
            typed := CASE WHEN coalesce(new_diff, new_pct) IS NOT NULL THEN [new_diff, new_pct]
                ELSE list_filter(held, lambda r: r.year = edit_year)[1].typed END)] END
    FROM states JOIN edits USING (series_id, turn)
), remaining AS (
    SELECT series_id, unnest(held, max_depth := 2)
    FROM (FROM states QUALIFY turn = max(turn) OVER (PARTITION BY series_id))
)
SELECT series_id, year, value, count,
    CASE WHEN typed IS NULL THEN value - lag(value) OVER w ELSE typed[1] END AS diff,
    CASE WHEN typed IS NULL THEN 100 * diff / nullif(abs(lag(value) OVER w), 0)
        ELSE typed[2] END AS pct,
    typed IS NOT NULL AS manual
FROM remaining WINDOW w AS (PARTITION BY series_id ORDER BY year)"""
