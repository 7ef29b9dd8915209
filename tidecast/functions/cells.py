"""Column expressions for converting between CSV lines and arrays of cells.

Spark's CSV reader applies one schema to every file in a scan. These expressions need no schema,
so a single scan can read any number of files with different headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from tidecast.functions.columns import as_column

_QUOTED = r'"((?:[^"]++|"")*+)"'
_CELL = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def strip_bom(line: Column | str) -> Column:
    """Remove the byte order mark (BOM) that some editors write at the start of a file."""
    return regexp_replace(line, r"\A\x{FEFF}", "")


def split_csv_line(line: Column | str) -> Column:
    """Split a line on unquoted commas; return null if a quoted cell is unterminated."""
    line = as_column(line)
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CELL},)*+\z"),
        regexp_extract_all(terminated, lit(rf"({_CELL}),"), 1),
    )


def cell_text(raw_cell: Column) -> Column:
    """Unquote and trim a cell, returning an empty string if it is missing."""
    unescaped = replace(
        regexp_extract(raw_cell, rf"\A{_QUOTED}", 1), lit('""'), lit('"')
    )
    unquoted = concat(unescaped, regexp_replace(raw_cell, rf"\A{_QUOTED}", ""))
    text = when(raw_cell.startswith('"'), unquoted).otherwise(raw_cell)
    return coalesce(trim(text), lit(""))


def split_cells(line: Column | str) -> Column:
    """Split a line into unquoted, trimmed cells."""
    return transform(split_csv_line(line), cell_text)


def cell_at(cells: Column | str, index: Column | str | int) -> Column:
    """Return the cell at a zero-based index, or an empty string if it is missing."""
    return coalesce(get(cells, index), lit(""))


def to_quoted_csv_line(cells: Column | str) -> Column:
    """Join cells into a CSV line, quoting every non-empty cell."""

    def quote(cell: Column) -> Column:
        escaped = replace(cell, lit('"'), lit('""'))
        return when(cell != "", concat(lit('"'), escaped, lit('"'))).otherwise("")

    return array_join(transform(cells, quote), ",")
