"""Read a directory of CSV files with different schemas as a single DataFrame of lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from tidecast.functions.cells import is_blank, split_csv_line, split_cells, strip_bom
from tidecast.functions.dates import parse_date
from tidecast.operators.ordering import get_first_rows
from tidecast.operators.skew import salted_join
from tidecast.session import materialize
from tidecast.sources.lines import CsvFolder

# Subdirectories searched for datasets. Overlapping roots do not produce duplicate files.
DATA_ROOTS = ("data", "data/raw", "data/processed")

FILE_KEYS = ["file_path"]

DateParser = Callable[[Column], Column]

_BYTE_ORDER_MARK = chr(0xFEFF)


class Datasets:
    """CSV files under ``roots``, represented as ``file_path``, ``line_no`` and ``line_text``.

    Blank lines are skipped, and the first non-blank line is the header. Multiline records are not
    supported. Rows are keyed by file path, so the number of Spark jobs is independent of the file
    count and large files are split across tasks. The root ``""`` matches the whole directory.
    ``read_date`` is the date parser that downstream operators apply to cells.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        roots: Sequence[str] = DATA_ROOTS,
        read_date: DateParser = parse_date,
    ) -> None:
        path = col("file_path")
        is_under_root = reduce(or_, map(path.startswith, get_root_prefixes(roots)))
        self._lines = lines_df.filter(is_under_root & path.endswith(".csv"))
        self.read_date = read_date

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        roots: Sequence[str] = DATA_ROOTS,
        read_date: DateParser = parse_date,
    ) -> Datasets:
        """Load the CSV files in a directory, or a single file if ``path`` ends in ``.csv``."""
        prefixes = get_root_prefixes(roots)
        if path.endswith(".csv"):
            parent, _, name = path.rpartition("/")
            path = parent or "."
            prefixes = [name]
            roots = [""]
        return cls(
            materialize(CsvFolder(spark, path, prefixes).read_lines()), roots, read_date
        )

    @cached_property
    def _files(self) -> DataFrame:
        text = col("line_text")
        line_no = col("line_no")
        is_non_blank = ~is_blank(text)
        has_bom = text.startswith(_BYTE_ORDER_MARK)
        # Treat a line with an unclosed quote as having more fields than any header.
        n_fields = coalesce(array_size(split_csv_line(text)), lit(2**31 - 1))
        # The BOM is stripped before counting fields in a header, but not in a data row, so lines
        # that start with a BOM are aggregated separately until the header line is known.
        stats_df = self._lines.groupBy(
            *FILE_KEYS, when(has_bom, n_fields).alias("_marked_width")
        ).agg(
            F.min(when(is_non_blank, struct(line_no, text))).alias("_first"),
            count_if(is_non_blank).alias("_lines"),
            F.max(when(~has_bom, n_fields)).alias("_width"),
        )
        return materialize(_describe_files(stats_df))

    def scan(self) -> DataFrame:
        """List the files with their ``name``, ``status``, ``header`` and ``n_rows``.

        A file is ``unreadable``, with a null header and row count, if it has no header, a line
        with an unclosed quote, or a row with more fields than the header.
        """
        return self._files.drop("_header_line")

    def readable(self) -> DataFrame:
        """List the files whose status is ``ok``, with their ``header`` and ``n_rows``."""
        return self._files.filter(col("status") == "ok").select(
            *FILE_KEYS, "header", "n_rows"
        )

    def rows(self, selected_files_df: DataFrame | None = None) -> DataFrame:
        """Return the data rows of the readable files as ``file_path``, ``line_no`` and ``cells``.

        ``selected_files_df`` (one row per file) is inner-joined to filter files and add columns.
        """
        files_df = self._files.filter(col("status") == "ok")
        lookup_df = files_df.select(*FILE_KEYS, "_header_line")
        if selected_files_df is not None:
            lookup_df = lookup_df.join(selected_files_df, FILE_KEYS)
        lines_df = self._lines.filter(~is_blank("line_text"))
        return (
            salted_join(
                lines_df, lookup_df, FILE_KEYS, salt_by=["line_no"], sizes=files_df
            )
            .filter(col("line_no") > col("_header_line"))
            .withColumn("cells", split_cells("line_text"))
            .drop("_header_line", "line_text")
        )

    def head(self, n_rows: int) -> DataFrame:
        """Return the first ``n_rows`` data rows per readable file, with ``row_no`` and ``header``.

        The limit is applied before joining and parsing the lines.
        """
        lines_df = get_first_rows(
            self._lines.filter(~is_blank("line_text")),
            FILE_KEYS,
            ["line_no"],
            n_rows + 1,
        )
        return (
            lines_df.filter(col("row_no") > 1)
            .join(self.readable(), FILE_KEYS)
            .select(
                *FILE_KEYS,
                "line_no",
                (col("row_no") - 1).alias("row_no"),
                "header",
                split_cells("line_text").alias("cells"),
            )
        )


def get_root_prefixes(roots: Sequence[str]) -> list[str]:
    """Return the path prefix for each root."""
    return [f"{root.rstrip('/')}/" if root else "" for root in roots]


def _describe_files(stats_df: DataFrame) -> DataFrame:
    is_header_only = (col("_lines") == 1) & (
        col("_first") == F.min("_first").over(Window.partitionBy(*FILE_KEYS))
    )
    n_fields = coalesce("_width", when(~is_header_only, col("_marked_width")))
    header = split_cells(strip_bom("_first.line_text"))
    is_readable = coalesce("_widest", lit(0)) <= array_size("header")
    return (
        stats_df.withColumn("_width", n_fields)
        .groupBy(*FILE_KEYS)
        .agg(
            F.min("_first").alias("_first"),
            F.sum("_lines").alias("_lines"),
            F.max("_width").alias("_widest"),
        )
        .withColumn("header", header)
        .select(
            *FILE_KEYS,
            regexp_replace(substring_index("file_path", "/", -1), r"\.csv\z", "").alias(
                "name"
            ),
            when(is_readable, "ok").otherwise("unreadable").alias("status"),
            when(is_readable, col("header")).alias("header"),
            when(is_readable, col("_lines") - 1).alias("n_rows"),
            col("_first.line_no").alias("_header_line"),
        )
    )
