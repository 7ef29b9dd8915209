"""Helpers for referencing and building columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, lit, split, transform


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as built-in Spark functions do."""
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array of any length from a single literal; ``lit`` would create one per element."""
    string_array = split(lit(",".join(map(str, values))), ",")
    return array_remove(string_array, "").cast(f"array<{element_type}>")
