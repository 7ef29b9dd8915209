"""Numeric parsing for string columns. Unparseable input returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_substr, translate, trim, when

from tidecast.functions.columns import as_column

# Possessive quantifiers prevent backtracking, so very long cells are matched in linear time.
INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def null_if_non_finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null, the library's only missing-value marker."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def _extract_prefix(text: Column | str, pattern: str) -> Column:
    return regexp_substr(trim(text), lit(rf"\A{pattern}"))


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text)


def strict_number(text: Column | str) -> Column:
    """Parse a cell that contains only a decimal number."""
    return null_if_non_finite(_extract_full_match(text, DECIMAL).try_cast("double"))


def leading_number(text: Column | str) -> Column:
    """Parse the leading decimal number in a cell: ``12 kg`` returns 12."""
    return null_if_non_finite(_extract_prefix(text, DECIMAL).try_cast("double"))


def edited_number(text: Column | str) -> Column:
    """Parse a user-entered number, ignoring thousands separators and percent signs."""
    return leading_number(translate(text, ",%", ""))


def strict_integer(text: Column | str) -> Column:
    """Parse a cell that contains only a 64-bit integer."""
    return _extract_full_match(text, INTEGER).try_cast("bigint")


def leading_integer(text: Column | str) -> Column:
    """Parse the leading 32-bit integer in a cell: ``2021-01-01`` returns 2021."""
    return _extract_prefix(text, INTEGER).try_cast("int")
