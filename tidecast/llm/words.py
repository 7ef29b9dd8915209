"""Word tokenization and similarity threshold helpers for the corpus operators."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_count, regexp_extract_all

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Count tokens delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(NON_WHITESPACE_PATTERN)), lit(0)).cast(
        "long"
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~coalesce(text.rlike(r"\S"), lit(False))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, returning an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0)


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to an exact ratio, so rounding never drops boundary pairs."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)
