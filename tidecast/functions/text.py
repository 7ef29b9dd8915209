"""Column expressions for identifiers and free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    when,
    xxhash64,
)

from tidecast.functions.columns import as_column

_FOLDER_NAME_LENGTH = 80
_UNSAFE_CHARS_PATTERN = r"[^A-Za-z0-9._-]"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms of two or more Unicode letters or digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]{2,}+"), 0)


def secondary_symbol(ticker: Column | str) -> Column:
    """Map a ticker to its secondary feed symbol: ``ABC`` to ``abc.us``; ``ABC.X`` is unchanged."""
    ticker = as_column(ticker)
    is_plain = ticker.rlike(r"\A[A-Z0-9]++\z")
    return when(is_plain, concat(lower(ticker), lit(".us"))).otherwise(ticker)


def key_to_string(key: Column | str) -> Column:
    """Cast a key of any type to a string, replacing null with an empty string."""
    return coalesce(as_column(key).cast("string"), lit(""))


def safe_folder_name(key: Column | str) -> Column:
    """Sanitize a key into a short ASCII folder name that is valid on any file system.

    Keys that need sanitizing get a hash suffix to avoid name collisions.
    """
    text = key_to_string(key)
    sanitized = right(
        regexp_replace(text, _UNSAFE_CHARS_PATTERN, "_"), lit(_FOLDER_NAME_LENGTH)
    )
    hashed_name = concat_ws("-", sanitized, F.hex(xxhash64(text)))
    return when((sanitized == text) & (text != ""), text).otherwise(hashed_name)


def safe_folder_name_from_text(text: str, text_hash: int) -> str:
    """Compute ``safe_folder_name`` in Python from ``key_to_string`` output and its ``xxhash64``."""
    sanitized = re.sub(_UNSAFE_CHARS_PATTERN, "_", text)[-_FOLDER_NAME_LENGTH:]
    return text if sanitized == text != "" else f"{sanitized}-{text_hash % 2**64:X}"
