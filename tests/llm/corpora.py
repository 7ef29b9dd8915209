"""Helpers for building small test corpora. All words, passwords and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key _key _fields node id size start count rank row table data spans score root".split()


def words(rng: random.Random, n: int, vocab_size: int = 1_000_000) -> list[str]:
    """Generate ``n`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Randomly replace, insert or delete up to ``n_edits`` words."""
    result = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), 50)
    return result


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and preserve."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def assert_columns_preserved(rows: Sequence, *overwritten: str) -> None:
    """Assert that the conflicting columns are unchanged, except those in ``overwritten``."""
    names = [
        name
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        if name not in overwritten
    ]
    assert {row[name] for row in rows for name in names} == {"mine"}


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs; return each row's link count and its connected component's minimum ID."""
    n_links = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            n_links[i] += 1
            n_links[j] += 1
            if components[i] is not components[j]:
                components[i] |= components[j]
                for row in components[i]:
                    components[row] = components[i]
    min_ids = [
        min((ids[r] for r in members if ids[r] is not None), default=None)
        for members in components
    ]
    return list(zip(n_links, min_ids))
