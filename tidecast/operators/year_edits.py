"""Manually entered yearly totals and their edit log.

An *entry* has ``entry_id``, ``entry_year``, ``entry_value`` and ``entry_count``. An *edit* has
``edit_id``, ``edit_kind``, ``edit_year`` and the updated fields ``new_year``, ``new_value``,
``new_count``, ``new_diff`` and ``new_pct``. In both, a higher id means a more recent record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.ordering import with_lookback
from tidecast.operators.skew import salted_join
from tidecast.operators.upserts import get_latest_per_key
from tidecast.operators.yoy import recalculate_yoy
from tidecast.session import materialize


def _rejection_reason() -> Column:
    return (
        when(isnull("entry_year"), "no_year")
        .when(null_if_non_finite("entry_value").isNull(), "no_value")
        .when(col("entry_count") < 0, "negative_count")
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the invalid entries that ``upsert_years`` skips, with a ``reason`` column."""
    return entries.withColumn("reason", _rejection_reason()).filter(isnotnull("reason"))


def upsert_years(
    entries: DataFrame, keys: Sequence[str], default_count: int = 1
) -> DataFrame:
    """Merge valid entries into a yearly table, keeping the latest entry per key and year."""
    valid_entries = entries.filter(_rejection_reason().isNull()).select(
        *keys,
        col("entry_year").alias("year"),
        col("entry_value").alias("value"),
        coalesce("entry_count", lit(default_count)).alias("count"),
        "entry_id",
    )
    return get_latest_per_key(valid_entries, [*keys, "year"], ["entry_id"])


def apply_edits(yearly: DataFrame, edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the edit log to a yearly table, adding ``diff``, ``pct`` and ``manual`` columns.

    ``clear`` removes all rows of a series and ``delete`` removes the row at ``edit_year``. ``save``
    replaces that row with one at ``new_year``, which defaults to ``edit_year``. A save that sets
    ``new_diff`` or ``new_pct`` is a manual override; any other save inherits the overrides of the
    row at ``edit_year``.

    Edits are not replayed sequentially. A year's value and count come from the latest edit that
    affects it. Only overrides depend on earlier edits, and joins trace them across moves (saves
    that change a row's year).
    """
    year_keys = [*keys, "year"]
    latest_clears = (
        edits.filter(col("edit_kind") == "clear")
        .groupBy(*keys)
        .agg(F.max("edit_id").alias("_cleared_at"))
    )
    edits_after_clear = salted_join(
        edits, latest_clears, keys, salt_by=["edit_id"], how="left"
    ).filter(isnull("_cleared_at") | (col("edit_id") > col("_cleared_at")))
    events = materialize(_edits_to_year_events(edits_after_clear, keys))
    latest_state = events.groupBy(*year_keys).agg(
        max_by("cells", "edit_id").alias("cells"),
        max_by("typed", when(isnotnull("typed"), col("edit_id"))).alias("typed"),
    )
    upserted = _apply_moved_overrides(
        latest_state.filter(isnotnull("cells")), _resolve_moved_overrides(events, keys)
    )
    unchanged = yearly.join(latest_clears, list(keys), "left_anti").join(
        latest_state, year_keys, "left_anti"
    )
    edited = upserted.select(
        *year_keys, "cells.*", "typed.diff", "typed.pct"
    ).unionByName(
        unchanged.select(*year_keys, "value", "count"), allowMissingColumns=True
    )
    is_manual = isnotnull("diff") | isnotnull("pct")
    return recalculate_yoy(edited.withColumn("manual", is_manual), keys)


def _manual_override_struct(diff: Column, pct: Column, moved_by: Column) -> Column:
    """Build an override struct holding explicit values or the id of the move to inherit from."""
    return struct(
        diff.cast("double").alias("diff"),
        pct.cast("double").alias("pct"),
        moved_by.cast("bigint").alias("moved_by"),
    )


def _edits_to_year_events(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each edit into one event per affected year.

    ``cells`` is null if the row is deleted; ``typed`` is null if its overrides are unchanged.
    """
    is_save = col("edit_kind") == "save"
    null_lit = lit(None)
    target_year = coalesce("new_year", "edit_year")
    is_move = is_save & (target_year != col("edit_year"))
    diff = null_if_non_finite("new_diff")
    pct = null_if_non_finite("new_pct")
    has_override = diff.isNotNull() | pct.isNotNull()
    edits_with_year = edits.filter(isnotnull("edit_year"))

    delete_events = edits_with_year.filter(
        is_move | (col("edit_kind") == "delete")
    ).select(
        *keys,
        "edit_id",
        col("edit_year").alias("year"),
        _manual_override_struct(null_lit, null_lit, null_lit).alias("typed"),
        (is_move & ~has_override).alias("hands_on"),
    )
    upsert_events = edits_with_year.filter(is_save).select(
        *keys,
        "edit_id",
        target_year.alias("year"),
        struct(
            null_if_non_finite("new_value").alias("value"),
            coalesce("new_count", lit(0)).alias("count"),
        ).alias("cells"),
        when(has_override, _manual_override_struct(diff, pct, null_lit))
        .when(is_move, _manual_override_struct(null_lit, null_lit, col("edit_id")))
        .alias("typed"),
    )
    return delete_events.unionByName(upsert_events, allowMissingColumns=True)


def _resolve_moved_overrides(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each move's ``edit_id`` to the overrides (``typed``) inherited from its source year.

    Those overrides may themselves come from an earlier move. Chains are resolved by pointer
    doubling, so a chain of ``n`` moves takes about ``log2(n)`` iterations.
    """
    override_events = events.filter(isnotnull("typed")).drop("cells")
    with_previous = with_lookback(
        override_events,
        [*keys, "year"],
        ["edit_id"],
        1,
        lambda w: {"found": lag("typed").over(w)},
    )
    moved_overrides = materialize(
        with_previous.filter(col("hands_on")).select(
            "edit_id", col("found").alias("typed")
        )
    )
    while not moved_overrides.filter(isnotnull("typed.moved_by")).isEmpty():
        moved_overrides = materialize(
            _apply_moved_overrides(moved_overrides, moved_overrides)
        )
    return moved_overrides


def _apply_moved_overrides(df: DataFrame, moved_overrides: DataFrame) -> DataFrame:
    """Replace each ``typed`` struct that references a move with that move's inherited overrides."""
    references_move = isnotnull("typed.moved_by")
    resolved = (
        df.filter(references_move)
        .withColumn("_move", col("typed.moved_by"))
        .drop("typed")
        .join(moved_overrides.withColumnRenamed("edit_id", "_move"), "_move")
        .drop("_move")
    )
    return df.filter(~references_move).unionByName(resolved)
