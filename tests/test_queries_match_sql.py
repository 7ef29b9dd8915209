"""Tests that deterministic queries match their reference SQL on sample tables with edge cases."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tidecast.functions.reporting import CAVEAT
from tidecast.plans import (
    datasets,
    features,
    readings,
    scoring,
    scoring_sql,
    yearly,
    yearly_sql,
)


def assert_scalable(plan):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def earlier_plans():
    """Capture the physical plans of all checkpoints and writes, which the final plan omits."""
    plans = []

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint))
        patch.setattr(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        )
        yield plans


def test_explanations_include_run_metrics(spark, odd_dir):
    explanations = scoring.explain_forecasts(spark, odd_dir).toArrow()
    assert_same_rows(
        explanations.drop(["explanation"]),
        run_sql(scoring_sql.FORECAST_EXPLANATIONS, odd_dir),
    )
    for run in explanations.to_pylist():
        text = run["explanation"]
        assert f"history: {run['n_points']}." in text and text.endswith(CAVEAT)
        assert ("Outlook" in text) == (run["trend"] is not None) and (
            run["trend"] or ""
        ) in text
        for metric in ("mae", "rmse"):
            reported = [
                float(part.split(". ")[0])
                for part in text.split(f"{metric.upper()} ")[1:]
            ]
            assert reported == (
                [] if run[metric] is None else [pytest.approx(run[metric], abs=5.1e-4)]
            )


def test_format_yoy_formats_differences_and_percentages(spark, odd_dir):
    def round_to_two_decimals(value):
        return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0

    expected = [
        (
            *list(row.values())[:4],
            (
                "-"
                if row["diff"] is None
                else f"{round_to_two_decimals(row['diff']):,}".rstrip("0").rstrip(".")
            ),
            "-" if row["pct"] is None else f"{round_to_two_decimals(row['pct'])}%",
        )
        for row in run_sql(yearly_sql.TOTALS_COMPARISON, odd_dir).to_pylist()
    ]
    assert collect_sorted_rows(yearly.format_yoy(spark, odd_dir)) == sorted(expected)
