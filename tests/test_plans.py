"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from barcast.plans import (
    bars,
    dataset,
    features,
    forecasts,
    indicators,
    responses,
    series,
)


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    """Yield a function that returns a query's physical plan, with auto-broadcast disabled to mimic large tables."""

    def explain(query):
        query(spark, tiny_tables).explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_pre_shuffle_operators(plan):
    """Return the operators between each file scan and its first downstream shuffle."""
    path, branches = {}, []
    for indent, operator in re.findall(r"^([ :+-]*)(\w+)", plan, re.MULTILINE):
        path = {depth: name for depth, name in path.items() if depth < len(indent)} | {
            len(indent): operator
        }
        if operator == "FileScan":
            branches.append(" ".join(path.values()).rpartition("Exchange ")[2])
    return branches


@pytest.mark.parametrize(
    "query",
    [
        bars.bars_weekly_adjusted,
        bars.vwap_intraday,
        bars.sma_baseline_error,
        features.trending_features,
        responses.infer_series_schemas,
        responses.refresh_retry_outcomes,
        series.combine_by_position,
        series.combine_cross_size,
        series.score_stored_series,
        series.series_staleness,
        dataset.latest_feature_row,
        dataset.split_by_calendar,
        dataset.feature_moments,
        forecasts.model_leaderboard,
        forecasts.forecast_error_quantiles,
    ],
)
def test_query_reduces_rows_before_first_shuffle_and_avoids_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    branches = get_pre_shuffle_operators(plan)
    assert branches and all(
        re.search("Aggregate|WindowGroupLimit", branch) for branch in branches
    )


def test_asof_join_and_all_indicators_share_one_shuffle_and_one_python_pass(plan_of):
    plan = plan_of(features.trending_features)
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert plan.count("MapInArrow") == 1
    assert plan.count("Sort [") == 1


def test_windowed_indicators_run_in_jvm_and_prune_unused_expressions(plan_of):
    plan = plan_of(indicators.indicator_sma)
    assert not re.search("MapInArrow|lag|dividend_amount", plan)
    assert "Window" not in plan_of(indicators.indicator_bop)


def test_weekly_bars_push_down_filters_and_aggregate_without_sorting(plan_of):
    plan = plan_of(bars.bars_weekly)
    assert "GreaterThan(price" in plan
    assert not re.search("Sort|received_at", plan)


def test_classification_does_not_shuffle_response_bodies(plan_of):
    assert not re.search("Exchange.*body", plan_of(responses.classify_responses))
