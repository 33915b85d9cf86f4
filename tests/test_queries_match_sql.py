"""Every query with a SQL equivalent matches DuckDB's result on edge-case data."""

import pytest

from barcast.plans import (
    bars,
    bars_sql,
    dataset,
    dataset_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    indicators,
    indicators_sql,
    responses,
    responses_sql,
    scoring,
    scoring_sql,
    series,
    series_sql,
)
from tests.support import assert_matches_sql

QUERIES = [
    (bars.bars_weekly, bars_sql.WEEKLY_BARS),
    (bars.bars_intraday, bars_sql.INTRADAY_BARS),
    (bars.bars_weekly_adjusted, bars_sql.ADJUSTED_CLOSES),
    (bars.vwap_intraday, bars_sql.RUNNING_VWAP),
    (bars.vwap_asof_weekly, bars_sql.WEEKLY_VWAP),
    (bars.sma_baseline_error, bars_sql.MOVING_AVERAGE_ERROR),
    (indicators.indicator_sma, indicators_sql.SMA),
    (indicators.indicator_ema, indicators_sql.EMA),
    (indicators.indicator_wma, indicators_sql.WMA),
    (indicators.indicator_dema_tema, indicators_sql.DEMA_TEMA),
    (indicators.indicator_trima, indicators_sql.TRIMA),
    (indicators.indicator_kama, indicators_sql.KAMA),
    (indicators.indicator_t3, indicators_sql.T3),
    (indicators.indicator_bbands, indicators_sql.BBANDS),
    (indicators.indicator_midpoints, indicators_sql.MIDPOINTS),
    (indicators.indicator_sar, indicators_sql.SAR),
    (indicators.indicator_macd, indicators_sql.MACD),
    (indicators.indicator_willr, indicators_sql.WILLR),
    (indicators.indicator_apo_ppo, indicators_sql.APO_PPO),
    (indicators.indicator_momentum, indicators_sql.MOMENTUM),
    (indicators.indicator_bop, indicators_sql.BOP),
    (indicators.indicator_cmo, indicators_sql.CMO),
    (indicators.indicator_aroon, indicators_sql.AROON),
    (indicators.indicator_mfi, indicators_sql.MFI),
    (indicators.indicator_trix, indicators_sql.TRIX),
    (indicators.indicator_ultosc, indicators_sql.ULTOSC),
    (indicators.indicator_true_range, indicators_sql.TRUE_RANGE),
    (indicators.indicator_directional, indicators_sql.DIRECTIONAL),
    (indicators.indicator_ad_adosc, indicators_sql.AD_ADOSC),
    (indicators.indicator_obv, indicators_sql.OBV),
    (indicators.indicator_ht_cycle, indicators_sql.HT_CYCLE),
    (indicators.indicator_mama, indicators_sql.MAMA),
    (indicators.indicator_ht_trendline, indicators_sql.HT_TRENDLINE),
    (indicators.indicator_ht_phase, indicators_sql.HT_PHASE),
    (indicators.indicator_ht_trendmode, indicators_sql.HT_TRENDMODE),
    (features.feature_table, features_sql.FEATURE_TABLE),
    (features.trending_features, features_sql.TRENDING_FEATURES),
    (features.ticks_to_feature_table, features_sql.FEATURES_FROM_TRADES),
    (responses.classify_responses, responses_sql.VALIDATION_RESULTS),
    (responses.parse_price_responses, responses_sql.PRICE_LINES),
    (responses.parse_indicator_responses, responses_sql.INDICATOR_CELLS),
    (responses.malformed_response_lines, responses_sql.MALFORMED_LINES),
    (responses.infer_series_schemas, responses_sql.COLUMN_TYPES),
    (responses.refresh_retry_outcomes, responses_sql.RETRY_OUTCOMES),
    (series.format_trending_series, series_sql.STORED_TRENDING_TABLE),
    (series.responses_to_wide_table, series_sql.FRESH_WIDE_TABLE),
    (series.combine_by_position, series_sql.COMBINED_BY_POSITION),
    (series.combine_cross_size, series_sql.UNKEYED_COMBINE_SIZE),
    (series.score_stored_series, series_sql.STORED_SERIES_SCORES),
    (series.series_staleness, series_sql.STALENESS),
    (dataset.latest_feature_row, dataset_sql.LATEST_ROW),
    (dataset.slice_recent_rows, dataset_sql.RECENT_ROWS),
    (dataset.training_dataset, dataset_sql.FEATURE_VECTORS),
    (dataset.assemble_tree_vectors, dataset_sql.TREE_VECTORS),
    (dataset.label_as_written, dataset_sql.BACKWARD_LABELS),
    (dataset.split_by_calendar, dataset_sql.CALENDAR_SPLIT),
    (dataset.feature_completeness, dataset_sql.FEATURE_GAPS),
    (dataset.feature_ranges, dataset_sql.FEATURE_RANGES),
    (dataset.feature_moments, dataset_sql.FEATURE_MOMENTS),
    (dataset.scale_minmax, dataset_sql.MIN_MAX_SCALED),
    (dataset.scale_zscore, dataset_sql.STANDARDIZED),
    (scoring.score_saved_trees, scoring_sql.TREE_SCORES),
    (scoring.score_saved_network, scoring_sql.NETWORK_SCORES),
    (scoring.saved_model_error, scoring_sql.SAVED_MODEL_ERROR),
    (scoring.score_latest_week, scoring_sql.LATEST_WEEK_SCORES),
    (forecasts.publish_error_log, forecasts_sql.ERROR_LOG),
    (forecasts.bars_to_error_log, forecasts_sql.REPLAYED_ERROR_LOG),
    (forecasts.forecast_error_weekly, forecasts_sql.WEEKLY_ERROR),
    (forecasts.model_leaderboard, forecasts_sql.LEADERBOARD),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, awkward_tables, query, sql):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)
