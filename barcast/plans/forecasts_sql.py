"""DuckDB SQL equivalents of the queries in `forecasts`."""

from barcast.indicators.settings import EPSILON
from barcast.plans.features_sql import WIDE_FROM_PRICES
from barcast.plans.indicators_sql import CURRENT_PRICES
from barcast.plans.scoring_sql import all_predictions

MATCHED_FORECASTS = f"""
    SELECT symbol, ts, model, forecast_id, if(isnan(prediction), NULL, prediction) AS prediction,
        adjusted_close AS actual
    FROM (FROM forecasts QUALIFY row_number() OVER (PARTITION BY symbol, ts, model ORDER BY forecast_id DESC) = 1)
    LEFT JOIN ({CURRENT_PRICES}) USING (symbol, ts)"""

RUNNING_ERROR = """
    count(actual) OVER (PARTITION BY symbol, model ORDER BY ts) AS scored_count,
    sqrt(avg((prediction - actual) ** 2) OVER (PARTITION BY symbol, model ORDER BY ts)) AS running_rmse"""

ERROR_LOG = f"""
    SELECT * EXCLUDE (forecast_id), {RUNNING_ERROR} FROM ({MATCHED_FORECASTS}) WHERE prediction IS NOT NULL"""

REPLAYED_ERROR_LOG = f"""
    WITH wide AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({WIDE_FROM_PRICES}))
    SELECT *, {RUNNING_ERROR}
    FROM (
        SELECT symbol, ts + 7 AS ts, model, prediction
        FROM wide JOIN ({all_predictions("FROM wide", EPSILON)}) USING (row_id))
    LEFT JOIN (SELECT symbol, ts, adjusted_close AS actual FROM ({CURRENT_PRICES})) USING (symbol, ts)"""

WEEKLY_ERROR = f"""
    SELECT model, period, count(*) AS forecast_count, count(prediction - actual) AS scored_count,
        avg((prediction - actual) ** 2) AS mse, sqrt(mse) AS rmse
    FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), 'all']) AS period FROM ({MATCHED_FORECASTS}))
    GROUP BY model, period"""

LEADERBOARD = f"""
    SELECT *, rmse < naive_rmse AS beats_naive,
        (row_number() OVER (PARTITION BY symbol ORDER BY rmse, model))::INT AS place
    FROM (
        SELECT f.symbol, model, count(*) AS weeks, sqrt(avg((prediction - actual) ** 2)) AS rmse,
            sqrt(avg((p.adjusted_close - actual) ** 2)) AS naive_rmse
        FROM ({MATCHED_FORECASTS}) f JOIN ({CURRENT_PRICES}) p ON p.symbol = f.symbol AND p.ts = f.ts - 7
        WHERE prediction + actual + p.adjusted_close IS NOT NULL GROUP BY ALL)"""
