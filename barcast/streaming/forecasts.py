"""Update each symbol's next-week forecast from provider responses or from trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, date_add, sqrt

from barcast.columns import FEATURES, KEYS, TARGET
from barcast.functions.numeric import squared_error
from barcast.indicators import Settings
from barcast.models.scoring import (
    unpivot_predictions,
    add_threshold_tolerance,
    score_rows,
)
from barcast.models.store import MODEL_NAMES, load_models
from barcast.operators.bars import is_valid_tick
from barcast.operators.dataset import add_label
from barcast.operators.features import features_from_traded_weeks
from barcast.operators.series import Series, latest_known_row
from barcast.sources.catalog import Catalog
from barcast.sources.partitioned import Layout, PartitionedTable
from barcast.sources.scratch import cached
from barcast.sources.series_store import SeriesStore
from barcast.sources.tables import wide_schema
from barcast.streaming.refresh import ResponseLog
from barcast.streaming.trade_rollups import WeeklyBarsWithVwap

_SERIES_FORECAST_SCHEMA = """
    symbol string, model string, ts date, target_ts date, adjusted_close double, stale_series int, prediction double"""
_TRADE_FORECAST_SCHEMA = """
    symbol string, model string, ts date, adjusted_close double, prediction double, scored_count bigint, rmse double"""


class RefreshForecasts:
    """Refreshes the series in `store` and maintains the `responses` log and `forecasts` table in `folder`.

    A symbol is forecast only after its prices have been refreshed from a response. An indicator whose request failed
    falls back to its last stored point and is counted in `stale_series`. Every batch rewrites the affected shards,
    so their CSV files are compressed.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        store: str,
        models: str,
        folder: str,
        layout: Layout = Layout(),
    ):
        self._models = load_models(spark, models)
        self._catalog = catalog
        layout = layout.settled(spark, folder)
        self._store = SeriesStore(spark, store, catalog, compression="gzip")
        self.log = ResponseLog(spark, catalog, f"{folder}/responses", layout)
        self.table = PartitionedTable(
            spark,
            f"{folder}/forecasts",
            _SERIES_FORECAST_SCHEMA,
            {"bucket": layout.bucket},
        )

    def update(self, responses: DataFrame) -> None:
        """Process a batch of responses. Only symbols with a valid response are refreshed and rescored."""
        with self.log.taking_in(responses) as (buckets, symbols):
            if not buckets:
                return
            with cached(self.log.winners(buckets, symbols)) as latest_responses:
                self._store.replace(
                    latest_responses, self.log.series_of(latest_responses, buckets)
                )
            prices, points = self._store.read()
            refreshed_prices = prices.filter("refreshed").join(
                symbols, "symbol", "left_semi"
            )
            features = latest_known_row(Series(refreshed_prices, points), self._catalog)
            scored = score_rows(
                features, self._models, (*KEYS, TARGET, "stale_series"), FEATURES
            )
            forecasts = unpivot_predictions(scored, MODEL_NAMES).withColumn(
                "target_ts", date_add("ts", 7)
            )
            self.table.replace(buckets, symbols, forecasts)


class TradeForecasts:
    """Maintains `weekly_bars`, `features` and `forecasts` (with each model's cumulative RMSE) in `folder`.

    A dividend or split changes all earlier adjusted closes, so each batch recomputes its symbols' weekly features
    from their stored bars. Only weeks with ticks in the batch are re-aggregated into bars.
    """

    def __init__(
        self,
        actions: DataFrame,
        models: str,
        folder: str,
        layout: Layout = Layout(),
        settings: Settings = Settings(),
    ):
        spark = actions.sparkSession
        self._models = add_threshold_tolerance(load_models(spark, models))
        self._actions, self._settings = actions, settings
        partition_spec = {"bucket": layout.settled(spark, folder).bucket}
        self._weeks = WeeklyBarsWithVwap(spark, folder, layout)
        self.features = PartitionedTable(
            spark, f"{folder}/features", wide_schema(), partition_spec
        )
        self.table = PartitionedTable(
            spark, f"{folder}/forecasts", _TRADE_FORECAST_SCHEMA, partition_spec
        )

    def update(self, ticks: DataFrame) -> None:
        """Update the weekly bars, features and forecasts from a batch of ticks."""
        self._weeks.update(ticks)
        with cached(
            ticks.filter(is_valid_tick()).select("symbol").distinct()
        ) as symbols:
            buckets = self.table.partitions_of(symbols)

            def filter_by_symbols(df: DataFrame) -> DataFrame:
                return df.join(symbols, "symbol", "left_semi")

            weekly_bars = filter_by_symbols(self._weeks.table.read(buckets))
            wide = features_from_traded_weeks(
                weekly_bars, filter_by_symbols(self._actions), settings=self._settings
            )
            self.features.replace(buckets, symbols, wide)
            self.table.replace(
                buckets,
                symbols,
                self._forecasts(filter_by_symbols(self.features.read(buckets))),
            )

    def _forecasts(self, wide: DataFrame) -> DataFrame:
        """Return the latest week's predictions with error metrics over all earlier weeks."""
        scored = unpivot_predictions(
            add_label(score_rows(wide, self._models, (*KEYS, TARGET), FEATURES)),
            MODEL_NAMES,
        )
        error = squared_error(actual="label")
        window = Window.partitionBy("symbol", "model")
        metrics = {
            "scored_count": count(error).over(window),
            "rmse": sqrt(avg(error).over(window)),
        }
        return scored.withColumns(metrics).filter("label_ts IS NULL")
