"""Weekly refresh logic: response selection, retry outcomes and staleness checks.

A refresh requests a symbol's prices and then each indicator. If the price request fails, the whole
attempt is discarded and retried. If an indicator request fails, that series keeps its previous version.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    min_by,
    size,
    struct,
    try_element_at,
    when,
)

from barcast.columns import PRICE_SERIES
from barcast.functions.dates import utc_date
from barcast.functions.sql import is_one_of, string_array
from barcast.operators.responses import (
    explode_data_lines,
    failure_reason,
    parse_lines,
    deduplicate_responses,
)
from barcast.operators.series import is_prices
from barcast.sources.catalog import Catalog

MAX_ATTEMPTS = 10

ATTEMPT_KEYS = ("symbol", "refresh_week", "attempt")
SERIES_KEYS = ("symbol", "series")


def get_candidate_responses(
    valid_df: DataFrame, successful_attempts_df: DataFrame
) -> DataFrame:
    """Return each series' active response (`in_use`) and any newer valid ones that may become active.

    A response is eligible if its attempt is in `successful_attempts_df`, and the latest eligible response
    is active. The first aggregation reduces repeated requests to one row per series and attempt.
    """
    latest_df = valid_df.groupBy(*ATTEMPT_KEYS, "series").agg(
        F.max("response_id").alias("response_id")
    )
    eligible_attempts_df = (
        successful_attempts_df.select(*ATTEMPT_KEYS)
        .distinct()
        .withColumn("counts", lit(True))
    )
    active_id = F.max(when(col("counts"), col("response_id"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        latest_df.join(eligible_attempts_df, list(ATTEMPT_KEYS), "left")
        .withColumn("winner", active_id)
        .filter("winner IS NULL OR response_id >= winner")
        .selectExpr(
            "response_id", "series", *ATTEMPT_KEYS, "response_id <=> winner AS in_use"
        )
    )


def get_latest_responses(valid_df: DataFrame) -> DataFrame:
    """Per symbol and series, return the ID and attempt of the latest valid response whose attempt fetched prices."""
    return (
        get_candidate_responses(valid_df, valid_df.filter(is_prices()))
        .filter("in_use")
        .drop("in_use")
    )


def parse_series(valid_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse valid responses into stacked series, keeping each response's first well-formed line per timestamp.

    If the responses are partitioned by ID, their lines need no shuffle. The sort is cheap because the
    provider already sends them in descending timestamp order.
    """
    recency_window = Window.partitionBy("response_id", "series").orderBy(
        desc("ts"), "line_no"
    )
    parsed_df = parse_lines(explode_data_lines(valid_df, catalog), catalog).withColumn(
        "stamp_above", lag("ts").over(recency_window)
    )
    return parsed_df.filter("ts IS DISTINCT FROM stamp_above").drop(
        "response_id", "line_no", "stamp_above"
    )


def parse_latest_series(
    responses_df: DataFrame, latest_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Parse only the responses selected by `get_latest_responses` into stacked series."""
    return parse_series(
        deduplicate_responses(responses_df).join(latest_df, "response_id", "left_semi"),
        catalog,
    )


def get_retry_outcomes(
    responses_df: DataFrame, catalog: Catalog, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each symbol and week as refreshed, skipped after `max_attempts`, or pending."""
    valid_series = when(failure_reason(catalog).isNull(), col("series"))
    attempts_df = (
        responses_df.filter(col("attempt").between(1, max_attempts))
        .groupBy(*ATTEMPT_KEYS)
        .agg(collect_set(valid_series).alias("good_series"))
    )
    successful_attempt = when(
        array_contains("good_series", PRICE_SERIES), col("attempt")
    )
    weekly_df = attempts_df.groupBy("symbol", "refresh_week").agg(
        count("*").cast("int").alias("attempts"),
        F.min(successful_attempt).alias("good_attempt"),
        coalesce(min_by(size("good_series") - 1, successful_attempt), lit(0)).alias(
            "indicators_refreshed"
        ),
    )
    outcome = (
        when(col("good_attempt").isNotNull(), "refreshed")
        .when(col("attempts") == max_attempts, "skipped")
        .otherwise("pending")
    )
    return weekly_df.select(
        "symbol",
        "refresh_week",
        "attempts",
        "good_attempt",
        outcome.alias("outcome"),
        "indicators_refreshed",
        (len(catalog.indicators) - col("indicators_refreshed")).alias(
            "indicators_kept"
        ),
    )


def compute_staleness(
    points_df: DataFrame, bars_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute how far each indicator series lags behind the prices, for every symbol in `points_df`."""
    # Keep series outside the catalog so their symbols are still reported. Grouping them under one name
    # adds only a single map entry.
    series_key = when(is_one_of("series", catalog.indicators), col("series")).otherwise(
        PRICE_SERIES
    )
    stats_struct = struct(
        count_distinct("ts").alias("points"), utc_date(F.max("ts")).alias("newest")
    )
    stats_df = (
        points_df.groupBy("symbol", series_key.alias("series"))
        .agg(stats_struct.alias("extent"))
        .groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct("series", "extent"))).alias("extents")
        )
    )
    latest_bars_df = bars_df.groupBy("symbol").agg(F.max("ts").alias("newest_bar"))
    lag_days = datediff("newest_bar", "newest_point")
    state = (
        when(col("point_count") == 0, "missing")
        .when(col("newest_bar").isNull(), "no_prices")
        .when(lag_days > 0, "stale")
        .otherwise("fresh")
    )
    series_stats = try_element_at("extents", col("series"))
    return (
        stats_df.join(latest_bars_df, "symbol", "left")
        .withColumn("series", explode(string_array(catalog.indicators)))
        .select(
            *SERIES_KEYS,
            coalesce(series_stats["points"], lit(0)).alias("point_count"),
            series_stats["newest"].alias("newest_point"),
            "newest_bar",
        )
        .withColumns(
            {"days_behind": when(lag_days < 0, 0).otherwise(lag_days), "state": state}
        )
    )
