"""Streaming jobs converge to the batch result regardless of arrival order or where they are interrupted."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from barcast.columns import TRENDING_INDICATORS
from barcast.indicators import add_indicators
from barcast.operators.bars import build_intraday_bars, clean_ticks, weekly_bars
from barcast.operators.vwap import compute_daily_vwap
from barcast.sources import partitioned
from barcast.sources.partitioned import Layout
from barcast.sources.tables import stream_table
from barcast.streaming.error_log import ErrorLog, union_forecasts_and_prices
from barcast.streaming.features import FeatureTable
from barcast.streaming.indicators import read_indicator_log, run_indicator_log
from barcast.streaming.intraday import (
    get_closing_time,
    read_intraday_bars,
    read_late_ticks,
    run_intraday_bars,
    send_heartbeat,
)
from barcast.streaming.latest_rows import read_latest_rows, run_latest_rows
from barcast.streaming.refresh import RefreshLoop
from barcast.streaming.runner import run_updates
from barcast.streaming.scoring import EvaluationLog, PredictionLog
from barcast.streaming.trade_rollups import DailyVwap, WeeklyBars
from barcast.streaming.warehouse import ForecastResults, WeeklyPrices
from tests.support import (
    assert_same_rows,
    at,
    make_bar,
    make_feature_row,
    make_response,
    table,
    values,
    week,
)


def make_tick(tick_id, traded, price, received=None, symbol="A"):
    return (
        tick_id,
        symbol,
        at(f"2024-01-{traded}"),
        price,
        10,
        at(f"2024-01-{received or traded}"),
    )


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    """Trigger compaction on the second append so that later batches run against compacted logs."""
    monkeypatch.setattr(partitioned, "MAX_APPENDS", 1)


@pytest.fixture
def folders(tmp_path):
    return tuple(str(tmp_path / name) for name in ("feed", "output", "checkpoint"))


def append_to_feed(spark, feed, table_name, rows):
    table(spark, table_name, rows).coalesce(1).write.parquet(feed, mode="append")


def get_file_paths(df):
    return set(values(df.selectExpr("_metadata.file_path")))


def apply_batches(spark, job, table_name, batches):
    """Apply each batch, then replay the last one to simulate a restart."""
    for rows in [*batches, batches[-1]]:
        job.update(table(spark, table_name, rows))


@pytest.mark.parametrize(
    ("job_type", "grain", "in_one_go"),
    [
        (WeeklyBars, "week", weekly_bars),
        (DailyVwap, "day", lambda df: compute_daily_vwap(build_intraday_bars(df))),
    ],
)
def test_late_and_duplicate_ticks_count_once_in_their_event_time_period(
    spark, tmp_path, job_type, grain, in_one_go
):
    first = [
        make_tick(2, "02 10:00", 5.0),
        make_tick(3, "09 10:00", 6.0),
        make_tick(4, "02 10:00", 7.0, symbol="B"),
    ]
    second = [
        make_tick(1, "02 09:59", 4.0, received="20 00:00"),
        first[0],
        make_tick(5, "02 11:00", -1.0),
    ]
    job = job_type(spark, str(tmp_path), Layout(grain))
    apply_batches(spark, job, "ticks", [first, [], second])
    assert_same_rows(
        job.table.read(), in_one_go(clean_ticks(table(spark, "ticks", first + second)))
    )


def test_stream_resumes_without_duplicates_after_post_write_failure(spark, folders):
    feed, output, checkpoint = folders
    for rows in (
        [make_bar(5, "A", 0), make_bar(6, "A", 9)],
        [make_bar(7, "A", 0, 11.0, close=None)],
        [make_bar(1, "A", 0, 9.0)],
    ):
        append_to_feed(spark, feed, "weekly_bars", rows)
    job, batch_sizes = WeeklyPrices(spark, output), []

    def process_batch(batch_df):
        job.update(batch_df)
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        run_updates(
            stream_table(spark, feed, "weekly_bars", 1), process_batch, checkpoint
        )
    run_updates(stream_table(spark, feed, "weekly_bars", 1), process_batch, checkpoint)
    assert batch_sizes == [2, 1, 1, 1]
    assert values(
        job.table.read(), "ts", "bar_id", "first_bar_id", "open", "close"
    ) == [
        (week(0), 7, 1, 11.0, None),
        (week(9), 6, 6, 10.0, 11.0),
    ]


def test_intraday_bars_are_emitted_once_after_allowed_lateness(spark, folders):
    feed, output, checkpoint = folders

    def run_and_collect_bars():
        run_intraday_bars(stream_table(spark, feed, "ticks", 1), output, checkpoint)
        return values(
            read_intraday_bars(spark, output), "ts", "open", "close", "tick_count"
        )

    boundary_tick = make_tick(3, "02 10:02", 3.0, received="02 10:25")
    future_dated_tick = make_tick(2, "05 10:00", 2.0, received="02 10:06")
    append_to_feed(
        spark,
        feed,
        "ticks",
        [make_tick(1, "02 10:05", 1.0), future_dated_tick, boundary_tick],
    )
    assert run_and_collect_bars() == []

    late_tick = make_tick(5, "02 10:14", 5.0, received="02 10:25:00.000001")
    on_time_tick = make_tick(4, "02 10:01", 4.0, received="02 10:25")
    append_to_feed(
        spark,
        feed,
        "ticks",
        [boundary_tick, on_time_tick, late_tick, make_tick(6, "02 10:30", 6.0)],
    )
    finalized_bar = (at("2024-01-02 10:00"), 4.0, 1.0, 3)
    assert run_and_collect_bars() == [finalized_bar]

    send_heartbeat(spark, feed, at("2024-01-06"))
    assert run_and_collect_bars() == [
        finalized_bar,
        (at("2024-01-02 10:30"), 6, 6, 1),
        (at("2024-01-05 10:00"), 2, 2, 1),
    ]
    assert values(read_late_ticks(spark, output)) == [late_tick]


def test_valid_ticks_are_aggregated_or_logged_as_late_and_closed_feed_can_resume(
    spark, folders
):
    feed, output, checkpoint = folders
    first = make_tick(2, "02 10:00", 1.0)
    out_of_order = make_tick(3, "02 09:00", 2.0)
    next_day = make_tick(4, "03 10:00", 3.0)
    append_to_feed(
        spark, feed, "ticks", [(1, None, None, None, None, at("2030-01-01"))]
    )
    for rows in ([first], [out_of_order, next_day]):
        append_to_feed(spark, feed, "ticks", rows)
        send_heartbeat(spark, feed, get_closing_time(table(spark, "ticks", rows)))
        run_intraday_bars(stream_table(spark, feed, "ticks", 1), output, checkpoint)
    assert values(read_intraday_bars(spark, output), "close") == [(1.0,), (3.0,)]
    assert values(read_late_ticks(spark, output)) == [out_of_order]


def test_indicator_log_resumes_from_state_and_ignores_revisions(spark, folders):
    feed, output, checkpoint = folders
    accepted = [make_bar(10 * n, "A", 2 * n, 20 + n % 7 + n / 3) for n in range(45)] + [
        make_bar(900, "B", 0)
    ]
    ignored = [
        make_bar(41, "A", 8, 99.0),
        make_bar(42, "A", 3, 99.0),
        make_bar(43, "A", 200, volume=None),
        accepted[4],
    ]
    append_to_feed(spark, feed, "weekly_bars", accepted[:5] + ignored[:1])
    append_to_feed(spark, feed, "weekly_bars", ignored[1:] + accepted[5:30][::-1])
    run_indicator_log(stream_table(spark, feed, "weekly_bars", 1), output, checkpoint)
    append_to_feed(spark, feed, "weekly_bars", accepted[30:])
    run_indicator_log(stream_table(spark, feed, "weekly_bars", 1), output, checkpoint)
    weekly_indicators = [name for name in TRENDING_INDICATORS if name != "VWAP"]
    assert_same_rows(
        read_indicator_log(spark, output),
        add_indicators(table(spark, "weekly_bars", accepted), weekly_indicators),
    )


def test_batch_recomputes_only_affected_symbols_and_weeks(spark, tmp_path, monkeypatch):
    def spy_on(job, method_name):
        original = getattr(job, method_name)

        def spy(df, *args):
            recomputed_symbols.append(values(df, "symbol"))
            return original(df, *args)

        monkeypatch.setattr(job, method_name, spy)

    recomputed_symbols = []
    features_job = FeatureTable(
        table(spark, "ticks", []), str(tmp_path / "features"), indicators=["OBV"]
    )
    bars_job = WeeklyBars(spark, str(tmp_path / "bars"))
    features_job.update(
        table(spark, "weekly_bars", [make_bar(1, "A", 0), make_bar(2, "B", 0)])
    )
    bars_job.update(
        table(
            spark,
            "ticks",
            [make_tick(1, "02 10:00", 1.0), make_tick(2, "09 10:00", 1.0, symbol="B")],
        )
    )
    spy_on(features_job, "compute")
    spy_on(bars_job, "roll_up")
    features_job.update(table(spark, "weekly_bars", [make_bar(3, "A", 1)]))
    bars_job.update(table(spark, "ticks", [make_tick(3, "09 10:00", 1.0)]))
    assert recomputed_symbols == [[("A",), ("A",)], [("A",)]]
    assert features_job.table.read().count() == bars_job.table.read().count() == 3


def test_replayed_batch_restores_partitions_lost_in_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    def fail_mid_overwrite(*_, **__):
        (partition_file,) = tmp_path.glob(
            "features/bucket=0/period=2024-03-01/*.parquet"
        )
        partition_file.unlink()
        raise InterruptedError

    ticks_df = table(spark, "ticks", [])
    first = [make_bar(1, "A", 0), make_bar(2, "B", 9)]
    second = [make_bar(3, "A", 10)]
    job = FeatureTable(ticks_df, str(tmp_path), Layout("month"), ["OBV"])
    apply_batches(spark, job, "weekly_bars", [first])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.table, "overwrite", fail_mid_overwrite)
        job.update(table(spark, "weekly_bars", second))
    job.update(table(spark, "weekly_bars", second))
    assert values(job.table.read(), "symbol", "ts") == [
        ("A", week(0)),
        ("A", week(10)),
        ("B", week(9)),
    ]


def test_revised_features_are_written_without_a_staged_copy(spark, tmp_path):
    job = FeatureTable(table(spark, "ticks", []), str(tmp_path), indicators=["OBV"])
    for rows in ([make_bar(1, "A", 0), make_bar(2, "B", 0)], [make_bar(3, "A", 1)]):
        job.update(table(spark, "weekly_bars", rows))
    written_df = spark.read.parquet(*map(str, tmp_path.glob("features/**/*.parquet")))
    assert values(written_df, "symbol", "ts") == [
        ("A", week(0)),
        ("A", week(1)),
        ("B", week(0)),
    ]


def test_latest_rows_apply_corrections_and_ignore_older_weeks(spark, folders):
    feed, output, checkpoint = folders
    first = [
        make_feature_row(1, "A", 5),
        make_feature_row(2, "B", 5),
        make_feature_row(3, "C", None),
    ]
    second = [make_feature_row(4, "A", 4), make_feature_row(5, "B", 5, sma=math.nan)]
    for rows in (first, second, first):
        append_to_feed(spark, feed, "feature_rows", rows)
        run_latest_rows(stream_table(spark, feed, "feature_rows"), output, checkpoint)
    assert values(read_latest_rows(spark, output), "symbol", "row_id", "sma") == [
        ("A", 1, 10.0),
        ("B", 5, None),
    ]


def test_each_complete_row_is_scored_once(spark, tiny_tables, tmp_path):
    first = [make_feature_row(1, "A", 0, adjusted_close=None)] * 2 + [
        make_feature_row(2, "A", 1, t3=None)
    ]
    job = PredictionLog(spark, tiny_tables, str(tmp_path))
    apply_batches(
        spark,
        job,
        "feature_rows",
        [
            first,
            [first[0], make_feature_row(3, "A", 0), make_feature_row(4, "A", None)],
        ],
    )
    assert values(job.table.read().na.drop(), "row_id") == [(1,), (3,)]


def test_evaluation_backfills_actuals_and_retracts_incomplete_rows(
    spark, tiny_tables, tmp_path
):
    first = [
        make_feature_row(1, "A", 0),
        make_feature_row(2, "A", 10, 20.0),
        make_feature_row(3, "A", 20, 30.0),
    ]
    second = [
        make_feature_row(4, "A", 5, 15.0),
        make_feature_row(5, "A", 10, 21.0, sma=None),
    ]
    job = EvaluationLog(spark, tiny_tables, str(tmp_path))
    apply_batches(spark, job, "feature_rows", [first, second])
    log = values(
        job.table.read().filter("model = 'forest'"),
        "ts",
        "actual",
        "prediction",
        "running_rmse",
    )
    assert [row[:2] for row in log] == [
        (week(0), 15.0),
        (week(5), 21.0),
        (week(20), None),
    ]
    assert log[2][3] == pytest.approx(
        math.hypot(log[0][2] - 15, log[1][2] - 21) / math.sqrt(2)
    )


FORECAST_PRICE_BATCHES = [
    (
        [(1, "A", week(0), "forest", math.nan), (2, "A", week(0), "forest", 13.0)],
        [make_bar(1, "A", 9, 20.0)],
    ),
    (
        [
            (3, "A", week(0), "forest", 12.0),
            (4, "A", week(9), "forest", 24.0),
            (5, "A", week(20), "forest", 1.0),
        ],
        [],
    ),
    (
        [],
        [
            make_bar(2, "A", 0, adjusted_close=None),
            make_bar(3, "A", 0, 10.0),
            make_bar(4, "A", 0, 11.0),
            make_bar(5, "B", 0),
        ],
    ),
]


def apply_forecast_price_batches(spark, job, order):
    for forecasts, bars in (FORECAST_PRICE_BATCHES[index] for index in order):
        job.update(
            union_forecasts_and_prices(
                table(spark, "forecasts", forecasts), table(spark, "weekly_bars", bars)
            )
        )
    return values(job.table.read().drop("symbol", "model"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 0)])
def test_error_log_keeps_earliest_versions_regardless_of_arrival_order(
    spark, tmp_path, order
):
    assert apply_forecast_price_batches(
        spark, ErrorLog(spark, str(tmp_path)), order
    ) == [
        (week(0), 13.0, 10.0, 1, 3.0),
        (week(9), 24.0, 20.0, 2, math.sqrt(12.5)),
    ]


def make_batch_with_known_errors(spark, *symbol_weeks):
    """Build a batch with a price of 10 and a forecast of 10 + n for each (symbol, week number n) pair."""
    forecasts_df = table(
        spark,
        "forecasts",
        [(n, symbol, week(n), "forest", 10.0 + n) for symbol, n in symbol_weeks],
    )
    return union_forecasts_and_prices(
        forecasts_df,
        table(spark, "weekly_bars", [make_bar(n, s, n, 10.0) for s, n in symbol_weeks]),
    )


def assert_running_errors(job, symbol, errors):
    actual = values(
        job.table.read().filter(f"symbol = '{symbol}'"), "scored_count", "running_rmse"
    )
    counts = range(1, len(errors) + 1)
    assert actual == [
        (n, pytest.approx(math.hypot(*errors[:n]) / math.sqrt(n))) for n in counts
    ]


def test_running_errors_update_incrementally_and_replay_only_symbols_with_late_data(
    spark, tmp_path, monkeypatch
):
    def match_spy(recent_df):
        processed_keys.update(values(recent_df, "symbol", "ts"))
        return ErrorLog.match(job, recent_df)

    job = ErrorLog(spark, str(tmp_path))
    processed_keys = set()
    job.update(
        make_batch_with_known_errors(
            spark, *((symbol, n) for symbol in "ABC" for n in (1, 15, 30))
        )
    )
    monkeypatch.setattr(job, "match", match_spy)
    job.update(make_batch_with_known_errors(spark, ("A", 31), ("B", 16)))
    assert processed_keys == {
        ("A", week(30)),
        ("A", week(31)),
        ("B", week(15)),
        ("B", week(16)),
        ("B", week(30)),
    }
    for symbol, errors in {
        "A": (1, 15, 30, 31),
        "B": (1, 15, 16, 30),
        "C": (1, 15, 30),
    }.items():
        assert_running_errors(job, symbol, errors)


def test_running_errors_recover_from_lost_totals_partition(
    spark, tmp_path, monkeypatch
):
    def fail_mid_overwrite(*_, **__):
        (partition_file,) = tmp_path.glob("totals/bucket=0/period=2024-01-01/*.parquet")
        partition_file.unlink()
        raise InterruptedError

    job = ErrorLog(spark, str(tmp_path))
    job.update(make_batch_with_known_errors(spark, ("A", 1), ("B", 2), ("B", 15)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job._totals, "overwrite", fail_mid_overwrite)
        job.update(make_batch_with_known_errors(spark, ("A", 3), ("B", 16)))
    job.update(make_batch_with_known_errors(spark, ("A", 3), ("B", 16)))
    assert_running_errors(job, "A", (1, 3))
    assert_running_errors(job, "B", (2, 15, 16))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 0)])
def test_forecast_results_keep_latest_versions_regardless_of_arrival_order(
    spark, tmp_path, order
):
    assert apply_forecast_price_batches(
        spark, ForecastResults(spark, str(tmp_path)), order
    ) == [
        (week(0), 3, 12.0, 11.0, 1.0),
        (week(9), 4, 24.0, 20.0, 16.0),
        (week(20), 5, 1.0, None, None),
    ]


def test_refresh_loop_defers_indicator_until_its_prices_arrive(
    spark, catalog, tmp_path
):
    first = [
        make_response(
            1, "A", "stock", "2024-01-01,1,1,1,1,1,1,0", "2024-01-15,1,1,1,1,1,1,0"
        ),
        make_response(2, "A", "EMA", "2024-01-08,5"),
        make_response(3, "B", "stock", "2024-01-01,1,1,1,1,1,1,0"),
        make_response(5, "A", "SMA", "2024-01-08,7", attempt=2),
    ]
    second = [
        make_response(
            4,
            "A",
            "stock",
            "2024-01-08,2,2,2,2,2,2,0",
            "2024-01-01,1,1,1,1,1,1,0",
            attempt=2,
        ),
        make_response(6, "A", "EMA", status=429, attempt=2),
        make_response(7, "B", "stock", attempt=2),
    ]
    loop = RefreshLoop(spark, catalog.only(["SMA", "EMA"]), str(tmp_path))
    apply_batches(spark, loop, "responses", [first, second])
    assert values(loop.latest_rows(), "symbol", "ts", "open", "sma", "ema") == [
        ("A", week(1), 2.0, 7.0, 5.0)
    ]
    assert values(loop.wide.read(), "symbol", "ts") == [("A", week(0)), ("A", week(1))]
    assert values(loop.log.failed_requests(), "response_id", "verdict") == [(6, "skip")]
    assert values(loop.series().points, "series", "value_1") == [
        ("EMA", 5.0),
        ("SMA", 7.0),
    ]


def test_refresh_loop_uses_latest_eligible_response_regardless_of_arrival_order(
    spark, catalog, tmp_path
):
    prices = [
        make_response(n, "A", "stock", f"2024-01-01,{n},1,1,1,1,1,0", attempt=n)
        for n in (1, 2)
    ]
    older, newer, orphaned = (
        make_response(3 + n, "A", "SMA", f"2024-01-01,{n}", attempt=a)
        for n, a in enumerate((2, 1, 3))
    )
    loop = RefreshLoop(spark, catalog.only(["SMA"]), str(tmp_path))
    for rows in ([*prices, orphaned], [newer], [older, prices[0]]):
        loop.update(table(spark, "responses", rows))
    assert values(loop.latest_rows(), "open", "sma") == [(2.0, 1.0)]
