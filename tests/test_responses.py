"""Test response validation and parsing. All response bodies, including the corrupt ones, are synthetic."""

from barcast.operators.refresh import get_retry_outcomes, get_latest_responses
from barcast.operators.responses import (
    explode_data_lines,
    get_valid_responses,
    infer_column_types,
    get_malformed_lines,
    parse_lines,
    validate_responses,
)
from barcast.plans.responses import parse_price_responses
from barcast.plans.responses_sql import MALFORMED_LINES
from tests.support import assert_matches_sql, at, make_response, table, values


def with_body(response, body):
    return {**response, "body": body}


def test_validation_reports_first_failing_check(spark, catalog):
    responses = [
        make_response(1, "A", "stock"),
        make_response(1, "A", "stock"),
        make_response(2, "A", "stock", status=None),
        make_response(3, "A", "SMA", status=500),
        with_body(make_response(4, "A", "stock"), '{"Note": "slow down"}'),
        with_body(make_response(5, "A", "SMA"), None),
        with_body(make_response(6, "A", "SMA"), "time,sma"),
        make_response(7, "A", "RSI"),
        with_body(make_response(8, "A", "MAMA"), "time,FAMA,MAMA\r\nanything"),
    ]
    assert values(
        validate_responses(table(spark, "responses", responses), catalog),
        "response_id",
        "verdict",
        "reason",
    ) == [
        (1, "ok", None),
        (2, "fatal", "no_answer"),
        (3, "skip", "bad_status"),
        (4, "fatal", "bad_header"),
        (5, "skip", "bad_header"),
        (6, "skip", "bad_header"),
        (7, "skip", "bad_header"),
        (8, "ok", None),
    ]


def test_parsing_maps_fields_by_header_and_rejects_malformed_lines(spark, catalog):
    body = "time,FAMA,MAMA\r\n2024-01-01,2,1\r\n\r\n2024-02-30,2,1\n2024-01-08,None,1\n2024-01-15,,-3.5\n2024-01-22,1"
    responses_df = table(
        spark, "responses", [with_body(make_response(1, "A", "MAMA"), body)] * 2
    )
    lines_df = explode_data_lines(get_valid_responses(responses_df, catalog), catalog)
    assert values(
        parse_lines(lines_df, catalog), "line_no", "ts", "value_1", "value_2"
    ) == [
        (2, at("2024-01-01"), 1.0, 2.0),
        (6, at("2024-01-15"), -3.5, None),
    ]
    assert values(get_malformed_lines(lines_df), "line_no") == [(4,), (5,), (7,)]


def test_very_wide_line_is_flagged_as_malformed_without_error(spark, catalog):
    responses_df = table(
        spark,
        "responses",
        [make_response(1, "A", "SMA", "2024-01-01" + ",1" * 200_000)],
    )
    assert values(explode_data_lines(responses_df, catalog), "well_formed") == [
        (False,)
    ]


def test_parsing_writes_malformed_lines_to_rejects_path(
    spark, awkward_tables, tmp_path
):
    parse_price_responses(spark, awkward_tables, rejects=str(tmp_path))
    expected_sql = f"FROM ({MALFORMED_LINES}) WHERE series = 'stock'"
    assert_matches_sql(spark.read.parquet(str(tmp_path)), expected_sql, awkward_tables)


def test_single_mismatched_value_widens_inferred_column_type(spark):
    bodies = [
        ["2024-01-01,1", "2024-01-08,-2"],
        ["2024-01-01 09:15,1", ",1.5"],
        ["2024-13-01,NaN", "x"],
        [],
    ]
    responses_df = table(
        spark,
        "responses",
        [make_response(n, "A", "SMA", *lines) for n, lines in enumerate(bodies)],
    )
    inferred_types = values(
        infer_column_types(responses_df),
        "response_id",
        "column_no",
        "column_type",
        "filled_cells",
    )
    assert [row[2:] for row in inferred_types] == [
        *[("date", 2), ("bigint", 2)],
        *[("timestamp", 1), ("numeric", 2)],
        *[("string", 1), ("string", 1)],
        *[("string", 0), ("string", 0)],
    ]


def test_indicator_response_requires_prices_from_same_attempt(spark):
    valid_responses = [
        make_response(1, "A", "SMA"),
        make_response(2, "A", "stock"),
        make_response(3, "A", "SMA", attempt=2),
    ]
    assert values(
        get_latest_responses(table(spark, "responses", valid_responses)), "response_id"
    ) == [(1,), (2,)]


def test_week_is_skipped_after_ten_failed_attempts(spark, catalog):
    responses = [
        make_response(n, "given up", "stock", status=500, attempt=n)
        for n in range(1, 11)
    ]
    responses += [
        make_response(11, "given up", "stock", attempt=11),
        make_response(12, "trying", "stock", status=None),
    ]
    responses += [
        make_response(13, "done", "EMA"),
        *(make_response(14, "done", s, attempt=2) for s in ("stock", "SMA")),
    ]
    assert values(
        get_retry_outcomes(table(spark, "responses", responses), catalog).drop(
            "refresh_week"
        )
    ) == [
        ("done", 2, 2, "refreshed", 1, 45),
        ("given up", 10, None, "skipped", 0, 46),
        ("trying", 1, None, "pending", 0, 46),
    ]
