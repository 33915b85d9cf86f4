"""DuckDB SQL equivalents of the queries in `responses`."""

_WHOLE_NUMBER = "-?[0-9]{1,18}"
_PLAIN_NUMBER = _WHOLE_NUMBER + "([.][0-9]+)?"
_DATE = "%Y-%m-%d"
_DATE_AND_TIME = "%Y-%m-%d %H:%M"


def _parse_timestamp(cell: str, fmt: str) -> str:
    """Build SQL that parses `cell` as a timestamp, yielding NULL unless it round-trips to the same text."""
    parsed = f"try_strptime({cell}, '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {cell} AND year({parsed}) > 0, {parsed}, NULL)"


VALIDATED_RESPONSES = r"""
    SELECT * EXCLUDE (expected), CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status != 200 THEN 'bad_status'
        WHEN (header[1] = if(series = 'stock', 'timestamp', 'time') AND list_sort(header[2:]) = expected)
            IS NOT TRUE THEN 'bad_header' END AS reason
    FROM (
        SELECT *, string_split_regex(body, '\r?\n') AS lines, string_split(lines[1], ',') AS header
        FROM (SELECT DISTINCT * FROM responses))
    LEFT JOIN (SELECT series, list_sort(list(header_name)) AS expected FROM series_fields GROUP BY series)
    USING (series)"""

VALIDATION_RESULTS = f"""
    SELECT response_id, symbol, series,
        CASE WHEN reason IS NULL THEN 'ok' WHEN series = 'stock' THEN 'fatal' ELSE 'skip' END AS verdict, reason
    FROM ({VALIDATED_RESPONSES})"""

_LINES = f"""
    SELECT *, len(cells) = len(header) AND ts IS NOT NULL AND list_bool_and(list_transform(
        cells, lambda cell, place: place = 1 OR cell = '' OR if(header[place] = 'volume',
            regexp_full_match(cell, '{_WHOLE_NUMBER}'), regexp_full_match(cell, '{_PLAIN_NUMBER}')))
        ) AS well_formed
    FROM (
        SELECT *, string_split(line, ',') AS cells,
            if(series = 'VWAP', {_parse_timestamp("cells[1]", _DATE_AND_TIME)}, {_parse_timestamp("cells[1]", _DATE)}) AS ts
        FROM (
            SELECT response_id, symbol, series, header, unnest(lines) AS line,
                generate_subscripts(lines, 1)::INT AS line_no
            FROM ({VALIDATED_RESPONSES}) WHERE reason IS NULL))"""

_CELLS = f"""
    SELECT *, unnest(cells) AS cell, unnest(header) AS header_name,
        generate_subscripts(header, 1)::INT AS column_no
    FROM ({_LINES}) WHERE len(cells) = len(header)"""

VALUE_CELLS = f"""
    SELECT response_id, line_no, column_name, symbol, series, ts, nullif(cell, '') AS cell
    FROM ({_CELLS}) JOIN series_fields USING (series, header_name) WHERE well_formed"""

MALFORMED_LINES = f"""
    SELECT response_id, line_no, symbol, series, line
    FROM ({_LINES}) WHERE line_no > 1 AND line != '' AND NOT well_formed"""


def _price(name: str, sql_type: str = "DOUBLE") -> str:
    return f"(max(cell) FILTER (column_name = '{name}'))::{sql_type} AS {name}"


PRICE_LINES = f"""
    SELECT response_id, line_no, symbol, ts::DATE AS ts, {_price("open")}, {_price("high")}, {_price("low")},
        {_price("close")}, {_price("adjusted_close")}, {_price("volume", "BIGINT")}, {_price("dividend_amount")}
    FROM ({VALUE_CELLS}) WHERE series = 'stock' GROUP BY ALL"""

INDICATOR_CELLS = f"SELECT * EXCLUDE (cell), cell::DOUBLE AS value FROM ({VALUE_CELLS}) WHERE series != 'stock'"

LATEST_RESPONSES = f"""
    WITH good AS (FROM ({VALIDATED_RESPONSES}) WHERE reason IS NULL)
    SELECT symbol, series, max(response_id) AS response_id
    FROM good SEMI JOIN (FROM good WHERE series = 'stock') USING (symbol, refresh_week, attempt) GROUP BY ALL"""

LATEST_VALUES = f"""
    SELECT symbol, series, ts, column_name, cell::DOUBLE AS value
    FROM ({VALUE_CELLS}) SEMI JOIN ({LATEST_RESPONSES}) USING (response_id)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY response_id, ts)"""

LATEST_PRICES = f"""
    FROM ({PRICE_LINES}) SEMI JOIN ({LATEST_RESPONSES}) USING (response_id)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY response_id, ts)"""

COLUMN_TYPES = f"""
    SELECT response_id, column_no, header_name, CASE
        WHEN bool_and(regexp_full_match(cell, '{_WHOLE_NUMBER}')) FILTER (filled) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{_PLAIN_NUMBER}')) FILTER (filled) THEN 'numeric'
        WHEN bool_and({_parse_timestamp("cell", _DATE)} IS NOT NULL) FILTER (filled) THEN 'date'
        WHEN bool_and({_parse_timestamp("cell", _DATE_AND_TIME)} IS NOT NULL) FILTER (filled) THEN 'timestamp'
        ELSE 'string' END AS column_type,
        count(*) FILTER (filled) AS filled_cells
    FROM (SELECT *, line_no > 1 AND cell != '' AS filled FROM ({_CELLS})) GROUP BY ALL"""

RETRY_OUTCOMES = f"""
    WITH counted AS (
        SELECT *, min(attempt) FILTER (reason IS NULL AND series = 'stock')
            OVER (PARTITION BY symbol, refresh_week) AS good_attempt
        FROM ({VALIDATED_RESPONSES}) WHERE attempt BETWEEN 1 AND 10)
    SELECT symbol, refresh_week, count(DISTINCT attempt)::INT AS attempts, good_attempt,
        CASE WHEN good_attempt IS NOT NULL THEN 'refreshed' WHEN attempts = 10 THEN 'skipped' ELSE 'pending' END
            AS outcome,
        (count(DISTINCT series) FILTER (reason IS NULL AND attempt = good_attempt AND series != 'stock'))::INT
            AS indicators_refreshed,
        46 - indicators_refreshed AS indicators_kept
    FROM counted GROUP BY symbol, refresh_week, good_attempt"""
