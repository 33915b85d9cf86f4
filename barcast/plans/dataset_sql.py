"""DuckDB reference SQL for the queries in `dataset`."""

from collections.abc import Sequence

from barcast.columns import FEATURES, TARGET, TREE_FEATURES
from barcast.plans.features_sql import PACKED_VALUES

HISTORY_WINDOW = "(PARTITION BY symbol ORDER BY ts)"

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in (*FEATURES, TARGET)
)
_SPLIT = f"if(row_number() OVER {HISTORY_WINDOW} <= count(*) OVER (PARTITION BY symbol) * 4 // 5, 'train', 'test') AS split"


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate that requires all `columns` to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _unpivot(source_sql: str, columns: Sequence[str]) -> str:
    return f"(SELECT split, unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS value FROM ({source_sql}))"


def _aggregate_over_train(agg_func: str, name: str) -> str:
    return f"{agg_func}({name}::DOUBLE) FILTER (split = 'train') OVER ()"


def _scale(name: str, if_constant: float, center: str, spread: str) -> str:
    is_constant = (
        f"{_aggregate_over_train('min', name)} = {_aggregate_over_train('max', name)}"
    )
    return f"if({is_constant}, {if_constant}, ({name} - {center}) / ({spread}))"


def _min_max_scale(name: str) -> str:
    min_expr = _aggregate_over_train("min", name)
    return f"{_scale(name, 0.5, min_expr, _aggregate_over_train('max', name) + ' - ' + min_expr)} AS {name}"


def _standardize(name: str) -> str:
    return _scale(
        name,
        0,
        _aggregate_over_train("avg", name),
        _aggregate_over_train("stddev_pop", name),
    )


DATED_ROWS = f"SELECT DISTINCT row_id, symbol, ts, {_NAN_TO_NULL_COLUMNS} FROM feature_rows WHERE ts IS NOT NULL"
CURRENT_ROWS = (
    f"FROM ({DATED_ROWS}) QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, ts)"
)
NEWEST_ROWS = f"FROM ({CURRENT_ROWS}) QUALIFY ts = max(ts) OVER (PARTITION BY symbol)"

_LABELLED = f"""
    SELECT *, lead(ts) OVER {HISTORY_WINDOW} AS label_ts, lead(adjusted_close) OVER {HISTORY_WINDOW} AS label
    FROM ({CURRENT_ROWS}) QUALIFY {all_not_null((*FEATURES, TARGET, "label"))}"""
EXAMPLES = f"SELECT *, {_SPLIT} FROM ({_LABELLED})"

LATEST_ROW = f"SELECT symbol, ts, {PACKED_VALUES} FROM ({NEWEST_ROWS})"

RECENT_ROWS = f"""
    SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1)::INT AS pos,
        ts, close, adjusted_close
    FROM ({CURRENT_ROWS}) QUALIFY pos >= 1 AND pos < 53"""

FEATURE_VECTORS = f"SELECT symbol, ts, [{', '.join(FEATURES)}] AS features, label, split FROM ({EXAMPLES})"
TREE_VECTORS = f"SELECT symbol, ts, [{', '.join(TREE_FEATURES)}] AS features, label, split FROM ({EXAMPLES})"

BACKWARD_LABELS = f"""
    SELECT *, {_SPLIT}
    FROM (
        SELECT symbol, ts, lag(ts) OVER {HISTORY_WINDOW} AS label_ts, lag(adjusted_close) OVER {HISTORY_WINDOW} AS label
        FROM ({CURRENT_ROWS}) WHERE {all_not_null((*FEATURES, TARGET))} QUALIFY label_ts IS NOT NULL)"""

CALENDAR_SPLIT = f"""
    WITH labelled AS (SELECT symbol, ts, label_ts, label FROM ({_LABELLED})),
    chosen AS (
        FROM (SELECT DISTINCT ts FROM labelled)
        QUALIFY row_number() OVER (ORDER BY ts) = count(*) OVER () * 4 // 5 + 1)
    SELECT *, CASE WHEN ts >= cutoff THEN 'test' WHEN label_ts <= cutoff THEN 'train' ELSE 'gap' END AS split
    FROM (SELECT *, (FROM chosen) AS cutoff FROM labelled)"""

FEATURE_GAPS = f"""
    SELECT feature, count(*) AS row_count, count(*) FILTER (value IS NULL) AS missing_rows,
        count(*) FILTER (value IS NULL AND gaps = 1) AS only_gap_rows
    FROM (
        SELECT unnest({[*FEATURES, TARGET]}) AS feature, unnest(cells) AS value, len(cells) - list_count(cells) AS gaps
        FROM (SELECT [{", ".join((*FEATURES, TARGET))}] AS cells FROM ({CURRENT_ROWS})))
    GROUP BY feature"""

FEATURE_RANGES = f"""
    SELECT split, feature, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
    FROM {_unpivot(EXAMPLES, TREE_FEATURES)} GROUP BY ALL"""

FEATURE_MOMENTS = f"""
    SELECT feature, count(*) AS row_count, avg(value) AS mean_value, stddev_pop(value) AS std_value
    FROM {_unpivot(EXAMPLES, FEATURES)} WHERE split = 'train' GROUP BY ALL"""

MIN_MAX_SCALED = f"""
    SELECT symbol, ts, {", ".join(map(_min_max_scale, TREE_FEATURES))}, label, split
    FROM ({EXAMPLES}) QUALIFY bool_or(split = 'train') OVER ()"""

STANDARDIZED = f"""
    SELECT symbol, ts, [{", ".join(map(_standardize, FEATURES))}] AS features, label, split
    FROM ({EXAMPLES}) QUALIFY bool_or(split = 'train') OVER ()"""
