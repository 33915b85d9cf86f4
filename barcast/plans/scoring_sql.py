"""DuckDB SQL equivalents of the queries in `scoring`."""

from barcast.columns import FEATURES, TREE_FEATURES
from barcast.models.store import MODEL_NAMES
from barcast.plans.dataset_sql import CURRENT_ROWS, EXAMPLES, NEWEST_ROWS, all_not_null

MODEL_PIVOT_COLUMNS = ", ".join(
    f"max(prediction) FILTER (model = '{name}') AS {name}" for name in MODEL_NAMES
)

_INPUTS = f"[{', '.join(FEATURES)}]"
_SELU = (
    "1.0507009873554805e0 * if(z > 0, z, 1.6732632423543772e0 * (exp(least(z, 0)) - 1))"
)


def tree_predictions(query: str, tolerance: float = 0.0) -> str:
    """Build SQL that scores the rows of `query` with both tree models, yielding `row_id`, `model` and `prediction`.

    `tolerance` is added to every split threshold.
    """
    return f"""
        WITH RECURSIVE cells AS MATERIALIZED (
            SELECT row_id, unnest({list(FEATURES)}) AS feature, unnest({_INPUTS}) AS value FROM ({query})),
        walk AS (
            SELECT row_id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0)) AS node_id
            FROM ({query})
            UNION ALL
            SELECT row_id, if(value <= threshold + {tolerance:e}, left_id, right_id)
            FROM walk JOIN tree_nodes USING (node_id) LEFT JOIN cells USING (row_id, feature) WHERE NOT is_leaf)
        SELECT row_id, model, if(model = 'forest', avg(leaf_value), sum(leaf_value)) AS prediction
        FROM walk JOIN tree_nodes USING (node_id) WHERE is_leaf GROUP BY row_id, model"""


def network_predictions(query: str) -> str:
    """Build SQL that scores the rows of `query` with the network, yielding `row_id`, `model` and `prediction`."""
    activations = f"""
        SELECT row_id, list((value - center) / spread ORDER BY input_no) AS signal
        FROM (SELECT row_id, unnest({list(FEATURES)}) AS feature, unnest({_INPUTS}) AS value FROM ({query}))
        JOIN net_inputs USING (feature) GROUP BY row_id"""
    for layer_no, activation_expr in enumerate(
        [_SELU, _SELU, _SELU, _SELU, "z"], start=1
    ):
        activations = f"""
            SELECT row_id, list({activation_expr} ORDER BY unit_no) AS signal
            FROM (
                SELECT row_id, unit_no, bias + list_dot_product(weights, signal) AS z
                FROM (SELECT *, {layer_no} AS layer_no FROM ({activations})) JOIN net_units USING (layer_no))
            GROUP BY row_id"""
    return f"SELECT row_id, 'network' AS model, signal[1] AS prediction FROM ({activations})"


def all_predictions(query: str, tolerance: float = 0.0) -> str:
    """Build SQL that runs all three models on the rows of `query` that have no null features."""
    complete_rows = f"FROM ({query}) WHERE {all_not_null(FEATURES)}"
    return f"({tree_predictions(complete_rows, tolerance)}) UNION ALL ({network_predictions(complete_rows)})"


TREE_SCORES = f"""
    WITH usable AS (FROM ({CURRENT_ROWS}) WHERE {all_not_null(TREE_FEATURES)})
    SELECT symbol, ts, model, prediction FROM usable JOIN ({tree_predictions("FROM usable")}) USING (row_id)"""

NETWORK_SCORES = f"""
    WITH usable AS (FROM ({CURRENT_ROWS}) WHERE {all_not_null(FEATURES)})
    SELECT symbol, ts, prediction FROM usable JOIN ({network_predictions("FROM usable")}) USING (row_id)"""

LATEST_WEEK_SCORES = f"""
    WITH newest AS ({NEWEST_ROWS})
    SELECT symbol, model, ts, adjusted_close, prediction
    FROM (SELECT *, unnest({list(MODEL_NAMES)}) AS model FROM newest)
    LEFT JOIN ({all_predictions("FROM newest")}) USING (row_id, model)"""

SAVED_MODEL_ERROR = f"""
    WITH held_out AS (FROM ({EXAMPLES}) WHERE split = 'test')
    SELECT model, count(*) AS test_rows, sqrt(avg((prediction - label) ** 2)) AS test_rmse,
        sqrt(avg((adjusted_close - label) ** 2)) AS naive_rmse
    FROM held_out JOIN ({all_predictions("FROM held_out")}) USING (row_id) GROUP BY model"""
