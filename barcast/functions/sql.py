"""Build wide expressions as SQL text.

Every `Column` object costs several calls into the JVM. For a row of sixty columns that adds up to more
time than a small batch takes to run, so the widest expressions are handed over as text.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """A column name, quoted."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A text value, quoted."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(texts: Iterable[str]) -> Column:
    """A constant array of texts."""
    return expr(f"CAST(array({', '.join(map(literal, texts))}) AS array<string>)")


def is_one_of(name: str, texts: Iterable[str]) -> Column:
    """Whether the named column holds one of the texts."""
    return expr(f"{identifier(name)} IN ({', '.join(map(literal, texts)) or 'NULL'})")


def lookup(key: str, mapping: Mapping[str, object], value_type: str) -> Column:
    """What `mapping` holds for the text of the SQL expression `key`, else null. The map is a constant."""
    return expr(
        f"from_json({literal(json.dumps(mapping))}, 'map<string, {value_type}>')[{key}]"
    )


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """The named columns, in that order."""
    return rows.selectExpr(*map(identifier, names))
