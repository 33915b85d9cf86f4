"""Canonical JSON serialization and validation of tool arguments against common JSON Schema keywords."""

import json
import math
import re
from collections.abc import Iterator, Mapping

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the JSON type it applies to and its validation predicate.
_LIMIT_VALIDATORS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: set(names) <= set(value)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_MAX_DEPTH = 100
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def parse_json(text: str) -> object:
    """Parse strict JSON, converting whole numbers to integers. Raise `ValueError` if invalid or nested too deeply."""
    try:
        value = json.loads(text, parse_float=_number, parse_constant=_number)
    except RecursionError:
        raise ValueError("JSON is nested too deeply") from None
    level = [value]
    for _ in range(_MAX_DEPTH):
        containers = [
            node.values() if isinstance(node, dict) else node
            for node in level
            if isinstance(node, dict | list)
        ]
        if not containers:
            return value
        level = [child for container in containers for child in container]
    raise ValueError("JSON is nested too deeply")


def canonical_json(value: object) -> str:
    """Serialize a value to canonical JSON with sorted keys, no whitespace and minimal escaping."""
    text = json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def check_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` if the schema uses a keyword or type that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    unsupported = (
        set(schema)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - set(_LIMIT_VALIDATORS)
    ) | (set(_type_names(schema)) - set(_JSON_TYPES))
    if unsupported:
        raise ValueError(
            f"unsupported in a tool schema: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield `path:keyword` for each schema constraint that a parsed value violates."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}:unexpected",)
        return
    if not any(type(value) in _JSON_TYPES[name] for name in _type_names(schema)):
        yield f"{path}:type"
    if "enum" in schema and not any(
        _json_equal(value, choice) for choice in schema["enum"]
    ):
        yield f"{path}:enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield f"{path}:const"
    if "anyOf" in schema and all(
        any(find_violations(value, choice)) for choice in schema["anyOf"]
    ):
        yield f"{path}:anyOf"
    for keyword, (json_type, is_valid) in _LIMIT_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[name], property_schema, f"{path}.{name}")


def _type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_JSON_TYPES))
    return [names] if isinstance(names, str) else names


def _json_equal(value: object, other: object) -> bool:
    return value == other and isinstance(value, bool) == isinstance(other, bool)


def _number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a JSON number")
    return int(number) if number.is_integer() and abs(number) < 1 << 53 else number
