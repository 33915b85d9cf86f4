"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random

import pytest

from barcast.llm.chat import format_conversations
from barcast.llm.tables import SCHEMAS
from barcast.llm.tool_schemas import (
    canonical_json,
    check_schema,
    parse_json,
    find_violations,
)
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import table

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "minItems": 1,
        },
        "unit": {"anyOf": [{"enum": [1, "m"]}, {"type": "null"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="add", arguments='{"terms": [1.0]}'):
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "arguments": arguments, "depends_on": depends_on}
    )


def result(call_id, content="done"):
    return "tool", json.dumps({"id": call_id, "content": content})


CONVERSATIONS = {
    1: [
        ("user", 'Añade "1"'),
        make_tool_call("b", "a"),
        make_tool_call("a"),
        result("b", {"z": 1, "y": 2.50}),
        result("a"),
        ("assistant", None),
    ],
    2: [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        result("a"),
        result("b"),
        ("user", "after"),
    ],
    3: [
        make_tool_call("a", "x", arguments={}),
        make_tool_call("b", name="\ud800"),
        make_tool_call("b"),
        result("b"),
        result("b", "again"),
        result("c"),
    ],
    4: [("tool_call", "{cut"), ("tool", None), (None, LONG_TEXT)],
    5: [
        make_tool_call("a"),
        *[("user", "more")] * 8,
        make_tool_call("b", "a"),
        result("b"),
        result("a"),
    ],
    None: [make_tool_call("a"), result("a")],
}
TURNS = [
    (conv_id, n, *turn)
    for conv_id, turns in CONVERSATIONS.items()
    for n, turn in enumerate(turns)
]
TIED_TURNS = [(7, 0, "user", "b"), (7, 0, "user", "a"), (7, None, "user", "0")]
TIED_TURNS += [(6, None, "user", f"unnumbered {n}") for n in range(40)]


@pytest.fixture(scope="module")
def records(spark):
    turns_df = with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], TURNS[::-1] + TURNS[:3] + TIED_TURNS)
    )
    records_by_conv_id = {}
    for row in (
        format_conversations(turns_df, {"add": ADD_TOOL_SCHEMA}, part_turns=8)
        .orderBy("part", "overflow")
        .collect()
    ):
        records_by_conv_id.setdefault(row.conv_id, []).append(row)
    return records_by_conv_id


def messages(record):
    return json.loads(record.json)["messages"]


def test_orders_calls_after_dependencies_and_results_after_calls(records):
    assert [tuple(record)[3:] for record in records[1]] == [
        (
            '{"messages":[{"content":"Añade \\"1\\"","role":"user"},'
            '{"role":"assistant","tool_calls":[{"arguments":{"terms":[1]},"id":"a","name":"add"}]},'
            '{"content":"done","role":"tool","tool_call_id":"a"},'
            '{"role":"assistant","tool_calls":[{"arguments":{"terms":[1]},"id":"b","name":"add"}]},'
            '{"content":{"y":2.5,"z":1},"role":"tool","tool_call_id":"b"},'
            '{"content":"","role":"assistant"}]}',
            6,
            2,
            2,
            [],
        )
    ]


def test_reports_problems_without_dropping_messages(records):
    assert {conv_id: records[conv_id][0].problems for conv_id in (2, 3, 4, None)} == {
        2: ["cycle:a", "cycle:b"],
        3: [
            "invalid_arguments:a:$:required",
            "missing_dependency:x",
            "no_result:a",
            "no_result:b",
            "repeated_id:b",
            "unknown_tool:?",
            "unlinked_result:b",
            "unlinked_result:c",
        ],
        4: ["malformed_call", "unknown_role:unknown", "unlinked_result:"],
        None: [],
    }
    assert all(
        sum(part.n_messages for part in records[conv_id]) == len(turns)
        for conv_id, turns in CONVERSATIONS.items()
    )
    assert [messages(records[conv_id][0])[-1]["content"] for conv_id in (2, 4)] == [
        "after",
        LONG_TEXT,
    ]


def test_links_results_to_calls_across_conversation_parts(records):
    parts = [
        (part.part, part.n_messages, part.n_linked, part.problems)
        for part in records[5]
    ]
    assert parts == [(0, 9, 1, []), (1, 3, 1, [])]


def test_tied_turns_are_ordered_deterministically_and_split_across_records(records):
    assert [message["content"] for message in messages(records[7][0])] == [
        "a",
        "b",
        "0",
    ]
    assert records[7][0].problems == ["ambiguous_order"]
    assert (
        len(records[6]) == 5 and sum(record.n_messages for record in records[6]) == 40
    )


def collect_formatted_conversations(spark, rows, **options):
    turns_df = table(spark, SCHEMAS["conversations"], rows)
    return sorted(
        format_conversations(turns_df, {"add": ADD_TOOL_SCHEMA}, **options).collect(),
        key=lambda record: record[1:3],
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    turns = [make_tool_call("b", "a"), make_tool_call("a"), result("a"), result("b")]
    (record,) = collect_formatted_conversations(
        spark,
        [
            (1, number, *turn)
            for number, turn in zip([4095, 4096, 10**6, 10**15], turns)
        ],
    )
    assert [message.get("tool_call_id") for message in messages(record)] == [
        None,
        "a",
        None,
        "b",
    ]
    assert (record.part, record.problems) == (0, [])


def test_preserves_dependency_order_across_parts(spark):
    rng = random.Random(3)
    call_ids = [f"c{n}" for n in range(20)]
    turns = [
        make_tool_call(call_id, *rng.sample(call_ids[:n], min(n, n % 3)))
        for n, call_id in enumerate(call_ids)
    ]
    turns += [*map(result, call_ids), *(("user", call_id) for call_id in call_ids[:8])]
    rng.shuffle(turns)
    rows = [(None, 7 * n - 20, *turn) for n, turn in enumerate(turns)]
    (unsplit,), parts = collect_formatted_conversations(
        spark, rows
    ), collect_formatted_conversations(spark, rows, part_turns=8)
    assert [(part.part, part.problems) for part in parts] == [(n, []) for n in range(6)]
    assert [message for part in parts for message in messages(part)] == messages(
        unsplit
    )


def test_detects_dependency_cycle_across_parts(spark):
    turns = [
        make_tool_call("a", "b"),
        ("user", "between"),
        make_tool_call("b", "a"),
        result("a"),
        result("b"),
    ]
    parts = collect_formatted_conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], part_turns=2
    )
    assert [(part.n_messages, part.problems) for part in parts] == [
        (1, []),
        (4, ["cycle:a", "cycle:b"]),
    ]


def test_empty_input_returns_no_records(spark):
    assert (
        format_conversations(table(spark, SCHEMAS["conversations"], []), {}).collect()
        == []
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"terms": [0, 2], "unit": None}, []),
        ({"terms": [], "unit": True}, ["$.terms:minItems", "$.unit:anyOf"]),
        (
            {"terms": [True, -1, 0.5]},
            ["$.terms[0]:type", "$.terms[1]:minimum", "$.terms[2]:type"],
        ),
        ({"x": 1}, ["$:required", "$.x:unexpected"]),
        ("text", ["$:type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(find_violations(arguments, ADD_TOOL_SCHEMA)) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", "[" * 200 + "]" * 200, "[" * 100_000, "{"], ids=range(5)
)
def test_rejects_non_finite_deeply_nested_or_malformed_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_canonical_json_is_utf8_encodable():
    assert (
        canonical_json(parse_json('{"b": "\\ud800\\u00e9", "a": 1e2}'))
        == '{"a":100,"b":"\\ud800é"}'
    )
