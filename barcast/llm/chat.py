"""Format conversations for training, with each tool call linked to its result.

Turns are rows (`conv_id`, `turn`, `role`, `text`). The text of a `tool_call` is the JSON object
`{"id", "name", "arguments", "depends_on": [ids]}`, and that of a `tool` turn is `{"id", "content"}`. Logs record
them in completion order, so results are joined to their calls by id, and calls are sorted after their
dependencies.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.tables import (
    column,
    id_as_long,
    join_lookup,
    materialize,
    text_or_empty,
)
from barcast.llm.tool_schemas import (
    canonical_json,
    check_schema,
    parse_json,
    find_violations,
)

CALL, RESULT = "tool_call", "tool"
MESSAGE_ROLES = ("system", "user", "assistant")

_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "overflow": pa.int64(),
        "json": pa.string(),
        "n_messages": pa.int32(),
        "n_calls": pa.int32(),
        "n_linked": pa.int32(),
        "problems": pa.list_(pa.string()),
    }
)
_RECORD_KEY = pa.struct(
    [_RECORD_SCHEMA.field(name) for name in ("conv_id", "part", "overflow")]
)
_MOVE_SCHEMA = pa.schema({"caller": pa.string(), "target": _RECORD_KEY})


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], part_turns: int = 1024
) -> DataFrame:
    """Return one record per conversation with canonical `json` (`{"messages": [...]}`), counts and `problems`.

    `tools` maps each tool's name to the JSON Schema of its arguments. Invalid data is flagged rather than dropped;
    a record is suitable for training if `problems` is empty.

    To bound task memory, conversations longer than `part_turns` rows are split into one `part` per `part_turns`
    consecutive rows, regardless of gaps in numbering. Rows with the same turn number stay together unless they exceed
    that limit, in which case they are hashed into records numbered by `overflow`. Links and dependencies span
    records: a result moves to its call, and a call is deferred to the record of its latest direct or transitive dependency.

    Rows are deduplicated. Tied turns are ordered by role and text, and null turn numbers sort last; both
    are reported. Null text becomes empty, long text is not truncated, a null role becomes `unknown`, and rows with a
    null `conv_id` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    assigned_turns = _assign_records(turns, part_turns)
    is_tool = col("role").isin(CALL, RESULT)
    # Only tool turns are materialized and joined. All other messages are shuffled just once.
    linked = _link_tool_results(assigned_turns.where(is_tool)).unionByName(
        assigned_turns.where(~is_tool), allowMissingColumns=True
    )
    turn_struct = struct("place", "role", "text", "call_id", "result", "satisfied")
    records = (
        linked.groupBy("record")
        .agg(collect_set(turn_struct).alias("turns"))
        .select("record.*", "turns")
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
                rows = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | _render_record(row["turns"], tools) for row in rows],
                    _RECORD_SCHEMA,
                )

    return records.mapInArrow(render_batches, from_arrow_schema(_RECORD_SCHEMA))


def _assign_records(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `record` key and a sort key, `place`, that only duplicates share within a conversation."""
    role = coalesce(column("role").cast("string"), lit("unknown"))
    normalized = turns.select(
        id_as_long("conv_id"), id_as_long("turn"), role, text_or_empty("text")
    ).toDF("conv_id", "turn", "role", "text")
    sort_key = struct(
        isnull("turn").alias("last"), "turn", xxhash64("role", "text").alias("tiebreak")
    )
    conversation_key = struct("conv_id").alias("conversation")
    turn_key = struct("conv_id", isnull("turn").alias("last"), "turn").alias("slot")
    normalized = normalized.select(
        conversation_key, turn_key, sort_key.alias("place"), "role", "text"
    )
    oversized = materialize(
        normalized.groupBy("conversation").count().where(col("count") > part_turns),
        "long-conversations",
    )
    turns_to_split = join_lookup(
        normalized.drop("role", "text"), oversized, ["conversation"], "place", lit(2)
    ).dropna(subset="count")
    turn_offsets = _add_row_offsets(
        turns_to_split.groupBy("slot").agg(
            count_distinct("place.tiebreak").alias("tied")
        )
    )
    part = expr(f"before div {int(part_turns)}")
    num_records = ceil(col("tied") / part_turns)
    splits = turn_offsets.select(
        "slot", part.alias("part"), num_records.alias("records")
    )
    with_splits = join_lookup(
        normalized,
        materialize(splits.where("part > 0 OR records > 1"), "parts"),
        ["slot"],
        "place",
        lit(5),
    )
    overflow = pmod(xxhash64("place"), coalesce("records", lit(1)))
    record_key = struct(
        "slot.conv_id",
        coalesce("part", lit(0)).alias("part"),
        overflow.alias("overflow"),
    )
    return with_splits.select(record_key.alias("record"), "place", "role", "text")


def _add_row_offsets(turn_counts: DataFrame) -> DataFrame:
    """Add `before`, each slot's row offset in its conversation. Range partitioning spreads long conversations over tasks."""
    partitioned = materialize(
        turn_counts.repartitionByRange("slot").withColumn("span", spark_partition_id()),
        "turn-counts",
    )
    partitioned = partitioned.withColumn("span", struct("slot.conv_id", "span"))
    row_count = col("tied")
    conversation_window = Window.partitionBy("span.conv_id").orderBy("span")
    span_window = Window.partitionBy("span")
    totals = partitioned.groupBy("span").agg(F.sum(row_count).alias("tied"))
    span_offsets = totals.select(
        "span", (F.sum(row_count).over(conversation_window) - row_count).alias("offset")
    )
    row_offset = (
        col("offset") + F.sum(row_count).over(span_window.orderBy("slot")) - row_count
    )
    return partitioned.join(span_offsets, "span").withColumn("before", row_offset)


def _link_tool_results(tool_turns: DataFrame) -> DataFrame:
    """Merge each id's first result into its first call, and mark dependencies satisfied by earlier records."""
    parsed = tool_turns.withColumn(
        "header", from_json("text", "id string, depends_on array<string>")
    )
    turns = materialize(
        parsed.selectExpr(
            *tool_turns.columns, "header.id AS call_id", "header.depends_on"
        ),
        "tool-turns",
    )
    turns = _defer_dependent_calls(turns)

    def get_first_per_call_id(role: str, payload_col: str, alias: str) -> DataFrame:
        role_turns = turns.where((col("role") == role) & col("call_id").isNotNull())
        return role_turns.groupBy(_call_join_key("call_id")).agg(
            F.min(struct("place", payload_col)).alias(alias)
        )

    def build_annotation(
        sort_key: str,
        result: str = "NULL",
        is_moved: bool = False,
        satisfied: str = "NULL",
    ) -> Column:
        row_key = (
            f"struct(identifier.conv_id AS conv_id, {sort_key} AS place) AS row_key"
        )
        string_fields = f"string({result}) AS result, string({satisfied}) AS satisfied"
        return expr(f"struct({row_key}, {is_moved} AS is_moved, {string_fields})")

    calls = get_first_per_call_id(CALL, "record", "call")
    matched_calls = calls.hint("shuffle_hash").join(
        get_first_per_call_id(RESULT, "text", "answer"), "identifier"
    )
    link_annotations = array(
        build_annotation("call.place", result="answer.text"),
        build_annotation("answer.place", is_moved=True),
    )
    dependencies = turns.where(col("role") == CALL).select(
        "record", "place", explode("depends_on").alias("needed")
    )
    satisfied_dependencies = (
        dependencies.where("record.part > 0 OR record.overflow > 0")
        .select("record", "place", _call_join_key("needed"))
        .join(calls, "identifier")
        .where(col("call.record") < col("record"))
    )
    annotations = (
        matched_calls.select(inline(link_annotations))
        .union(
            satisfied_dependencies.select(
                inline(array(build_annotation("place", satisfied="identifier.id")))
            )
        )
        .groupBy("row_key")
        .agg(
            F.max("result").alias("result"),
            F.max("is_moved").alias("is_moved"),
            collect_set("satisfied").alias("satisfied"),
        )
    )
    keyed = turns.withColumn("row_key", struct("record.conv_id", "place"))
    return keyed.join(annotations, "row_key", "left").where(
        ~col("is_moved").eqNullSafe(True)
    )


def _call_join_key(call_id_col: str) -> Column:
    return struct("record.conv_id", col(call_id_col).alias("id")).alias("identifier")


def _defer_dependent_calls(turns: DataFrame) -> DataFrame:
    """Defer each call to the latest record containing one of its direct or transitive dependencies.

    Each iteration follows all chains within a record and across one record boundary. Calls only move
    forward, so the loop terminates even with cycles.
    """
    keyed = turns.withColumn("caller", to_json(struct("record.conv_id", "place")))
    split_conversations = turns.where("record.part > 0 OR record.overflow > 0").where(
        col("role") == CALL
    )
    conversation_key = struct("record.conv_id").alias("conversation")
    split_conversations = materialize(
        split_conversations.groupBy(conversation_key).count(), "divided-conversations"
    )
    if split_conversations.isEmpty():
        return turns
    calls = keyed.where((col("role") == CALL) & col("call_id").isNotNull()).select(
        "*", conversation_key
    )
    calls = join_lookup(
        calls, split_conversations, ["conversation"], "place", lit(2)
    ).dropna(subset="count")
    first_calls = calls.groupBy(_call_join_key("call_id")).agg(
        F.min(struct("place", "caller", "record")).alias("call")
    )
    dependencies = (
        calls.select("record", "caller", explode("depends_on").alias("needed"))
        .select("record", "caller", _call_join_key("needed"))
        .join(first_calls, "identifier")
        .selectExpr("record", "caller", "call.caller AS needed", "call.record AS due")
    )
    dependencies = materialize(dependencies, "dependencies")
    moves = None
    current = dependencies.withColumn("target", col("record"))
    while not current.where("due > target").isEmpty():
        moves = materialize(
            current.groupBy("record").applyInArrow(
                _find_latest_dependencies, from_arrow_schema(_MOVE_SCHEMA)
            ),
            "moved-calls",
        )
        joined = dependencies.join(moves, "caller", "left").join(
            moves.toDF("needed", "moved"), "needed", "left"
        )
        current = joined.selectExpr(
            "record",
            "caller",
            "needed",
            "coalesce(moved, due) AS due",
            "coalesce(target, record) AS target",
        )
    if moves is None:
        return turns
    return (
        keyed.join(moves, "caller", "left")
        .withColumn("record", coalesce("target", "record"))
        .select(turns.columns)
    )


def _find_latest_dependencies(needs: pa.Table) -> pa.Table:
    """For each call in one record that must be deferred, find the latest record it depends on."""
    rows = needs.to_pylist()
    dependents = defaultdict(list)
    targets = {}

    def get_position(record: dict) -> tuple[int, int]:
        return record["part"], record["overflow"]

    for row in rows:
        dependents[row["needed"]].append(row["caller"])
    forward_dependencies = (
        row for row in rows if get_position(row["due"]) > get_position(row["record"])
    )
    for row in sorted(
        forward_dependencies, key=lambda row: get_position(row["due"]), reverse=True
    ):
        stack = [row["caller"]]
        while stack:
            if (caller := stack.pop()) not in targets:
                targets[caller] = row["due"]
                stack += dependents[caller]
    return pa.table(
        {"caller": list(targets), "target": list(targets.values())}, _MOVE_SCHEMA
    )


@dataclass
class _Step:
    """A single turn, or a tool call together with its result."""

    messages: list[dict]
    problems: list[str] = field(default_factory=list)
    call_id: str | None = None
    needs: list[str] = field(default_factory=list)


def _render_record(turns: list[dict], tools: Mapping[str, Mapping]) -> dict:
    turns = sorted(
        turns,
        key=lambda turn: (
            turn["place"]["last"],
            turn["place"]["turn"],
            turn["role"],
            turn["text"],
        ),
    )
    steps = [_step(turn, tools) for turn in turns]
    messages = [
        message for step in _sort_by_dependencies(steps) for message in step.messages
    ]
    problems = {problem for step in steps for problem in step.problems}
    turn_numbers = {turn["place"]["turn"] for turn in turns} - {None}
    if len(turn_numbers) < len(turns):
        problems.add("ambiguous_order")
    return {
        "json": canonical_json({"messages": messages}),
        "n_messages": len(messages),
        "n_calls": sum(turn["role"] == CALL for turn in turns),
        "n_linked": sum(turn["result"] is not None for turn in turns),
        "problems": [
            problem.encode(errors="replace").decode() for problem in sorted(problems)
        ],
    }


def _step(turn: dict, tools: Mapping[str, Mapping]) -> _Step:
    role, call_id = turn["role"], turn["call_id"]
    if role == RESULT:
        return _Step(
            [_build_result_message(call_id, turn["text"])],
            [f"unlinked_result:{call_id or ''}"],
        )
    if role != CALL:
        return _Step(
            [{"role": role, "content": turn["text"]}],
            [] if role in MESSAGE_ROLES else [f"unknown_role:{role}"],
        )
    results = (
        []
        if turn["result"] is None
        else [_build_result_message(call_id, turn["result"])]
    )
    call = _parse_json_or_text(turn["text"])
    name, dependencies = (
        (call.get("name"), call.get("depends_on") or [])
        if isinstance(call, dict)
        else (None, None)
    )
    if (
        call_id is None
        or not isinstance(name, str)
        or not isinstance(dependencies, list)
    ):
        return _Step(
            [{"role": "assistant", "content": turn["text"]}, *results],
            ["malformed_call"],
            call_id,
        )
    # Some logs store the arguments as a JSON-encoded string.
    arguments = (
        _parse_json_or_text(raw_arguments)
        if isinstance(raw_arguments := call.get("arguments", {}), str)
        else raw_arguments
    )
    problems = [
        f"invalid_arguments:{call_id}:{violation}"
        for violation in find_violations(arguments, tools.get(name, True))
    ]
    problems += [f"unknown_tool:{name}"] * (name not in tools) + [
        f"no_result:{call_id}"
    ] * (not results)
    message = {
        "role": "assistant",
        "tool_calls": [{"id": call_id, "name": name, "arguments": arguments}],
    }
    unmet_dependencies = sorted(
        set(map(str, dependencies)) - set(turn["satisfied"] or ())
    )
    return _Step([message, *results], problems, call_id, unmet_dependencies)


def _build_result_message(call_id: str | None, text: str) -> dict:
    result = _parse_json_or_text(text)
    content = (
        result["content"]
        if isinstance(result, dict) and "content" in result
        else result
    )
    return {"role": RESULT, "tool_call_id": call_id, "content": content}


def _parse_json_or_text(text: str) -> object:
    """Parse `text` as JSON, or return it unchanged if parsing fails."""
    try:
        return parse_json(text)
    except ValueError:
        return text


def _sort_by_dependencies(steps: list[_Step]) -> Iterator[_Step]:
    """Sort steps topologically with Kahn's algorithm, always taking the earliest ready step.

    Calls in or downstream of a cycle are reported, and their dependencies are ignored so they keep their logged order.
    """
    index_by_call_id = {}
    for index, step in enumerate(steps):
        if (
            step.call_id is not None
            and index_by_call_id.setdefault(step.call_id, index) != index
        ):
            step.problems.append(f"repeated_id:{step.call_id}")
    for step in steps:
        step.problems += [
            f"missing_dependency:{dep_id}"
            for dep_id in step.needs
            if dep_id not in index_by_call_id
        ]
    dependencies = [
        {
            index_by_call_id[dep_id]
            for dep_id in step.needs
            if dep_id in index_by_call_id
        }
        for step in steps
    ]
    order = _topological_sort(dependencies)
    for index in set(range(len(steps))) - set(order):
        steps[index].problems.append(f"cycle:{steps[index].call_id}")
        dependencies[index] = set()
    return (
        steps[index]
        for index in (
            order if len(order) == len(steps) else _topological_sort(dependencies)
        )
    )


def _topological_sort(needs: list[set[int]]) -> list[int]:
    in_degree = [len(dependencies) for dependencies in needs]
    dependents = [[] for _ in needs]
    for node, dependencies in enumerate(needs):
        for dependency in dependencies:
            dependents[dependency].append(node)
    order = []
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order
