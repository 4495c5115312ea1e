"""Format tool-use conversations as canonical JSON, with calls joined to results, ordered and validated.

Input tables:

- turns: ``conv_id``, ``turn``, ``role``, ``text``
- calls: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON string), ``depends_on`` (array of call IDs)
- results: ``conv_id``, ``call_id``, ``content``

A turn's calls precede its text and are ordered by dependency level (``wave``): first the calls with no
dependencies in that turn, then their results, then their dependent calls. Only DataFrame functions are used.

Call matching, ordering and conflict detection use only IDs and 64-bit hashes. The inputs are rescanned
for their text payloads, which are shuffled only to join the call index and to group by conversation.

Malformed records are never dropped and never fail the job. They get a deterministic position and are
reported in ``problems``. Identical messages at the same position are deduplicated, and distinct ones are
sorted by their JSON. Rows with a null ``conv_id`` form one separate conversation. Null turn numbers sort
last, followed by orphan results. Null fields are omitted from the JSON, and extra columns are ignored.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from spokecast.functions.columns import aliased_exprs
from spokecast.functions.text import parse_json
from spokecast.llm.json_schema import Schema, matches_schema
from spokecast.operators.lookup import Lookup
from spokecast.operators.ranking import with_grouped_prefix_sum
from spokecast.sources.workspace import materialize_with_shuffle_cleanup

ROLES = ("system", "user", "assistant")

_MISSING_TURN_SENTINEL = 2**63 - 2
_MISSING_CALL_SENTINEL = _MISSING_TURN_SENTINEL + 1
_MAX_DEPENDENCY_LEVEL = 2**31 - 1
_LEVELS_PER_CHECKPOINT = 8
_CALL_KEY_SQL = "struct(conv_id, string({}) AS call_id) AS call"
_CHAT_KEY_SQL = "struct(conv_id) AS chat"
_MESSAGE_ORDER = ("turn", "wave", "kind", "label", "json")


def format_chats(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tool_schemas: Mapping[str, Schema],
    part_messages: int = 1_000,
) -> DataFrame:
    """Build one row per conversation, validating call arguments against each tool's JSON Schema.

    Returns ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``, ``problems`` (sorted validation
    errors) and ``valid`` (true if there are none). Conversations with more than ``part_messages``
    messages are split into multiple parts, so no single row or task has to hold one in full.
    """
    turns, calls = _normalise_turns(turns), _normalise_calls(calls)
    results = results.selectExpr(
        _CHAT_KEY_SQL, _CALL_KEY_SQL.format("call_id"), "string(content) AS content"
    )
    turn_stats = turns.groupBy("place").agg(
        *aliased_exprs(load="count(*)", turns_differ=_has_conflicts_sql("role", "text"))
    )
    turn_stats = materialize_with_shuffle_cleanup(turn_stats)
    call_index = _build_call_index(calls, results)
    conflicting_turns = Lookup.stored(
        turn_stats.where("turns_differ"), ["place"]
    ).weighed()
    oversized_chats = _find_oversized_chats(turn_stats, call_index.table, part_messages)

    def build_messages(
        join_type: str, join_call_index: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        chat_turns, chat_calls, chat_results = (
            oversized_chats.onto(df, join_type).drop("chat")
            for df in (turns, calls, results)
        )
        tool_messages = _build_call_messages(
            join_call_index(chat_calls), tool_schemas
        ).unionByName(_build_result_messages(join_call_index(chat_results)))
        return _build_turn_messages(
            conflicting_turns.onto(chat_turns, "left")
        ).unionByName(tool_messages)

    # Short conversations have no hot keys and fit in one part, so only oversized ones are salted and ranked.
    messages = build_messages("left_anti", call_index.onto_summary).withColumn(
        "position", lit(0).cast("long")
    )
    if oversized_chats.size:
        oversized_call_index = _build_call_lookup(
            oversized_chats.onto(call_index.table, "left_semi")
        ).weighed()
        oversized_chat_messages = build_messages(
            "left_semi", oversized_call_index.onto
        ).distinct()
        messages = messages.unionByName(
            with_grouped_prefix_sum(
                oversized_chat_messages, "conv_id", _MESSAGE_ORDER, "position"
            )
        )
    return _serialise_parts(
        messages.withColumn("part", expr(f"position div {part_messages}"))
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        _CHAT_KEY_SQL,
        f"struct(conv_id, coalesce(bigint(turn), {_MISSING_TURN_SENTINEL}) AS turn) AS place",
        "lower(trim(string(role))) AS role",
        "string(text) AS text",
    )


def _normalise_calls(calls: DataFrame) -> DataFrame:
    return calls.selectExpr(
        _CHAT_KEY_SQL,
        _CALL_KEY_SQL.format("call_id"),
        f"coalesce(bigint(turn), {_MISSING_TURN_SENTINEL}) AS own_turn",
        "string(name) AS name",
        "string(arguments) AS arguments",
        "sort_array(array_distinct(array_compact(coalesce(CAST(depends_on AS ARRAY<STRING>), array())))) AS depends_on",
    )


def _has_conflicts_sql(*columns: str) -> str:
    """Build a SQL aggregate that is true if a group's rows differ in any of the given columns."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return f"min(xxhash64({hash_args})) != max(xxhash64({hash_args}))"


def _build_call_lookup(df: DataFrame) -> Lookup:
    return Lookup.stored(materialize_with_shuffle_cleanup(df), ["call"])


def _build_call_index(calls: DataFrame, results: DataFrame) -> Lookup:
    """Build a lookup from call key to turn, dependency level and ``load`` (number of call and result rows).

    Both sides are aggregated to one row per key before the join.
    """
    calls_differ = _has_conflicts_sql("own_turn", "name", "arguments", "depends_on")
    call_stats = calls.groupBy("call").agg(
        *aliased_exprs(
            turn="min(own_turn)", calls="count(*)", calls_differ=calls_differ
        )
    )
    call_stats = _build_call_lookup(call_stats)
    result_stats = results.groupBy("call").agg(
        *aliased_exprs(results="count(*)", results_differ=_has_conflicts_sql("content"))
    )
    calls_with_levels = call_stats.table.join(
        _topological_sort_calls(calls, call_stats), "call", "left"
    )
    call_index = calls_with_levels.join(
        result_stats.hint("shuffle_hash"), "call", "full"
    ).selectExpr(
        "call",
        "struct(call.conv_id) AS chat",
        "turn",
        "coalesce(wave, 0) AS wave",
        "coalesce(faults, array()) AS faults",
        "coalesce(calls, 0) + coalesce(results, 0) AS load",
        "calls_differ",
        "results_differ",
        "call.call_id IS NOT NULL AND calls + results IS NOT NULL AS linked",
    )
    return _build_call_lookup(call_index)


def _topological_sort_calls(calls: DataFrame, call_stats: Lookup) -> DataFrame:
    """Return the level within its turn (``wave``) and dependency errors (``faults``) of each dependent ``call``.

    Runs Kahn's algorithm on all turns at once. Each iteration resolves the calls whose dependencies are all
    resolved and keeps only the remaining edges, so a long chain in one turn does not cause other turns to be
    rescanned. Calls that never resolve are in or downstream of a cycle, and sort last among their turn's calls.
    """
    edges = calls.selectExpr(
        "call AS waiting", "own_turn", "call.conv_id", "explode(depends_on) AS needed"
    )
    edges = call_stats.onto(
        edges.selectExpr("waiting", "own_turn", _CALL_KEY_SQL.format("needed")), "left"
    )
    error_sql = "CASE WHEN turn IS NULL THEN 'unknown_dependency' WHEN turn > own_turn THEN 'later_dependency' END"
    edges = edges.where("(turn < own_turn) IS NOT TRUE").selectExpr(
        "waiting", "call", f"{error_sql} AS fault"
    )
    edges = materialize_with_shuffle_cleanup(edges)
    levels_and_errors = edges.where("fault IS NOT NULL").selectExpr(
        "waiting AS call", "fault", "0 AS wave"
    )
    edges = edges.where("fault IS NULL").drop("fault")
    prev_blocked_count = None
    for level in count(1):
        blocked = _build_call_lookup(edges.selectExpr("waiting AS call").distinct())
        if blocked.size in (0, prev_blocked_count):
            break
        levels_and_errors = levels_and_errors.union(
            blocked.table.selectExpr("call", "NULL", str(level))
        )
        if level % _LEVELS_PER_CHECKPOINT == 0:
            levels_and_errors = materialize_with_shuffle_cleanup(
                levels_and_errors.groupBy("call", "fault").agg(
                    *aliased_exprs(wave="max(wave)")
                )
            )
        edges = materialize_with_shuffle_cleanup(blocked.onto(edges, "left_semi"))
        prev_blocked_count = blocked.size
    levels_and_errors = levels_and_errors.union(
        blocked.table.selectExpr(
            "call", "'cyclic_dependency'", str(_MAX_DEPENDENCY_LEVEL - 1)
        )
    )
    return levels_and_errors.groupBy("call").agg(
        *aliased_exprs(wave="max(wave)", faults="sort_array(collect_set(fault))")
    )


def _find_oversized_chats(
    turn_stats: DataFrame, call_index: DataFrame, part_messages: int
) -> Lookup:
    """Return a lookup of ``chat`` keys whose row count before deduplication exceeds ``part_messages``."""
    row_counts = turn_stats.selectExpr("struct(place.conv_id) AS chat", "load")
    row_counts = (
        row_counts.union(call_index.select("chat", "load"))
        .groupBy("chat")
        .agg(*aliased_exprs(load="sum(load)"))
    )
    return Lookup.measured(
        row_counts.where(col("load") > part_messages), ["chat"]
    ).weighed()


def _serialise_parts(messages: DataFrame) -> DataFrame:
    """Serialise each ``part`` of a conversation as a single JSON string."""
    sorted_messages = sort_array(collect_set(struct(*_MESSAGE_ORDER, "problems")))
    # Parts are bounded in size and map-side aggregation would not reduce the data, so aggregate after the shuffle.
    parts = (
        messages.repartition("conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(sorted_messages.alias("messages"))
    )
    output_columns = aliased_exprs(
        json="""concat('{"messages":[', array_join(messages.json, ','), ']}')""",
        n_messages="bigint(size(messages))",
        n_calls="bigint(size(filter(messages.kind, kind -> kind = 'call')))",
        problems="sort_array(array_distinct(flatten(messages.problems)))",
    )
    return parts.select("conv_id", "part", *output_columns).withColumn(
        "valid", size("problems") == 0
    )


def _build_message_columns(
    kind: str, fields: Mapping[str, Column], error_conditions: Mapping[str, Column]
) -> list[Column]:
    """Build the columns ``kind``, ``json`` (with sorted keys) and ``problems`` (names of matching error conditions)."""
    message_json = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "true"},
    )
    errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return [
        lit(kind).alias("kind"),
        message_json.alias("json"),
        errors.alias("problems"),
    ]


def _build_turn_messages(turns: DataFrame) -> DataFrame:
    error_conditions = {
        "missing_turn": col("place.turn") == _MISSING_TURN_SENTINEL,
        "conflicting_turns": col("turns_differ")
        & (col("place.turn") != _MISSING_TURN_SENTINEL),
        "unknown_role": col("role").isNull() | ~col("role").isin(*ROLES),
        "missing_text": col("text").isNull(),
    }
    message_columns = _build_message_columns(
        "turn", {"content": col("text"), "role": col("role")}, error_conditions
    )
    return turns.select(
        "place.*",
        *aliased_exprs(wave=str(_MAX_DEPENDENCY_LEVEL), label="''"),
        *message_columns,
    )


def _build_call_messages(
    calls: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    calls = calls.withColumn("parsed", parse_json("arguments"))
    call_id = col("call.call_id")
    name = col("name")
    parsed_args = col("parsed")
    schema_checks = [
        when(name == tool, matches_schema(parsed_args, schema))
        for tool, schema in tool_schemas.items()
    ]
    calls = calls.withColumn(
        "fits", coalesce(*schema_checks, lit(None).cast("boolean"))
    )
    fields = {
        # Fall back to the raw string if the arguments are not valid JSON.
        "arguments": coalesce(parsed_args, col("arguments").cast("variant")),
        "depends_on": when(size("depends_on") > 0, col("depends_on")),
        "id": call_id,
        "name": name,
        "role": lit("tool_call"),
    }
    error_conditions = {
        "missing_turn": col("own_turn") == _MISSING_TURN_SENTINEL,
        "missing_call_id": call_id.isNull(),
        "repeated_call_id": call_id.isNotNull() & col("calls_differ"),
        "unanswered_call": ~col("linked"),
        "unknown_tool": col("fits").isNull(),
        "malformed_arguments": parsed_args.isNull(),
        "invalid_arguments": parsed_args.isNotNull() & ~col("fits"),
    }
    sort_keys = aliased_exprs(
        conv_id="call.conv_id", turn="own_turn", wave="wave", label="call.call_id"
    )
    messages = calls.select(
        *sort_keys, "faults", *_build_message_columns("call", fields, error_conditions)
    )
    return messages.withColumn("problems", concat("problems", "faults")).drop("faults")


def _build_result_messages(results: DataFrame) -> DataFrame:
    fields = {"content": col("content"), "id": col("call.call_id"), "role": lit("tool")}
    error_conditions = {
        "orphan_result": ~col("linked"),
        "conflicting_results": expr("linked AND results_differ"),
    }
    sort_keys = aliased_exprs(
        conv_id="call.conv_id",
        turn=f"if(linked, turn, {_MISSING_CALL_SENTINEL})",
        wave="wave",
        label="call.call_id",
    )
    return results.select(
        *sort_keys, *_build_message_columns("result", fields, error_conditions)
    )
