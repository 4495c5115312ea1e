"""Tests for linking, ordering, validating and serializing tool calls. All conversations are synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql.functions import parse_json

from spokecast.llm.chat import format_chats
from spokecast.llm.json_schema import matches_schema
from tests.compare import to_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_clashing_columns

SCHEMAS = (
    "conv_id LONG, turn LONG, role STRING, text STRING",
    "conv_id LONG, turn LONG, call_id STRING, name STRING, arguments STRING, depends_on ARRAY<STRING>",
    "conv_id LONG, call_id STRING, content STRING",
)
TOOLS = {
    "any": True,
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    },
}

_rng = random.Random(8)
_CALL_IDS = _rng.sample([f"c{i}" for i in range(40)], 40)
CALL_DEPENDENCIES = {
    call_id: _rng.sample(_CALL_IDS[: i // 10 * 10], i // 10)
    for i, call_id in enumerate(_CALL_IDS)
}

# conv_id -> (turns, calls, results, expected problems)
CASES = {
    1: (
        [
            (1, "assistant", 'It is "3".'),
            (0, " User", "Add é\n"),
            (0, "user", "Add é\n"),
        ],
        [
            (
                1,
                "a",
                "any",
                '{ "z": [1.0, {"y": null, "b": true}], "k": "\\u00e9" }',
                ["b"],
            ),
            (1, "b", "add", '{"a": 1}'),
        ],
        [("a", "3"), ("b", None), ("a", "3")],
        [],
    ),
    2: (
        [],
        [
            (0, call_id, "any", "{}", deps)
            for call_id, deps in CALL_DEPENDENCIES.items()
        ],
        [(call_id, "") for call_id in CALL_DEPENDENCIES],
        [],
    ),
    3: ([(turn, "user", str(turn)) for turn in range(250)], [], [], []),
    4: (
        [(0, "user", EDGE_CASE_TEXTS[5])],
        [(0, "a", "any", "1"), (2, "b", "any", "2", ["a", None])],
        [("a", ""), ("b", "")],
        [],
    ),
    5: (
        [],
        [(0, "a", "add", '{"a": "1"}')],
        [("a", "x"), ("a", "y")],
        ["conflicting_results", "invalid_arguments"],
    ),
    6: (
        [],
        [(0, "a", "add", '{"a": ')],
        [("b", "")],
        ["malformed_arguments", "orphan_result", "unanswered_call"],
    ),
    7: (
        [],
        [(0, "a", None, "{}"), (1, "a", "any", "{}")],
        [("a", "")],
        ["repeated_call_id", "unknown_tool"],
    ),
    8: (
        [],
        [
            (0, call_id, "any", "{}", list(deps))
            for call_id, deps in (("a", "b"), ("b", "az"), ("c", "b"), ("z", ""))
        ],
        [(call_id, "") for call_id in "abcz"],
        ["cyclic_dependency"],
    ),
    9: (
        [],
        [(0, "a", "any", "{}", ["b", "nobody"]), (1, "b", "any", "{}")],
        [("a", ""), ("b", "")],
        ["later_dependency", "unknown_dependency"],
    ),
    10: (
        [],
        [(0, None, "any", "{}")],
        [(None, "")],
        ["missing_call_id", "orphan_result", "unanswered_call"],
    ),
    11: (
        [],
        [(0, "a", "any", '{"a": 1} {"a": 2}')],
        [("a", "")],
        ["malformed_arguments"],
    ),
    12: (
        [(0, "user", None), (0, None, "user")],
        [],
        [],
        ["conflicting_turns", "missing_text", "unknown_role"],
    ),
    None: (
        [(None, "user", "last"), (0, None, "b"), (0, "user", None)],
        [],
        [],
        ["conflicting_turns", "missing_text", "missing_turn", "unknown_role"],
    ),
}


def format_cases(spark, cases) -> list:
    rows = (
        [(conv_id, *row) for conv_id, case in cases.items() for row in case[i]]
        for i in range(len(SCHEMAS))
    )
    input_dfs = (
        with_clashing_columns(table(spark, *rows_and_schema))
        for rows_and_schema in zip(rows, SCHEMAS)
    )
    return format_chats(*input_dfs, TOOLS, part_messages=100).collect()


@pytest.fixture(scope="module")
def chats(spark, configured):
    with (
        configured("spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured("spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        return {(row.conv_id, row.part): row for row in format_cases(spark, CASES)}


def get_messages(chats, conv_id, part: int = 0) -> list[dict]:
    return json.loads(chats[conv_id, part].json)["messages"]


def test_links_calls_to_results_and_writes_canonical_json(chats):
    assert get_messages(chats, 1) == [
        {"role": "user", "content": "Add é\n"},
        {"role": "tool_call", "id": "b", "name": "add", "arguments": {"a": 1}},
        {"role": "tool", "id": "b"},
        {
            "role": "tool_call",
            "id": "a",
            "name": "any",
            "arguments": {"k": "é", "z": [1, {"b": True, "y": None}]},
            "depends_on": ["b"],
        },
        {"role": "tool", "id": "a", "content": "3"},
        {"role": "assistant", "content": 'It is "3".'},
    ]
    assert (chats[1, 0].n_messages, chats[1, 0].n_calls) == (6, 2)
    for row in chats.values():
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_orders_calls_and_results_by_dependency_depth(chats):
    @cache
    def get_depth(call_id: str) -> int:
        return max(
            (get_depth(dep) + 1 for dep in CALL_DEPENDENCIES[call_id]), default=0
        )

    expected = sorted(
        (get_depth(call_id), is_result, call_id)
        for call_id in CALL_DEPENDENCIES
        for is_result in (False, True)
    )
    actual = [
        (message["role"] == "tool", message["id"]) for message in get_messages(chats, 2)
    ]
    assert actual == [row[1:] for row in expected]
    assert [message["id"] for message in get_messages(chats, 8)] == list("zzabcabc")


def test_splits_long_conversation_into_parts(chats):
    contents = [
        message["content"]
        for part in range(3)
        for message in get_messages(chats, 3, part)
    ]
    assert (
        contents == [str(turn) for turn in range(250)] and len(chats) == len(CASES) + 2
    )


def test_splits_only_above_message_limit_including_null_conv_id(spark):
    lengths = {1: 100, 2: 101, None: 101}
    cases = {
        key: ([(turn, "user", str(turn)) for turn in range(length)], [], [])
        for key, length in lengths.items()
    }
    chats = {(row.conv_id, row.part): row for row in format_cases(spark, cases)}
    contents = {
        key: [int(message["content"]) for message in get_messages(chats, *key)]
        for key in chats
    }
    assert contents == {(key, 0): list(range(100)) for key in lengths} | {
        (2, 1): [100],
        (None, 1): [100],
    }


def test_deduplicates_rows_when_duplicates_exceed_part_size(spark, chats):
    duplicated_cases = {1: tuple(rows * 150 for rows in CASES[1][:3])}
    assert format_cases(spark, duplicated_cases) == [chats[1, 0]]


def test_orders_long_chain_by_dependency_not_call_id(spark):
    call_ids = "kjihgfedcba"
    calls = [
        (0, call_id, "any", "{}", list(call_ids[:i][-1:]))
        for i, call_id in enumerate(call_ids)
    ]
    (chat,) = format_cases(
        spark, {1: ([], calls, [(call_id, "") for call_id in call_ids])}
    )
    assert [message["id"] for message in json.loads(chat.json)["messages"]][
        ::2
    ] == list(call_ids) and chat.valid


def test_reports_validation_problems_without_dropping_messages(chats):
    assert {conv_id: chats[conv_id, 0].problems for conv_id in CASES} == {
        key: case[3] for key, case in CASES.items()
    }
    assert all(row.valid == (not row.problems) for row in chats.values())
    assert (
        get_messages(chats, 6)[0]["arguments"] == '{"a": '
        and get_messages(chats, None)[-1]["content"] == "last"
    )
    assert all(
        chats[conv_id, 0].n_messages == sum(map(len, CASES[conv_id][:3]))
        for conv_id in [*range(4, 13), None]
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_cases(spark, {}) == []


def test_validates_arguments_against_nested_schemas(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 5},
            "unit": {"enum": ["km", 2, {"b": 1, "a": 2}]},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^#"},
            },
            "place": {
                "type": "object",
                "required": ["open"],
                "properties": {"open": {"type": "boolean"}},
            },
        },
    }
    valid_args = [{"n": 1}, {"n": None}]
    valid_args += [
        {
            "n": 4.0,
            "unit": {"a": 2, "b": 1},
            "tags": ["#a"],
            "place": {"open": False, "x": 1},
        }
    ]
    invalid_args = [
        [],
        "n",
        {},
        {"n": "1"},
        {"n": 1.5},
        {"n": 0},
        {"n": 5},
        {"n": True},
    ]
    invalid_fields = {
        "other": [1],
        "unit": ["2", None],
        "place": [{}, {"open": "true"}],
    }
    invalid_fields["tags"] = ["#a", ["#"], ["ab"], [12], [None], ["#a"] * 3]
    invalid_args += [
        {"n": 1, name: value}
        for name, values in invalid_fields.items()
        for value in values
    ]
    json_df = table(
        spark,
        [(json.dumps(value),) for value in valid_args + invalid_args],
        "text STRING",
    )
    results = to_rows(
        json_df.select("text", matches_schema(parse_json("text"), schema))
    )
    assert [json.loads(text) for text, is_valid in results if is_valid] == valid_args
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(parse_json("text"), {"oneOf": []})
