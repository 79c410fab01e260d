"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col, parse_json

from tablewright.llm.json_schema import violations
from tablewright.llm.tool_calls import format_chats
from tests.llm.prose import generate_text, with_clashing_columns

MESSAGE_SCHEMA = "conv_id long, turn int, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def call(call_id, *needs, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": needs,
        "arguments": arguments or {"a": 1},
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture
def transcript(frame):
    def format_transcript(rows):
        chats = format_chats(with_clashing_columns(frame(rows, MESSAGE_SCHEMA)), TOOLS)
        return chats.orderBy(
            "conv_id", "after_turn", "position", "turn", "message"
        ).collect()

    return format_transcript


def test_chat_is_ordered_and_serialized_canonically(transcript, any_size):
    nested = {"z": {"y": [1, {"b": None, "a": "é"}], "x": True}, "a": 1.5}
    calls = call("two", "one", arguments=nested) + call(
        "one", arguments='{ "a" : 2.50 }'
    )
    turns = [("user", 'Say "hi"\n'), ("assistant", f"On it.\n{calls}")]
    turns += [
        ("tool", result("two", nested)),
        ("tool", result("one")),
        ("assistant", "Four."),
    ]
    rows = transcript([(1, turn, *message) for turn, message in enumerate(turns)])
    ordered_calls = [
        {"id": "one", "name": "add", "arguments": {"a": 2.5}},
        {"id": "two", "name": "add", "arguments": nested, "depends_on": ["one"]},
    ]
    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "On it.", "tool_calls": ordered_calls},
        {"role": "tool", "content": "done", "tool_call_id": "one"},
        {"role": "tool", "content": nested, "tool_call_id": "two"},
        {"role": "assistant", "content": "Four."},
    ]
    assert [(row.message, row.problems) for row in rows] == [
        (to_canonical_json(m), []) for m in expected
    ]


def test_random_dags_are_topologically_sorted_by_level(transcript):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        ids = [f"c{n}" for n in range(rng.randint(1, 12))]
        deps = {
            call_id: rng.sample(ids[:n], min(n, rng.randint(0, 2)))
            for n, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows.append(
            (
                conv_id,
                0,
                "assistant",
                "".join(call(call_id, *deps[call_id]) for call_id in ids),
            )
        )
        sorter, order = TopologicalSorter(deps), []
        sorter.prepare()
        while level := sorter.get_ready():
            order += sorted(level, key=ids.index)
            sorter.done(*level)
        expected.append(order)
    actual = [json.loads(row.message)["tool_calls"] for row in transcript(rows)]
    assert [[tool_call["id"] for tool_call in calls] for calls in actual] == expected


def test_reports_all_validation_errors_without_dropping_rows(transcript):
    cases = [
        (
            "assistant",
            call("a", "b") + call("b", "a"),
            ["dependency_cycle", "missing_result:b"],
        ),
        ("tool", result("a"), []),
        ("tool", result("nobody"), ["orphan_result:nobody"]),
        ("tool", "not json", ["malformed_result"]),
        ("tool", None, ["malformed_result"]),
        ("tool", result("c"), ["early_result:c"]),
        (
            "assistant",
            call("c", "a", "d", "x"),
            ["later_dependency:d", "unknown_dependency:x"],
        ),
        ("assistant", call("d", name="drop"), ["duplicate_id:d", "unknown_tool:drop"]),
        (
            "assistant",
            call("d", arguments={"a": "1"}),
            ["duplicate_id:d", "type:add.a"],
        ),
        ("tool", result("d"), ["duplicate_result:d"]),
        ("tool", result("d"), ["duplicate_result:d"]),
        ("assistant", "<tool_call>{broken", ["malformed_call", "missing_id"]),
        ("user", call("quoted"), []),
        (None, None, ["missing_role"]),
    ]
    rows = transcript(
        [(None, turn, role, text) for turn, (role, text, _) in enumerate(cases)]
    )
    assert [row.problems for row in sorted(rows, key=lambda r: r.turn)] == [
        c[2] for c in cases
    ]


def test_handles_duplicate_tied_long_and_missing_rows(transcript):
    long_text = generate_text(1, 200_000)
    rows = [(1, 0, "assistant", long_text + call("a"))] * 2 + [
        (1, 0, "user", ""),
        (1, None, "user", ""),
    ]
    actual = transcript([*rows, (2, 1, "tool", result("a"))])
    expected = [
        ["missing_turn"],
        [],
        ["duplicate_id:a"],
        ["duplicate_id:a"],
        ["orphan_result:a"],
    ]
    assert [row.problems for row in actual] == expected
    assert json.loads(actual[2].message)["content"] == long_text
    assert transcript([]) == []


def test_physical_plan_has_no_python_udfs(frame):
    chats = format_chats(frame([(1, 0, "assistant", call("a"))], MESSAGE_SCHEMA), TOOLS)
    assert not re.search(
        "Python|Arrow", chats._jdf.queryExecution().executedPlan().toString()
    )


def test_schema_validation_is_recursive(evaluate):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 5},
            "unit": {"enum": ["m", None]},
            "tags": {
                "maxItems": 2,
                "items": {"type": ["string", "null"], "pattern": "^#"},
            },
        },
    }
    cases = {
        '{"n": 5.0, "unit": null, "tags": ["#a", null]}': [],
        '{"n": 0.5}': ["type:f.n", "minimum:f.n"],
        '{"n": "9", "unit": "km"}': ["type:f.n", "enum:f.unit"],
        '{"n": null}': ["type:f.n"],
        '{"m": 1}': ["additionalProperties:f", "required:f.n"],
        '{"n": 1, "tags": [1, "a", "b"]}': [
            "maxItems:f.tags",
            "type:f.tags[]",
            "pattern:f.tags[]",
        ],
        "[]": ["type:f"],
    }
    actual = evaluate(
        lambda text: violations(parse_json(text), schema, "f"), list(cases)
    )
    assert actual == list(cases.values())
    with pytest.raises(ValueError, match="oneOf"):
        violations(col("value"), {"oneOf": []}, "f")


def test_long_dependency_chain_is_fully_sorted(transcript):
    ids = [f"c{n}" for n in range(1500)]
    chain = "".join(map(call, ids, [*ids[1:], "earlier"]))
    (row,) = transcript([(1, 0, "assistant", chain)])
    assert [
        tool_call["id"] for tool_call in json.loads(row.message)["tool_calls"]
    ] == ids[::-1]


def test_call_is_ordered_after_all_dependencies_with_duplicate_id(transcript):
    calls = call("last", "twin") + call("twin", "first") + call("twin") + call("first")
    (row,) = transcript([(1, 0, "assistant", calls)])
    order = [tool_call["id"] for tool_call in json.loads(row.message)["tool_calls"]]
    assert order == ["twin", "first", "twin", "last"]
