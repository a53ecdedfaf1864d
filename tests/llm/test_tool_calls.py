"""Linking, order, checks and canonical JSON on short chats that are made up for the test."""

import json

import pytest

from tessera.llm.tool_calls import canonical, link_tool_calls, problem

SCHEMA = "conv_id bigint, turn bigint, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string, json int"
TOOLS = {"add": {"type": "object", "properties": {"a": {"type": "number"}, "b": {"type": "number"}}, "required": ["a"], "additionalProperties": False}}
use = lambda call: '{"a": {"$result": "%s"}}' % call
CHAT = [
    (1, 0, "user", "Sum é?", None, None, 0),
    (1, 1, "assistant", None, [("c2", "add", use("c1")), ("c1", "add", '{"b": 2.0, "a": 1}'), ("c3", "add", '{"b": 1}')], None, 0),
    (1, 2, "tool", "3", None, "c1", 0), (1, 3, "tool", "5", None, "c2", 0), (1, 4, "tool", "late", None, "c1", 0),
    (1, 5, "assistant", "", [("x", "add", use("y")), ("y", "add", use("x")), ("z", "mul", "{}"), ("c1", "add", '{"a": 1}'), ("q", "add", "NaN")], None, 0),
    (2, 0, "tool", "lost", None, "c1", 0), (None, 0, "assistant", "t", [(None, None, None)], None, None), (3, 0, None, None, None, None, None),
    (3, 0, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def steps(spark):
    rows = link_tool_calls(spark.createDataFrame(CHAT, SCHEMA).coalesce(1), TOOLS).collect()
    key = lambda r: (r.conv_id or 0, r.at, r.depth, r.turn, r.place, r.part)
    return sorted(rows, key=key)


def test_order_and_status(steps):
    got = [(r.part, r.call_id, r.status) for r in steps if r.conv_id == 1]
    assert got == [
        ("message", None, "ok"), ("call", "c1", "ok"), ("result", "c1", "ok"), ("result", "c1", "repeated result"),
        ("call", "c3", "arguments.a is missing"), ("call", "c2", "ok"), ("result", "c2", "ok"), ("message", None, "ok"),
        ("call", "x", "uses a missing or circular result"), ("call", "y", "uses a missing or circular result"),
        ("call", "z", "tool is not known"), ("call", "c1", "repeated id"), ("call", "q", "arguments are not JSON"),
    ]


def test_odd_rows_and_json(steps):
    assert [r.status for r in steps if r.conv_id == 2] == ["no call"]
    assert [r.status for r in steps if r.conv_id == 3] == ["ok", "ok"]
    assert len([r for r in steps if r.conv_id is None]) == 2
    assert steps[2].json != "" and [r.json for r in steps if r.call_id == "c1"][0] == (
        '{"call":{"arguments":{"a":1,"b":2},"id":"c1","name":"add"},"role":"assistant"}'
    )
    assert all(canonical(json.loads(r.json)) == r.json for r in steps)


def test_schema_checks():
    schema = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}, "l": {"type": "array", "items": {"enum": ["x"]}}}}
    assert problem({"n": 2.0, "l": ["x"]}, schema) is None
    assert [problem(v, schema) is not None for v in ({"n": True}, {"n": 0}, {"l": ["y"]}, [])] == [True] * 4


def test_no_messages(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0
