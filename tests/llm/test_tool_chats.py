"""Tool calls linked to their results, in order and as canonical JSON."""

from __future__ import annotations

import json

from notaspark.llm.tool_chats import CALLS, format_chats

SCHEMA = f"conv_id long, turn int, role string, text string, tool_call_id string, tool_calls {CALLS}"
TOOLS = {"search": {"properties": {"query": "string", "limit": "integer"}, "required": ["query"]}}


def call(id_, arguments, name="search"):
    return [(id_, name, arguments)]


# The chat turns are made up for the tests.
ROWS = [
    (1, 0, "user", "find é", None, None),
    (1, 1, "tool", "result b", "b", None),                      # comes before its call
    (1, 2, "assistant", None, None, call("a", '{"query": "x", "limit": 3}')),
    (1, 3, "tool", "result a", "a", None),
    (1, 4, "assistant", None, None, call("b", '{"query": {"$result": "a"}}')),
    (2, 0, "assistant", "", None, call("c", '{"limit": true}')),
    (2, 1, "tool", "stray", "nobody", None),
    (3, 0, "assistant", "", None, call("d", '{"query": {"$result": "d"}}')),
    (3, 1, "tool", "loop", "d", None),
    (None, None, None, None, None, None),
    (4, 0, "assistant", "", None, call("e", "not json")),
]


def test_order_errors_and_lines(spark):
    got = {(r.conv_id, r.turn): r for r in format_chats(spark.createDataFrame(ROWS, SCHEMA), TOOLS).collect()}
    assert len(got) == len(ROWS)
    order = sorted((r for k, r in got.items() if k[0] == 1), key=lambda r: (r.step, r.turn))
    assert [r.turn for r in order] == [0, 2, 3, 4, 1]
    assert all(r.errors == [] for r in order)
    assert got[1, 0].line == '{"content":"find é","role":"user"}'
    assert json.loads(got[1, 2].line)["tool_calls"][0]["arguments"] == {"query": "x", "limit": 3}
    assert got[2, 0].errors == ["c: missing query", "c: no result"]
    assert got[2, 1].errors == ["nobody: no call"]
    assert got[3, 0].step is None and "circle" in got[3, 0].errors
    assert got[4, 0].errors[0] == "e: arguments are not JSON"


def test_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0
