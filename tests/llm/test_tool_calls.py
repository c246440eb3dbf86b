"""Tool calls made up for the test: every status, the order, and canonical JSON."""

import json
import random

from slaclock.llm.tool_calls import format_tool_calls

CALLS = "conv_id long, turn int, call_id string, name string, arguments string, uses string"
RESULTS = "conv_id long, call_id string, content string"
TOOLS = "name string, parameter string, type string, required boolean"


def test_messages(spark):
    tools = spark.createDataFrame([("add", "b", "number", True), ("add", "a", "integer", True), ("now", None, None, None)], TOOLS)
    calls = spark.createDataFrame([
        (1, 5, "x", "add", '{ "b": 1.5, "a": 2 }', "y"), (1, 7, "y", "now", "{}", None), (1, 7, "y", "now", "{}", None),
        (1, 8, "z", "add", '{"b": "2", "c": {"e":1,"d":[2, 3]}}', "x"), (1, 9, "p", "now", "{}", "q"), (1, 9, "q", "now", "{}", "p"),
        (2, 1, "x", "gone", None, None), (2, None, None, "now", "[1]", None), (3, 1, "u", "now", "{}", "missing")], CALLS)
    results = spark.createDataFrame([(1, "x", 'said "3"\n'), (1, "y", None), (1, "z", "é"), (1, "p", "p"), (1, "q", "q"), (4, "lost", "r"), (None, None, "r")], RESULTS)
    rows = format_tool_calls(calls, results, tools).collect()
    got = {(r.conv_id, r.call_id, r.role): r for r in rows}
    assert len(rows) == 15
    assert {k[:2]: r.status for k, r in got.items() if k[2] == "assistant"} == {
        (1, "x"): "ok", (1, "y"): "ok", (1, "z"): "invalid", (1, "p"): "cycle", (1, "q"): "cycle", (2, "x"): "invalid",
        (2, None): "unanswered", (3, "u"): "unanswered"}
    assert got[4, "lost", "tool"].status == "orphan"
    assert got[1, "z", "assistant"].errors == ["b is not of type number", "missing a", "unexpected c"]
    assert got[1, "x", "assistant"].message == (
        '{"role":"assistant","tool_calls":[{"function":{"arguments":{"a":2,"b":1.5},"name":"add"},"id":"x","type":"function"}]}')
    assert got[1, "x", "tool"].message == '{"content":"said \\"3\\"\\n","role":"tool","tool_call_id":"x"}'
    for r in rows:
        assert json.dumps(json.loads(r.message), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.message
    order = sorted((r for r in rows if r.conv_id == 1 and r.depth is not None), key=lambda r: (r.depth, r.turn, r.call_id, r.role))
    assert [(r.call_id, r.role) for r in order] == [(c, role) for c in "yxz" for role in ("assistant", "tool")]


def longest_paths(uses):
    """Depth of each call by following all its needs; None if they lead into a cycle."""
    def depth(call, above):
        if call in above:
            return None
        below = [depth(u, above | {call}) for u in uses[call] if u in uses]
        return None if None in below else 1 + max(below) if below else 0
    return {call: depth(call, frozenset()) for call in uses}


def test_calls_that_need_several_others(spark):
    """Made-up calls: random needs in four conversations, some with cycles; parallel calls followed by one that needs them."""
    rnd = random.Random(11)
    tools = spark.createDataFrame([("now", None, None, None)], TOOLS)
    talks = [{f"c{i}": [f"c{rnd.randrange(i)}" for _ in range(rnd.choice([0, 1, 1, 2, 3]) if i else 0)] for i in range(25)} for _ in range(4)]
    talks[3] |= {"r": ["s", "c1"], "s": ["r"], "t": ["c2", "s"]}
    talks.append({"join": ["left", "right", "gone"], "left": [], "right": ["left", "left"], "after": ["join"]})
    rows = [(n, 50 - i, call, "now", "{}", needs) for n, talk in enumerate(talks) for i, (call, needs) in enumerate(talk.items())]
    calls = spark.createDataFrame(rows, CALLS.replace("uses string", "uses array<string>"))
    got = {(r.conv_id, r.call_id): r.depth for r in format_tool_calls(calls, spark.createDataFrame([], RESULTS), tools).collect()}
    want = {(n, call): depth for n, talk in enumerate(talks) for call, depth in longest_paths(talk).items()}
    assert got == want and None in want.values() and want[4, "after"] == 3


def test_every_result_stays(spark):
    """Made-up results that share an identifier or have none."""
    tools = spark.createDataFrame([("now", None, None, None)], TOOLS)
    calls = spark.createDataFrame([(1, 2, "a", "now", "{}", None)], CALLS)
    results = spark.createDataFrame([(1, "a", "one"), (1, "a", "two"), (1, None, "three"), (1, None, "four"), (1, "a", "two")], RESULTS)
    rows = [r for r in format_tool_calls(calls, results, tools).collect() if r.role == "tool"]
    assert sorted((json.loads(r.message)["content"], r.status) for r in rows) == [
        ("four", "orphan"), ("one", "ok"), ("three", "orphan"), ("two", "ok"), ("two", "ok")]


def test_long_chain_and_empty_tables(spark):
    tools = spark.createDataFrame([("now", None, None, None)], TOOLS)
    calls = spark.createDataFrame([(1, 500 - i, str(i), "now", "{}", str(i - 1) if i else None) for i in range(300)], CALLS)
    none = spark.createDataFrame([], RESULTS)
    assert {r.call_id: r.depth for r in format_tool_calls(calls, none, tools).collect()} == {str(i): i for i in range(300)}
    assert format_tool_calls(calls.limit(0), none, tools).collect() == []


def test_plain_messages_stand_between_calls(spark):
    tools = spark.createDataFrame([("now", None, None, None)], TOOLS)
    calls = spark.createDataFrame([(1, 2, "a", "now", "{}", "b"), (1, 4, "b", "now", "{}", None), (1, 6, "c", "now", "{}", None)], CALLS)
    plain = spark.createDataFrame([(1, 0, "system", 'be "brief"'), (1, 1, "user", "hi"), (1, 5, "user", None), (2, 0, "user", "alone")],
                                  "conv_id long, turn int, role string, content string")
    rows = format_tool_calls(calls, spark.createDataFrame([(1, "a", "r")], RESULTS), tools, plain).collect()
    rows.sort(key=lambda r: (r.conv_id, r.place, r.depth, r.turn, r.call_id or "", r.role))
    assert [(r.turn, r.role) for r in rows] == [
        (0, "system"), (1, "user"), (4, "assistant"), (2, "assistant"), (2, "tool"), (5, "user"), (6, "assistant"), (0, "user")]
    assert rows[0].message == '{"content":"be \\"brief\\"","role":"system"}'
