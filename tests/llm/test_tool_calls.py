"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, parse_json

from tests.helpers import to_tuples
from tests.llm.corpora import frame
from threadwarden.execution import create_local_df
from threadwarden.llm.json_schema import find_violations
from threadwarden.llm.tool_calls import format_conversations

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_SCHEMA = "name string, parameters string"
SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "ratio": {"type": ["number", "null"]},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "items": {"required": ["at"], "additionalProperties": {"type": "boolean"}}
        },
    },
}


def call(call_id, *depends_on, name="any", **fields):
    fields |= {"name": name, "id": call_id} | (
        {"depends_on": depends_on} if depends_on else {}
    )
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def random_dependencies():
    rng = random.Random(1)
    ids = [f"c{i}" for i in range(60)]
    deps = {
        call_id: rng.sample(ids[:i], min(i, rng.randrange(4)))
        for i, call_id in enumerate(ids)
    }
    return dict(rng.sample(sorted(deps.items()), len(deps)))


CONVERSATIONS = {
    1: [
        ("user", 'Hé "there"\n'),
        (
            "assistant",
            f"Wait. {call('b', 'a', arguments={'z': {'y': 1, 'x': [2.5]}, 'k': None})}"
            + call("a", name="weather", arguments='{"city": "Huế"}'),
        ),
        ("user", "And?"),
        ("tool", result("b", {"t": 1, "s": 2}) + "\n" + result("a")),
    ],
    2: [
        ("assistant", call("x", "y") + call("y", "x") + call("free", "later", "never")),
        (
            "assistant",
            call("later", "free") + call("x", name="nope") + "<tool_call>{cut",
        ),
        ("tool", result("x") + result("x", "again") + result("y") + result("free")),
        ("tool", result("a") + " stray words"),
    ],
    3: [
        ("assistant", call("a", name="weather", arguments={"days": 9})),
        ("tool", result("a")),
    ],
    4: [
        (
            "assistant",
            "".join(
                call(call_id, *deps) for call_id, deps in random_dependencies().items()
            ),
        ),
        *(("tool", result(call_id)) for call_id in sorted(random_dependencies())),
    ],
    5: [("user", call("quoted")), ("assistant", "x" * 1_000_000), ("tool", None)],
    6: [("user", str(turn)) for turn in range(500)],
    8: [("assistant", call("far")), *[("user", "Well?")] * 150, ("tool", result("far"))]
    * 2,
    None: [("assistant", call("a")), ("tool", result("a"))],
}


@pytest.fixture(scope="module")
def formatted(spark):
    """Return the ordered (message JSON, problems) pairs for each conversation."""
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for turn_number, turn in enumerate(turns, start=-1)
    ]
    rows += [
        *rows[:4],
        (7, None, None, None),
        (7, 1, "user", "tie"),
        (7, 1, "user", "other"),
    ]
    rows += [
        (9, 5, "user", "numbered"),
        *((9, None, "user", str(i)) for i in range(300)),
    ]
    tools = [
        ("weather", json.dumps(SCHEMA)),
        ("weather", None),
        ("any", "{cut"),
        (None, "{}"),
    ]
    messages = format_conversations(
        frame(spark, rows, TURN_SCHEMA), frame(spark, tools, TOOL_SCHEMA)
    )
    by_conversation = defaultdict(list)
    for conv_id, position, role, message, problems in sorted(
        to_tuples(messages), key=lambda r: r[1]
    ):
        assert (
            position == len(by_conversation[conv_id])
            and json.loads(message)["role"] == role
        )
        by_conversation[conv_id].append((message, problems))
    return by_conversation


def test_arguments_are_validated_against_schema(spark):
    expected = {
        '{"city": "Huế", "days": 7.0, "ratio": null, "unit": 1, "stops": [{"at": true}]}': [],
        '{"city": "ab", "ratio": 2, "unit": null, "stops": "free"}': [],
        "{}": ["$.city: required"],
        "[]": ["$: type"],
        '"{}"': ["$: type"],
        '{"city": 1, "days": "3", "ratio": []}': [
            "$.city: type",
            "$.days: type",
            "$.ratio: type",
        ],
        '{"city": "a", "days": 0.5}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city": "abcdef", "days": 8}': ["$.city: maxLength", "$.days: maximum"],
        '{"city": null, "unit": "1"}': ["$.city: type", "$.unit: enum"],
        '{"city": "ab", "more": {}}': ["$.more: additionalProperties"],
        '{"city": "ab", "stops": [{"at": 1}, {}]}': [
            "$.stops[0].at: type",
            "$.stops[1].at: required",
        ],
    }
    violations = find_violations(
        parse_json("given"), parse_json(lit(json.dumps(SCHEMA)))
    )
    df = create_local_df(spark, zip(expected), "given string").repartition(2)
    assert dict(to_tuples(df.select("given", violations))) == expected


def test_results_follow_their_calls_as_canonical_json(formatted):
    calls = (
        '[{"arguments":{"city":"Huế"},"id":"a","name":"weather"},'
        '{"arguments":{"k":null,"z":{"x":[2.5],"y":1}},"depends_on":["a"],"id":"b","name":"any"}]'
    )
    assert formatted[1] == [
        ('{"content":"Hé \\"there\\"\\n","role":"user"}', []),
        (f'{{"content":"Wait.","role":"assistant","tool_calls":{calls}}}', []),
        ('{"content":"ok","role":"tool","tool_call_id":"a"}', []),
        ('{"content":{"s":2,"t":1},"role":"tool","tool_call_id":"b"}', []),
        ('{"content":"And?","role":"user"}', []),
    ]


def test_every_message_is_canonical_json(formatted):
    for message, _ in sum(formatted.values(), []):
        parsed = json.loads(message)
        assert message == json.dumps(
            parsed, sort_keys=True, ensure_ascii=False, separators=",:"
        )


def test_reports_validation_errors_without_dropping_messages(formatted):
    messages = [json.loads(message) for message, _ in formatted[2]]
    summaries = [
        message.get("content")
        or [tool_call.get("id") for tool_call in message["tool_calls"]]
        for message in messages
    ]
    assert summaries[:4] == [["free", "x", "y"], "ok", "ok", "ok"]
    assert summaries[4:] == [["later", "x", None], "again", "ok", "stray words"]
    assert messages[4]["tool_calls"][2] == {"arguments": "{cut"}
    assert [sorted(problems) for _, problems in formatted[2]] == [
        ["free: unknown_dependency", "x: cycle", "y: cycle"],
        *[[]] * 3,
        ["later: no_result", "unreadable", "x: duplicate_id", "x: unknown_tool"],
        ["x: duplicate_result"],
        ["a: no_call"],
        ["unreadable"],
    ]
    assert formatted[3][0][1] == ["a: $.city: required", "a: $.days: maximum"]


def test_calls_and_results_are_topologically_sorted(formatted):
    assistant_message, *tool_results = (
        json.loads(message) for message, _ in formatted[4]
    )
    order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
    assert sorted(order) == sorted(random_dependencies())
    assert [tool_result["tool_call_id"] for tool_result in tool_results] == order
    for call_id, deps in random_dependencies().items():
        assert all(order.index(dep) < order.index(call_id) for dep in deps)


def test_handles_edge_case_turns(formatted):
    contents = {
        conv_id: [json.loads(message)["content"] for message, _ in messages]
        for conv_id, messages in formatted.items()
    }
    assert contents[5] == [call("quoted"), "x" * 1_000_000, ""]
    assert contents[6] == [str(turn) for turn in range(500)]
    assert sorted(contents[7][:2]) == ["other", "tie"]
    assert formatted[7][2] == ('{"content":"","role":"unknown"}', [])
    assert [problems for _, problems in formatted[None]] == [[], []]


def test_result_follows_its_call_in_long_conversation(formatted):
    roles = [json.loads(message)["role"] for message, _ in formatted[8]]
    assert roles == [
        "assistant",
        "tool",
        *["user"] * 150,
        "assistant",
        *["user"] * 150,
        "tool",
    ]
    problems_by_position = {
        position: problems
        for position, (_, problems) in enumerate(formatted[8])
        if problems
    }
    assert problems_by_position == {
        152: ["far: duplicate_id"],
        303: ["far: duplicate_result"],
    }


def test_null_turn_numbers_sort_last(formatted):
    first, *others = (json.loads(message)["content"] for message, _ in formatted[9])
    assert first == "numbered" and sorted(map(int, others)) == list(range(300))


def test_empty_tables(spark):
    assert (
        to_tuples(
            format_conversations(
                frame(spark, [], TURN_SCHEMA), frame(spark, [], TOOL_SCHEMA)
            )
        )
        == []
    )
