import json
import random
from functools import cache

import pytest

from tests.conftest import settings
from tests.llm.corpus import frame, with_extra_columns
from trailmill.llm import json_values
from trailmill.llm.tool_calls import CALL, RESULT, link_tool_calls, build_transcripts
from trailmill.plans.skew import MAX_GROUP_ROWS_SETTING

# All chat turns, tools and arguments in this file are synthetic test data.
EVENTS_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING, "
    "call_id STRING, tool STRING, arguments STRING, depends_on ARRAY<STRING>"
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    }
}


def make_call_event(
    turn, call_id, depends_on=None, arguments='{"a":1}', tool="add", conv_id=1
) -> tuple:
    return conv_id, turn, CALL, None, call_id, tool, arguments, depends_on


def make_message_event(turn, role, text, call_id=None, conv_id=1) -> tuple:
    return conv_id, turn, role, text, call_id, None, None, None


def test_transcript_is_canonical_json_in_dependency_order(spark):
    events = [
        make_message_event(0, "user", 'é "sum"\n'),
        make_call_event(1, "second", ["first"], '{ "b": [1.50, 1e2], "a": 2.0 }'),
        make_call_event(2, "first"),
        make_message_event(3, RESULT, "2", "second"),
        make_message_event(4, RESULT, "1", "first"),
        make_message_event(5, "assistant", "done"),
    ]
    (transcript,) = build_transcripts(
        link_tool_calls(frame(spark, events, EVENTS_SCHEMA), TOOL_SCHEMAS)
    ).collect()
    assert transcript.is_clean
    assert transcript.json == (
        r'{"messages":[{"content":"é \"sum\"\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"a":1},"id":"first","name":"add"}]},'
        '{"content":"1","role":"tool","tool_call_id":"first"},'
        '{"content":null,"role":"assistant","tool_calls":'
        '[{"arguments":{"a":2,"b":[1.5,100]},"id":"second","name":"add"}]},'
        '{"content":"2","role":"tool","tool_call_id":"second"},{"content":"done","role":"assistant"}]}'
    )


def test_validation_errors_and_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    expected = [
        (make_message_event(0, None, None), []),
        (make_call_event(1, "a", ["b"]), ["no_result", "cycle"]),
        (make_call_event(2, "b", ["a", None]), ["no_result", "cycle"]),
        (
            make_call_event(3, "c", ["missing"], "{"),
            ["unknown_dependency", "malformed_arguments"],
        ),
        (make_message_event(0, RESULT, long_text, "c"), []),
        (
            make_call_event(4, "c", arguments=None),
            ["repeated_call_id", "$.a: required"],
        ),
        (make_call_event(5, None, tool=None), ["no_call_id", "unknown_tool"]),
        (make_message_event(6, RESULT, "again", "c"), ["unmatched_result"]),
        (make_message_event(7, RESULT, "", "nobody"), ["unmatched_result"]),
        (make_message_event(None, "user", "last"), []),
    ]
    other_events = [
        make_message_event(1, "user", "tied", conv_id=None),
        make_message_event(1, "user", "too", conv_id=None),
        make_message_event(0, RESULT, "", "a", 2),
    ]
    events_df = with_extra_columns(
        frame(spark, [row for row, _ in expected] * 2 + other_events, EVENTS_SCHEMA),
        "event",
        "faults",
        "position",
    )
    rows = (
        link_tool_calls(events_df, TOOL_SCHEMAS)
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(row.conv_id, row.position) for row in rows] == [
        (None, 0),
        (None, 1),
        *((1, n) for n in range(10)),
        (2, 0),
    ]
    assert [(row.turn, row.faults) for row in rows[2:-1]] == [
        (row[1], errors) for row, errors in expected
    ]
    assert json.loads(rows[6].json)["content"] == long_text and rows[-1].faults == [
        "unmatched_result"
    ]


def test_topological_order_is_unchanged_when_conversation_spans_tasks(spark):
    rng = random.Random(0)
    dependencies = {
        str(n): [
            str(dep_id) for dep_id in rng.sample(range(n // 20 * 20), 2 * (n >= 20))
        ]
        for n in range(80)
    }
    events_df = frame(
        spark,
        [
            make_call_event(rng.randrange(50), call_id, depends_on)
            for call_id, depends_on in dependencies.items()
        ],
        EVENTS_SCHEMA,
    )
    positions = dict(
        link_tool_calls(events_df, TOOL_SCHEMAS).select("call_id", "position").collect()
    )
    assert sorted(positions.values()) == list(range(80))
    assert all(
        positions[dep_id] < positions[call_id]
        for call_id, depends_on in dependencies.items()
        for dep_id in depends_on
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "50"}):
        assert (
            dict(
                link_tool_calls(events_df, TOOL_SCHEMAS)
                .select("call_id", "position")
                .collect()
            )
            == positions
        )


def reference_messages(events: list[tuple]) -> list[tuple]:
    """Return `(position, turn, faults, json)` rows for one conversation with unique turns and call ids and no cycles."""
    calls = {event[4]: event for event in events if event[2] == CALL}
    results = {
        event[4]: event
        for event in reversed(events)
        if event[2] == RESULT and event[4] in calls
    }

    @cache
    def get_call_order(call_id: str) -> tuple[int, int]:
        dependency_orders = (
            get_call_order(dep_id) for dep_id in calls[call_id][7] if dep_id in calls
        )
        return max(
            [
                (calls[call_id][1], 0),
                *((anchor_turn, depth + 1) for anchor_turn, depth in dependency_orders),
            ]
        )

    rows = []
    for event in events:
        _, turn, role, text, call_id, tool, arguments, depends_on = event
        message, sort_key, errors = (
            {"role": role, "content": text},
            (turn, 0, turn, 0),
            {},
        )
        if role == CALL:
            parsed_args = json.loads(arguments)
            message |= {
                "role": "assistant",
                "tool_calls": [{"id": call_id, "name": tool, "arguments": parsed_args}],
            }
            sort_key = (*get_call_order(call_id), turn, 0)
            errors = {
                "no_result": call_id not in results,
                "unknown_dependency": set(depends_on) - set(calls),
            }
            errors |= {
                "$.a: required": "a" not in parsed_args,
                "$.a: type": type(parsed_args.get("a", 0)) is not int,
            }
        elif role == RESULT:
            message |= {"role": "tool", "tool_call_id": call_id}
            errors = {"unmatched_result": results.get(call_id) is not event}
            sort_key = (
                sort_key
                if errors["unmatched_result"]
                else (*get_call_order(call_id), calls[call_id][1], 1)
            )
        serialised = json.dumps(
            message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        rows.append(
            (
                sort_key,
                turn,
                [name for name, applies in errors.items() if applies],
                serialised,
            )
        )
    return [(position, *row[1:]) for position, row in enumerate(sorted(rows))]


def test_positions_errors_and_json_match_reference(spark):
    rng, events, expected = random.Random(1), [], []
    characters = [*map(chr, range(128)), *'\\"\n é😀\u2028' * 9]
    for conv_id in range(40):
        call_ids, conv_events = [f'c"{n}\x1f' for n in range(10)], []
        for turn, n in enumerate(rng.sample(range(30), 24)):
            text = "".join(rng.choices(characters, k=rng.randrange(9)))
            if n < 10:
                arguments = rng.choice(['{"a":1}', '{"b":[]}', json.dumps({"a": text})])
                conv_events.append(
                    make_call_event(
                        turn,
                        call_ids[n],
                        rng.sample(call_ids[:n], min(n, 2)),
                        arguments,
                        conv_id=conv_id,
                    )
                )
            else:
                conv_events.append(
                    make_message_event(
                        turn,
                        RESULT if n < 23 else text,
                        rng.choice([text, None]),
                        rng.choice(call_ids),
                        conv_id,
                    )
                )
        events += conv_events
        expected += [(conv_id, *row) for row in reference_messages(conv_events)]
    actual_df = link_tool_calls(frame(spark, events, EVENTS_SCHEMA), TOOL_SCHEMAS).drop(
        "role", "call_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_deeply_nested_arguments_are_not_reported_as_malformed(spark):
    texts = [
        '{"a":1,"b":' + "[" * depth + "]" * depth + "}"
        for depth in (900, 1100, 100_000)
    ]
    events_df = frame(
        spark,
        [make_call_event(n, str(n), arguments=text) for n, text in enumerate(texts)],
        EVENTS_SCHEMA,
    )
    rows = (
        link_tool_calls(events_df, TOOL_SCHEMAS, max_depth=1000)
        .orderBy("position")
        .collect()
    )
    assert [row.faults[1:] for row in rows] == [
        [],
        ["arguments_too_deep"],
        ["arguments_too_deep"],
    ]
    assert texts[0] in rows[0].json


def test_empty_table(spark):
    assert (
        link_tool_calls(frame(spark, [], EVENTS_SCHEMA), TOOL_SCHEMAS).collect() == []
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"], "minLength": 3}, []),
        (1, {"enum": [True, "1"]}, ["$: enum"]),
        (5, {"minimum": 5, "exclusiveMaximum": 5}, ["$: exclusiveMaximum"]),
        ("ab", {"anyOf": [{"pattern": "^b"}, {"maxLength": 1}]}, ["$: anyOf"]),
        (
            [1, "a"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$: maxItems", "$[1]: type"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: unexpected"],
        ),
    ],
)
def test_schema_validation(value, schema, expected):
    assert list(json_values.iter_violations(value, schema)) == expected


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "NaN", "1e999", r'"\ud800"', "[" * 300 + "]" * 300, ""]
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.require_supported_schema({"properties": {"a": {"oneOf": []}}})
