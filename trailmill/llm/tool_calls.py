"""Turning logs of chats with tool use into ordered messages in canonical JSON.

A log has one row per event: `conv_id, turn, role, text, call_id, tool, arguments, depends_on`. The role
`tool_call` carries a tool's name, its arguments as JSON and the ids of the calls whose results it needs. The
role `tool_result` carries the answer as text. Any other role is an ordinary message.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm import json_values
from trailmill.llm.call_order import schedule_calls
from trailmill.llm.spreading import settle
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.schemas import column_names

CALL, RESULT = "tool_call", "tool_result"
MESSAGE_SCHEMA = "conv_id BIGINT, position BIGINT, turn BIGINT, role STRING, call_id STRING, faults ARRAY<STRING>, json STRING"

_MAX_TURN = 2**63 - 1
_CALL_KEY = ["conversation", "call_id"]
_EVENT_KEY = ["conversation", "event"]

_LINK_FAULTS = """array_compact(array(
    if(result_event IS NULL, 'no_result', NULL),
    if(lacks_dependency, 'unknown_dependency', NULL),
    if(lacks_dependency IS NOT NULL AND anchor IS NULL, 'cycle', NULL)))"""
_UNLINKED_FAULTS = f"""CASE
    WHEN role IN ('{CALL}', '{RESULT}') AND call_id IS NULL THEN array('no_call_id')
    WHEN role = '{CALL}' THEN array('repeated_call_id')
    WHEN role = '{RESULT}' THEN array('unmatched_result')
    ELSE array() END"""


def link_tool_calls(
    events: DataFrame,
    tools: Mapping[str, json_values.JsonSchema],
    max_depth: int = json_values.MAX_DEPTH,
) -> DataFrame:
    """One row of MESSAGES per distinct event; `tools` has the JSON Schema of each tool's arguments.

    Positions count from 0 and follow the turns, except that a result comes right after its call, and a call
    after all that it depends on. Ties go by a hash of the event, and null turns come last. Events without a
    `conv_id` form one conversation. Texts are kept whole, and a null one is JSON null. Repeated rows count
    once, other columns are ignored, and an empty table gives no rows.

    No event is dropped. Its `faults` are any of `no_call_id`, `repeated_call_id` (only the first call with an
    id is linked), `unmatched_result` (it has no call, or is not the first answer), `no_result`,
    `unknown_dependency`, `cycle` (the call stays at its turn), `unknown_tool`, `malformed_arguments`,
    `arguments_too_deep` (nested beyond `max_depth`; in both cases they are kept as a string) and the rules that
    the arguments break, such as `$.query: required`.
    """
    schemas = json_values.parse(json_values.canonical(dict(tools)))
    for schema in schemas.values():
        json_values.require_supported_schema(schema)
    texts = (
        f"make_valid_utf8({name}) AS {name}"
        for name in ("role", "text", "call_id", "tool", "arguments")
    )
    events = events.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *texts, "depends_on"
    )
    conversation = "coalesce(string(conv_id), '') AS conversation"
    events = events.selectExpr(
        "*", conversation, "unhex(md5(to_json(struct(*)))) AS event"
    )

    # Linking and ordering need no text, which is shuffled only once, to meet its position.
    positioned = (
        events.drop("depends_on")
        .dropDuplicates(_EVENT_KEY)
        .join(settle(_assign_positions(events)), _EVENT_KEY)
    )
    return _serialise_events(positioned, schemas, max_depth).select(
        *column_names(MESSAGE_SCHEMA)
    )


def build_transcripts(messages: DataFrame, max_messages: int = 1000) -> DataFrame:
    """`conv_id, part, is_clean, json`: each conversation as `{"messages":[...]}`, a long one in several parts."""
    parts = messages.selectExpr("*", f"position DIV {max_messages} AS part")
    in_order = "array_join(sort_array(collect_list(struct(position, json))).json, ',')"
    document = f"""concat('{{"messages":[', {in_order}, ']}}') AS json"""
    return aggregate(
        parts, ["conv_id", "part"], "bool_and(size(faults) = 0) AS is_clean", document
    )


def _assign_positions(events: DataFrame) -> DataFrame:
    needs = "array_distinct(array_compact(coalesce(depends_on, array()))) AS depends_on"
    heads = events.selectExpr(
        *_EVENT_KEY, f"coalesce(turn, {_MAX_TURN}) AS turn", "role", "call_id", needs
    )
    heads = settle(heads.distinct())
    slots = heads.join(_assign_linked_slots(heads), _EVENT_KEY, "left").selectExpr(
        *_EVENT_KEY,
        "coalesce(anchor, call_turn, turn) AS anchor",
        "coalesce(delay, 0) AS delay",
        "coalesce(call_turn, turn) AS turn",
        "coalesce(call_event, event) AS tie",
        "coalesce(step, 0) AS step",
        f"coalesce(faults, {_UNLINKED_FAULTS}) AS faults",
    )
    ordered = OrderedGroups.per_group(
        settle(slots), ["conversation"], ["anchor", "delay", "turn", "tie", "step"]
    )
    return ordered.with_running_sum(n="1").rows.selectExpr(
        *_EVENT_KEY, "n - 1 AS position", "faults"
    )


def _assign_linked_slots(heads: DataFrame) -> DataFrame:
    """The place of each linked call (step 0) and of its result (step 1)."""
    calls, results = (
        aggregate(
            heads.where(f"role = '{role}' AND call_id IS NOT NULL"),
            _CALL_KEY,
            "min(struct(turn, event, depends_on)) AS earliest",
        ).select(*_CALL_KEY, "earliest.*")
        for role in (CALL, RESULT)
    )
    calls = settle(calls)
    # Both sides have one row per id, so no partition's hash table is larger than its share.
    answers = results.selectExpr(*_CALL_KEY, "event AS result_event").hint(
        "shuffle_hash"
    )
    pairs = calls.join(answers, _CALL_KEY, "left").join(
        schedule_calls(calls), _CALL_KEY, "left"
    )
    steps = pairs.selectExpr(
        "*", "posexplode(array_compact(array(event, result_event))) AS (step, member)"
    )
    return steps.selectExpr(
        "conversation",
        "member AS event",
        "anchor",
        "delay",
        "turn AS call_turn",
        "event AS call_event",
        "step",
        f"if(step = 0, {_LINK_FAULTS}, array()) AS faults",
    )


def _serialise_events(
    events: DataFrame, tools: Mapping[str, json_values.JsonSchema], max_depth: int
) -> DataFrame:
    """Add each event's `json`, and its arguments' faults. Only the arguments of calls pass through Python."""

    def check(arguments: pa.Array, tool: pa.Array) -> pa.Array:
        is_call = arguments.is_valid().to_numpy(zero_copy_only=False)
        calls = zip(
            arguments.filter(is_call).to_pylist(), tool.filter(is_call).to_pylist()
        )
        checked = [
            _validate_arguments(text, tools.get(name), max_depth)
            for text, name in calls
        ]
        checked = pa.array(
            checked, pa.struct({"json": pa.string(), "faults": pa.list_(pa.string())})
        )
        return checked.take(pa.array(is_call.cumsum() - 1, mask=~is_call))

    # Null arguments are an empty object. Behind a generator, the check is not repeated for each use of its result.
    arguments = F.expr(f"IF(role = '{CALL}', nvl(arguments, '{{}}'), NULL)")
    checked = F.arrow_udf(check, "STRUCT<json: STRING, faults: ARRAY<STRING>>")(
        arguments, "tool"
    )
    content = _json_string_sql("text")
    call_id = _json_string_sql("call_id")
    call = _json_object_sql(
        arguments="checked.json", id=call_id, name=_json_string_sql("tool")
    )
    as_call = _json_object_sql(
        content=content, role="'\"assistant\"'", tool_calls=f"concat('[', {call}, ']')"
    )
    as_result = _json_object_sql(
        content=content, role="'\"tool\"'", tool_call_id=call_id
    )
    as_message = _json_object_sql(content=content, role=_json_string_sql("role"))
    return events.select("*", F.explode(F.array(checked)).alias("checked")).selectExpr(
        "* EXCEPT (faults)",
        "concat(faults, nvl(checked.faults, array())) AS faults",
        f"CASE role WHEN '{CALL}' THEN {as_call} WHEN '{RESULT}' THEN {as_result} ELSE {as_message} END AS json",
    )


def _json_object_sql(**members: str) -> str:
    """SQL for a canonical object, from SQL for the JSON of its values."""
    pairs = ", ".join(
        f"""concat('"{name}":', {value})""" for name, value in sorted(members.items())
    )
    return f"concat('{{', concat_ws(',', {pairs}), '}}')"


def _json_string_sql(text: str) -> str:
    """SQL for what `json_values.canonical` makes of a string or null. Few texts have the rarer control characters."""

    def escape(value: str, character: str) -> str:
        return f"replace({value}, chr({ord(character)}), r'{json_values.canonical(character)[1:-1]}')"

    common = reduce(escape, '\\"\n', text)
    rare = reduce(
        escape, (chr(code) for code in range(32) if chr(code) != "\n"), common
    )
    return rf"""nvl(concat('"', IF({text} RLIKE r'[\x00-\x09\x0B-\x1F]', {rare}, {common}), '"'), 'null')"""


def _validate_arguments(
    text: str, schema: json_values.JsonSchema | None, max_depth: int
) -> tuple[str, list[str]]:
    """The arguments as canonical JSON, and their faults."""
    unknown = ["unknown_tool"] if schema is None else []
    try:
        arguments = json_values.parse(text, max_depth)
    except ValueError as error:
        fault = (
            "arguments_too_deep"
            if isinstance(error, json_values.NestingTooDeepError)
            else "malformed_arguments"
        )
        return json_values.canonical(text), [*unknown, fault]
    return json_values.canonical(arguments), unknown or list(
        json_values.iter_violations(arguments, schema)
    )
