"""Strict parsing, schema validation and canonical serialization of individual JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator

JsonSchema = dict | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema constraint keyword to the type it applies to and the predicate that checks it.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

MAX_DEPTH = 200


class NestingTooDeepError(ValueError):
    """Raised when JSON exceeds the maximum nesting depth. The input may otherwise be valid."""


def parse(text: str, max_depth: int = MAX_DEPTH) -> object:
    """Parse a JSON value, converting whole numbers to ints.

    Raises ValueError for input with no canonical form: duplicate keys, non-finite numbers or unpaired surrogates.
    Raises NestingTooDeepError if nesting exceeds `max_depth` or the recursion limit of Python's own parser
    (thousands of levels).
    """
    try:
        return _parse(text, max_depth)
    except RecursionError as error:
        raise NestingTooDeepError from error


def _parse(text: str, max_depth: int) -> object:
    value = json.loads(
        text, object_pairs_hook=_object, parse_float=_number, parse_constant=_number
    )
    level = [value]
    for _ in range(max_depth):
        containers = (
            item.values() if type(item) is dict else item
            for item in level
            if type(item) in (dict, list)
        )
        if not (level := [item for items in containers for item in items]):
            canonical(value).encode()
            return value
    raise NestingTooDeepError


def canonical(value: object) -> str:
    """Serialize to canonical JSON: keys in code point order, no whitespace, shortest numbers and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: JsonSchema) -> None:
    """Raise ValueError for keywords that `iter_violations` does not support, so no constraint is silently ignored."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", []),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        require_supported_schema(subschema)


def iter_violations(
    value: object, schema: JsonSchema, path: str = "$"
) -> Iterator[str]:
    """Validate `value` against a JSON Schema, yielding each violation as `<path>: <keyword>`."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: unexpected"
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"{path}: const"
    if "anyOf" in schema and all(
        any(iter_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], property_schema, f"{path}.{name}")


def _object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("Repeated key")
    return members


def _number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError("Not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
