"""Compile JSON Schemas into column expressions that validate VARIANT values."""

import json
import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
)

Schema = Mapping[str, Any] | bool

# Regex matching the first character of each type's JSON representation.
_TYPE_PREFIX_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"[-\d]",
}
# Maps each limit keyword to the type it applies to and the operator that compares the value or its length with the limit.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def matches_schema(value: Column, schema: Schema) -> Column:
    """Check whether a value satisfies a schema. Unsupported keywords raise ``ValueError`` rather than being ignored."""
    if isinstance(schema, bool):
        return lit(schema)
    conditions = [
        _satisfies_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    ]
    return coalesce(_all_of(conditions), lit(False))


def _to_canonical_json(value: Column) -> Column:
    """Serialise a value as compact JSON with all object keys sorted."""
    return coalesce(to_json(value), lit("null"))


def _satisfies_keyword(
    value: Column, keyword: str, schema: Mapping[str, Any]
) -> Column:
    constraint = schema[keyword]
    fields = value.try_cast("MAP<STRING, VARIANT>")
    items = value.try_cast("ARRAY<VARIANT>")
    match keyword:
        case "type":
            return ~_all_of(
                [
                    ~_has_type(value, name)
                    for name in (
                        [constraint] if isinstance(constraint, str) else constraint
                    )
                ]
            )
        case "enum" | "const":
            allowed = constraint if keyword == "enum" else [constraint]
            return _to_canonical_json(value).isin(
                *(
                    _to_canonical_json(parse_json(lit(json.dumps(option))))
                    for option in allowed
                )
            )
        case "required":
            json_type = "object"
            is_valid = _all_of([map_contains_key(fields, name) for name in constraint])
        case "properties":
            conditions = [
                ~map_contains_key(fields, name)
                | matches_schema(fields[name], subschema)
                for name, subschema in constraint.items()
            ]
            json_type = "object"
            is_valid = _all_of(conditions)
        case "additionalProperties":
            extra_fields = map_filter(
                fields, lambda name, _: ~name.isin(*schema.get("properties", ()))
            )
            json_type = "object"
            is_valid = forall(
                map_values(extra_fields),
                lambda field: matches_schema(field, constraint),
            )
        case "items":
            json_type = "array"
            is_valid = forall(items, lambda item: matches_schema(item, constraint))
        case "pattern":
            json_type = "string"
            is_valid = value.try_cast("string").rlike(constraint)
        case _ if keyword in _LIMIT_KEYWORDS:
            json_type, compare = _LIMIT_KEYWORDS[keyword]
            operands = {
                "number": value.try_cast("double"),
                "string": length(value.try_cast("string")),
            }
            is_valid = compare(operands.get(json_type, size(items)), constraint)
        case _:
            raise ValueError(f"the schema keyword {keyword!r} is not supported")
    return ~_has_type(value, json_type) | is_valid


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return _to_canonical_json(value).rlike(f"^{_TYPE_PREFIX_PATTERNS[json_type]}")


def _all_of(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
