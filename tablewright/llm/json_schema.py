"""Validate JSON values against a JSON Schema using Spark's built-in variant functions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    substring,
    to_json,
    transform,
    when,
)

from tablewright.functions.columns import any_of, let

# Possible first characters of each type when serialized as compact JSON.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}

_SQL_TYPES = {
    "object": "map<string, variant>",
    "array": "array<variant>",
    "string": "string",
    "number": "double",
}

# Lower- and upper-bound keywords, by the type whose value or size they constrain.
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_VALIDATION_KEYWORDS = {"type", "enum", "pattern", "items", *_OBJECT_KEYWORDS}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def violations(value: Column, schema: Mapping, path: str) -> Column:
    """Return a variant's schema violations as an array of ``<keyword>:<path>`` strings.

    A missing value has no violations. Raises ValueError if the schema has an unsupported keyword.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS.union(
        _ANNOTATION_KEYWORDS, *_BOUND_KEYWORDS.values()
    ):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties must be true or false at {path}")

    def validate(variant: Column, json_text: Column) -> Column:
        errors = [_value_violations(variant, json_text, schema, path)]
        if _OBJECT_KEYWORDS & schema.keys():
            fields = _cast_json_value("object", variant, json_text)
            errors.append(
                let(
                    fields, lambda field_map: _field_violations(field_map, schema, path)
                )
            )
        if "items" in schema:
            items = _cast_json_value("array", variant, json_text)
            item_errors = transform(
                items, lambda item: violations(item, schema["items"], f"{path}[]")
            )
            errors.append(coalesce(array_distinct(flatten(item_errors)), array()))
        return concat(*errors)

    return let(
        value,
        lambda variant: let(
            to_json(variant), lambda json_text: validate(variant, json_text)
        ),
    )


def _value_violations(
    value: Column, json_text: Column, schema: Mapping, path: str
) -> Column:
    number, string, items = (
        _cast_json_value(t, value, json_text) for t in ("number", "string", "array")
    )
    measures = {"number": number, "string": length(string), "array": array_size(items)}
    failures = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failures["type"] = ~any_of(
            _is_json_type(t, value, json_text) for t in allowed_types
        )
    if "enum" in schema:
        allowed_values = (
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        )
        failures["enum"] = ~json_text.isin(*allowed_values)
    if "pattern" in schema:
        failures["pattern"] = ~string.rlike(schema["pattern"])
    for json_type, (min_keyword, max_keyword) in _BOUND_KEYWORDS.items():
        if min_keyword in schema:
            failures[min_keyword] = measures[json_type] < schema[min_keyword]
        if max_keyword in schema:
            failures[max_keyword] = measures[json_type] > schema[max_keyword]
    return _matching_labels(
        {f"{keyword}:{path}": failed for keyword, failed in failures.items()}
    )


def _field_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    failures = {}
    if not schema.get("additionalProperties", True):
        has_extra = exists(map_keys(fields), lambda key: ~key.isin(list(properties)))
        failures[f"additionalProperties:{path}"] = has_extra
    for name in schema.get("required", ()):
        failures[f"required:{path}.{name}"] = ~map_contains_key(fields, name)
    nested_errors = [
        violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    return concat(_matching_labels(failures), *nested_errors)


def _matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))


def _cast_json_value(json_type: str, value: Column, json_text: Column) -> Column:
    """Cast the value to the SQL type for ``json_type``, or return null if its JSON type differs."""
    return when(
        _is_json_type(json_type, value, json_text),
        value.try_cast(_SQL_TYPES[json_type]),
    )


def _is_json_type(json_type: str, value: Column, json_text: Column) -> Column:
    if json_type == "integer":
        return _is_json_type("number", value, json_text) & (
            value.try_cast("double") % 1 == 0
        )
    return substring(json_text, 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])
