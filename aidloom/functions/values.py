"""Type inference and casting for the catalog's five column types."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from aidloom.functions.sql import coalesce_of, literal, translate

SPARK_TYPES = {
    "string": "STRING",
    "number": "DOUBLE",
    "boolean": "BOOLEAN",
    "datetime": "TIMESTAMP_NTZ",
    "array": "ARRAY<STRING>",
}

# Datetimes are detected by format only. A trailing Z or negative offset is accepted, but a positive offset is not.
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d*)?(Z|-\d\d:\d\d)?)?\z"

# Matches the part of a datetime before its time zone. Year 0000 is rejected as invalid.
_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([T ][\d:.]+)?"

# Maps the first three letters of a variant's schema to its JSON type, for every type except numbers.
_VARIANT_TYPES = {
    "STR": "string",
    "VOI": "null",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}


class Value(NamedTuple):
    """A SQL expression and its JSON type: string, number, boolean or array."""

    sql: str
    json_type: str


def members(json_object: str, value_type: str = "STRING") -> str:
    """Parse a JSON object as a map, preserving keys that differ only in case. Malformed JSON raises an error."""
    return f"from_json({json_object}, 'MAP<STRING, {value_type}>', map('mode', 'FAILFAST'))"


def variant_type(variant: str) -> str:
    """Return the JSON type of a variant."""
    non_numeric_type = translate(
        f"substring(schema_of_variant({variant}), 1, 3)", _VARIANT_TYPES
    )
    return f"IF({variant} IS NULL, 'null', coalesce({non_numeric_type}, 'number'))"


def is_datetime(text: str) -> str:
    """Check whether text looks like a date or datetime. A one-character check skips the regex for most values."""
    return (
        f"substring({text}, 5, 1) = '-' AND {text} RLIKE {literal(_DATETIME_PATTERN)}"
    )


def cast_from_text(text: str, column_type: str) -> str:
    """Cast text to a column type. Time zone offsets are dropped rather than applied; invalid dates become null."""
    if column_type == "string":
        return text
    if column_type == "array":
        return f"from_json({text}, {literal(SPARK_TYPES['array'])})"
    if column_type == "datetime":
        text = f"regexp_extract({text}, {literal(_LOCAL_DATETIME_PATTERN)}, 0)"
    return f"try_cast({text} AS {SPARK_TYPES[column_type]})"


def type_initial(values: Sequence[Value]) -> str:
    """Return the first letter of the column type inferred from the first non-null value, or ``-`` if all are null."""

    def infer_initial(value: Value) -> str:
        return (
            f"IF({is_datetime(value.sql)}, 'd', 's')"
            if value.json_type == "string"
            else literal(value.json_type[0])
        )

    return f"CASE {' '.join(f'WHEN {value.sql} IS NOT NULL THEN {infer_initial(value)}' for value in values)} ELSE '-' END"


def type_from_initial(initial: str) -> str:
    """Map a `type_initial` result to its column type, or null if none matches."""
    return translate(initial, {name[0]: name for name in SPARK_TYPES})


def coalesce_as_type(values: Sequence[Value], column_type: str | None = None) -> str:
    """Cast the values to ``column_type`` and return the first non-null result.

    If no type is given, values keep their common type, or are cast to string if their types differ.
    """
    if column_type is None and len({value.json_type for value in values}) == 1:
        return coalesce_of(value.sql for value in values)
    return coalesce_of(_convert(value, column_type or "string") for value in values)


def coalesce_for_json(values: Sequence[Value]) -> str:
    """Return the first non-null value in a form that preserves its type when serialised to JSON."""
    if len({value.json_type for value in values}) == 1:
        return coalesce_as_type(values)
    return coalesce_of(f"CAST({value.sql} AS VARIANT)" for value in values)


def _convert(value: Value, column_type: str) -> str:
    if value.json_type == "string":
        return cast_from_text(value.sql, column_type)
    if value.json_type == column_type:
        return f"CAST({value.sql} AS {SPARK_TYPES[column_type]})"
    text = (
        f"to_json({value.sql})"
        if value.json_type == "array"
        else f"CAST({value.sql} AS STRING)"
    )
    return cast_from_text(text, column_type)
