"""Lexical validation and parsing of the standard's value types.

Spark's casts are more lenient than the standard (they accept ``yes``, ``1e3`` and ``NaN``), so each cast is guarded by
a regex.
"""

from __future__ import annotations

from aidloom.functions.sql import literal, when

XML_WHITESPACE = " \t\r\n"

_MONTH_DAY_PATTERN = "(0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(0[48]|[2468][048]|[13579][26])|([02468][048]|[13579][26])00"
)
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})?"

VALID_DATE_PATTERN = (
    f"(?!0000)([0-9]{{4}}-({_MONTH_DAY_PATTERN})|({_LEAP_YEAR_PATTERN})-02-29)"
)

TYPE_PATTERNS = {
    "integer": "[+-]?[0-9]+",
    "decimal": "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)",
    "boolean": "true|false|1|0",
    "date": f"{VALID_DATE_PATTERN}{_TIMEZONE_PATTERN}",
    "datetime": f"{VALID_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}",
}

# Dates are intentionally omitted: they remain strings until the column type is inferred from all records.
_SPARK_TYPES = {"integer": "BIGINT", "decimal": "DOUBLE", "boolean": "BOOLEAN"}


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing XML whitespace."""
    return f"trim(BOTH {literal(XML_WHITESPACE)} FROM {text})"


def matches_type(text: str, value_type: str) -> str:
    """Check whether the text matches the type's pattern, ignoring surrounding whitespace. Null input yields null."""
    pattern = (
        rf"\A[{XML_WHITESPACE}]*({TYPE_PATTERNS[value_type]})[{XML_WHITESPACE}]*\z"
    )
    return f"{text} RLIKE {literal(pattern)}"


def parse_as_type(text: str, value_type: str | None) -> str:
    """Parse the text as its declared type, yielding null if it doesn't match the type's pattern."""
    if value_type not in TYPE_PATTERNS:
        return text
    spark_type = _SPARK_TYPES.get(value_type)
    return when(
        matches_type(text, value_type),
        f"try_cast({text} AS {spark_type})" if spark_type else trim_whitespace(text),
    )
