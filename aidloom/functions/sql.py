"""Helpers for quoting and building Spark SQL expressions.

Record expressions are generated from schemas with hundreds of fields whose names contain ``@``, ``$``, ``-`` and ``:``.
A SQL string reaches the JVM in one call, whereas the equivalent tree of ``Column`` objects would take thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

NULL_STRING = "CAST(NULL AS STRING)"


def quote(name: str) -> str:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bytes | int | bool | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bytes | bytearray):
        return f"X'{value.hex()}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return str(value)


def literal_list(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals, as in an ``IN`` list."""
    return ", ".join(map(literal, values))


def field(owner: str, *names: str) -> str:
    """Build a reference to a struct field, which may be nested."""
    return ".".join([owner, *map(quote, names)])


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Alias each expression with its column name, for use in ``selectExpr``."""
    return [f"{value} AS {quote(name)}" for name, value in columns.items()]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def array_of(items: Iterable[str], item_type: str = "STRING") -> str:
    """Build an array of the items, using ``item_type`` as the element type if it is empty."""
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})" if items_sql else f"CAST(array() AS ARRAY<{item_type}>)"
    )


def name_value_array(string_exprs: Mapping[str, str]) -> str:
    """Build an array of ``name``/``value`` structs from a mapping of string expressions."""
    entries = (
        struct_of({"name": literal(name), "value": expr})
        for name, expr in string_exprs.items()
    )
    return array_of(entries, "STRUCT<name: STRING, value: STRING>")


def coalesce_of(values: Iterable[str]) -> str:
    """Build an expression for the first non-null value."""
    candidates = list(values)
    return (
        candidates[0] if len(candidates) == 1 else f"coalesce({', '.join(candidates)})"
    )


def joined(arrays: Iterable[str]) -> str:
    """Concatenate the arrays."""
    parts = list(arrays)
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def flat_map(items: str, item_var: str, index_var: str, body: str) -> str:
    """Map each item to an array with ``body`` and flatten the result. Null ``items`` yields an empty array."""
    return f"coalesce(flatten(transform({items}, ({item_var}, {index_var}) -> {body})), array())"


def when(condition: str, value: str) -> str:
    """Build a ``CASE`` expression that yields the value if the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def translate(value: str, mapping: Mapping[str, str | int]) -> str:
    """Look up the value in a map literal, yielding null if the key is missing."""
    return f"map({literal_list(part for entry in mapping.items() for part in entry)})[{value}]"


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
