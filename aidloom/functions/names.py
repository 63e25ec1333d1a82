"""Derive table, column and file names from a record's field names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

TEXT_KEY = "$"

# Replacements for table names that are reserved words in SQL databases.
RESERVED_TABLE_NAMES = {"transaction": "trans"}


def step_name(name: str) -> str:
    """Normalise a path segment for use in links, table names and code paths by removing hyphens."""
    return name.replace("-", "")


def column_name(field_path: Sequence[str]) -> str:
    """Return the flattened column name for a nested field path. Text nodes use their parent's name."""
    parts = [
        re.sub("@(xml:)?", "", step_name(name))
        for name in field_path
        if name != TEXT_KEY
    ]
    return "_".join(parts) or "_"


def database_table_name(table: str) -> str:
    """Normalise a table name so that SQL databases accept it."""
    normalised = re.sub("[^0-9a-z]+", "_", table.lower())
    return RESERVED_TABLE_NAMES.get(normalised, normalised)


def sanitize_name(name: str) -> str:
    """Remove all characters except letters, digits and underscores."""
    return re.sub(r"\W", "", name) or "_"


def folder_name(table: str) -> str:
    """Lowercase and escape a table name so it is safe in file systems, glob patterns and Spark's catalog."""
    return (
        re.sub("[^0-9a-z_]", lambda match: f"_x{ord(match[0]):x}_", table.lower())
        or "_"
    )


def deduplicate_names(
    names: Iterable[str], normalise: Callable[[str], str] = str
) -> list[str]:
    """Append ``_<position>`` to each name that duplicates an earlier one after normalisation."""
    seen: dict[str, str] = {}
    for position, name in enumerate(names):
        while normalise(name) in seen:
            name = f"{name}_{position}"
        seen[normalise(name)] = name
    return list(seen.values())


def build_rename_map(
    names: Iterable[str], rename: Callable[[str], str]
) -> dict[str, str]:
    """Map each name to a unique new name, resolving any collisions that ``rename`` introduces."""
    sorted_names = sorted(names, key=lambda name: (rename(name) != name, name))
    return dict(zip(sorted_names, deduplicate_names(map(rename, sorted_names))))
