"""Infer column types from schemaless JSON rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.functions.values import is_datetime, members, variant_type
from aidloom.operators.grouping import summarise
from aidloom.runtime.sizing import ensure_min_parallelism


def extract_typed_values(raw_objects: DataFrame, *context_keys: str) -> DataFrame:
    """Explode raw objects to one row per key, with ``object_type``, ``key``, ``value_type`` and, for strings, ``text``.

    The values of ``context_keys`` are repeated as columns on each of the object's rows.
    """
    return (
        ensure_min_parallelism(raw_objects.select("object_type", "object"))
        .selectExpr("object_type", f"{members('object', 'VARIANT')} AS members")
        .selectExpr(
            "object_type",
            *(f"string(members['{key}']) AS {key}" for key in context_keys),
            "explode_outer(members) AS (key, value)",
        )
        .where("key IS NOT NULL")
        .selectExpr("*", f"{variant_type('value')} AS json_type")
        .selectExpr(
            "* EXCEPT (value)",
            "CASE WHEN json_type = 'string' THEN string(value) END AS text",
        )
        .selectExpr(
            "* EXCEPT (json_type)",
            f"IF({is_datetime('text')}, 'datetime', json_type) AS value_type",
        )
    )


def type_census(raw_objects: DataFrame) -> DataFrame:
    """Count values by ``object_type``, ``key`` and ``value_type``. JSON nulls have the type ``null``."""
    return summarise(
        extract_typed_values(raw_objects),
        ["object_type", "key", "value_type"],
        count="count(*)",
    )


def resolve_types(type_counts: DataFrame) -> DataFrame:
    """Resolve each field to one ``value_type``, falling back to ``string`` if ``seen_types`` lists several.

    Fields that are always null are dropped.
    """
    non_null = "FILTER (WHERE value_type != 'null')"
    fields = summarise(
        type_counts,
        ["object_type", "key"],
        seen=f"sort_array(collect_set(value_type) {non_null})",
        count=f"sum(count) {non_null}",
    )
    return fields.where("count > 0").selectExpr(
        "object_type",
        "key",
        "IF(size(seen) = 1, seen[0], 'string') AS value_type",
        "array_join(seen, ',') AS seen_types",
        "count",
    )
