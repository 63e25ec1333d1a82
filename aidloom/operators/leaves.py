"""Extract leaf values of nested records, one per row, across all tables: narratives, scalar lists and codes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from aidloom.functions.sql import array_of, literal, struct_of
from aidloom.operators.flatten import NestedRecords
from aidloom.operators.grouping import summarise
from aidloom.operators.layout import LeafField, NestingLevel


def _unnest_levels(
    records: NestedRecords,
    build_rows: Callable[[NestingLevel], Iterable[Mapping[str, str]]],
    schema: str,
) -> DataFrame:
    """Explode each object into the rows built for its level, keeping the columns of `NestedRecords.objects`."""

    def build_columns(level: NestingLevel) -> dict[str, str] | None:
        structs = [struct_of(row) for row in build_rows(level)]
        return (
            {"_rows": array_of(structs, f"STRUCT<{schema}>")}
            if structs or not level.parent
            else None
        )

    return records.objects(build_columns).selectExpr(
        "* EXCEPT (_rows)", "inline(_rows)"
    )


def extract_narratives(records: NestedRecords) -> DataFrame:
    """Return the ``link`` and collapsed ``narrative`` of every narrative list."""

    def build_rows(level: NestingLevel) -> Iterable[Mapping[str, str]]:
        narrative_leaves = (leaf for leaf in level.leaves if leaf.is_narrative)
        return (
            {"steps": literal(leaf.steps), "narrative": leaf.values[0].sql}
            for leaf in narrative_leaves
        )

    narratives = _unnest_levels(
        records, build_rows, "steps STRING, narrative STRING"
    ).where("narrative IS NOT NULL")
    return narratives.selectExpr("concat(_link, '.', steps) AS link", "narrative")


def extract_scalar_lists(records: NestedRecords) -> DataFrame:
    """Return each scalar list's ``link``, number of ``items``, and values as ``strings`` or else as ``json_text``."""

    def build_row(leaf: LeafField) -> Mapping[str, str]:
        strings, json_text = leaf.values
        size = f"array_size({leaf.sql})"
        return {
            "steps": literal(leaf.steps),
            "items": size,
            "strings": strings.sql,
            "json_text": json_text.sql,
        }

    scalar_lists = _unnest_levels(
        records,
        lambda level: (build_row(leaf) for leaf in level.leaves if leaf.is_scalar_list),
        "steps STRING, items INT, strings ARRAY<STRING>, json_text STRING",
    )
    return scalar_lists.where("items IS NOT NULL").selectExpr(
        "concat(_link, '.', steps) AS link",
        "items",
        "strings",
        "IF(strings IS NULL, json_text, NULL) AS json_text",
    )


def extract_coded_values(records: NestedRecords) -> DataFrame:
    """Return every value whose ``path`` has a code list as ``code``, with its object and label column name."""

    def build_rows(level: NestingLevel) -> Iterable[Mapping[str, str]]:
        for name, leaf in records.labels.columns(level).items():
            yield {
                "column_name": literal(name),
                "path": literal(leaf.path),
                "code": leaf.sql,
            }

    return _unnest_levels(
        records, build_rows, "column_name STRING, path STRING, code STRING"
    ).where("code IS NOT NULL")


def compute_column_usage(records: NestedRecords) -> DataFrame:
    """Profile each table's own columns: non-null count, collisions between source fields, and total text length."""

    def build_row(name: str, leaves: list[LeafField]) -> Mapping[str, str]:
        length_cases = (
            f"WHEN {leaf.sql} IS NOT NULL THEN {f'length({leaf.sql})' if leaf.is_text else 'int(NULL)'}"
            for leaf in leaves
        )
        non_null_count = " + ".join(f"int({leaf.sql} IS NOT NULL)" for leaf in leaves)
        return {
            "column_name": literal(name),
            "given": non_null_count,
            "length": f"CASE {' '.join(length_cases)} END",
        }

    values = _unnest_levels(
        records,
        lambda level: (
            build_row(name, leaves) for name, leaves in level.columns.items()
        ),
        "column_name STRING, given INT, length INT",
    )
    return summarise(
        values.where("given > 0"),
        ["table_name", "column_name"],
        filled="count(*)",
        clashes="count_if(given > 1)",
        characters="sum(length)",
    )
