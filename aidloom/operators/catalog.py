"""Build the ``_fields`` and ``_tables`` catalogs: ordering, counts and docs for the output columns and tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aidloom.functions.sql import literal
from aidloom.functions.values import members
from aidloom.kinds import ACTIVITY, ACTIVITY_DATES, ORGANISATION
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import with_running_totals
from aidloom.runtime.limits import CATALOG_ROW_LIMIT
from aidloom.runtime.sizing import create_local_df, ensure_min_parallelism

FIELDS_TABLE = "_fields"
TABLES_TABLE = "_tables"
METADATA_TABLE = "metadata"

FIELDS_SCHEMA = "table_name STRING, field STRING, type STRING, count BIGINT, docs STRING, field_order INT"
TABLES_SCHEMA = "table_name STRING, table_order INT, rows BIGINT, row_count BIGINT"

# Values below FIRST_STANDARD_ORDER are reserved for columns added by flattening; unknown columns sort last.
FIRST_STANDARD_ORDER = 10
UNKNOWN_ORDER = 9999


class Field(NamedTuple):
    """One row of ``_fields``."""

    table_name: str
    field: str
    type: str
    count: int
    docs: str
    field_order: int


IDENTIFIER_DOCS = "The publisher's identifier for the activity."
REPORTER_DOCS = "The identifier of the organisation that reported the activity."

METADATA_FIELDS = (
    Field(
        METADATA_TABLE,
        "data_dump_updated_at",
        "datetime",
        1,
        "When the dump was taken.",
        UNKNOWN_ORDER,
    ),
    Field(
        METADATA_TABLE,
        "tables_updated_at",
        "datetime",
        1,
        "When these tables were built.",
        UNKNOWN_ORDER,
    ),
)

# Columns added by flattening, as (match condition, field order, docs expression).
_ADDED_COLUMNS = (
    ("field = '_link'", 0, literal("The primary key of this table.")),
    (
        "startswith(field, '_link')",
        0,
        "concat('The _link of the ', substring(field, 7), ' that this row belongs to.')",
    ),
    ("field = 'dataset'", 0, literal("The dataset that this row came from.")),
    (
        "field = 'prefix'",
        0,
        literal("The publisher of the dataset that this row came from."),
    ),
    ("field = 'aididentifier'", 1, literal(IDENTIFIER_DOCS)),
    (
        f"field = 'reportingorg_ref' AND table_name != {literal(ACTIVITY.name)}",
        2,
        literal(REPORTER_DOCS),
    ),
    *(
        (
            f"field = {literal(column)}",
            order,
            literal(f"The last activity date of type {date_type}."),
        )
        for order, (date_type, column) in enumerate(ACTIVITY_DATES.columns, start=3)
    ),
)


def build_spec_dictionary(schema_nodes: DataFrame) -> DataFrame:
    """Return the ``field_order`` and ``docs`` of each activity schema node, keyed by its column ``path``.

    Nodes are numbered depth first: an element, its attributes, then its children. Sorting by the sibling positions of
    a node's ancestors produces that order without recursion.
    """
    root_prefix = f"{ACTIVITY.record_tag}/"
    nodes = schema_nodes.where(
        f"startswith(node, '{root_prefix}') AND NOT startswith(node, '{root_prefix}@')"
    )
    positions = nodes.selectExpr(
        "node AS ancestor", "struct(NOT startswith(name, '@'), seq, name) AS place"
    )
    ancestors = nodes.selectExpr(
        "node", "docs", "explode(sequence(2, size(split(node, '/')))) AS depth"
    )
    ancestors = ancestors.join(
        positions, expr("ancestor = substring_index(node, '/', depth)")
    )
    sort_keys = summarise(
        ancestors,
        ["node", "docs"],
        route="sort_array(collect_list(struct(depth, place)))",
    )
    sort_keys = sort_keys.selectExpr("*", "substring_index(node, '/', 1) AS record")
    numbered = with_running_totals(
        sort_keys, ["record"], ["route"], {"number": "1"}
    ).selectExpr(
        f"translate(substring(node, {len(root_prefix) + 1}), '/-@', '_') AS path",
        f"int(number + {FIRST_STANDARD_ORDER - 1}) AS number",
        "docs",
    )
    return summarise(
        numbered, ["path"], field_order="max(number)", docs="max_by(docs, number)"
    )


def build_field_catalog(
    resolved_types: DataFrame, spec_dictionary: DataFrame
) -> DataFrame:
    """Build ``_fields`` from resolved types. Undocumented label columns inherit their code column's order and docs."""
    fields = resolved_types.selectExpr(
        "object_type AS table_name",
        "key AS field",
        "value_type AS type",
        "count",
        f"IF(object_type = {literal(ACTIVITY.name)}, key, concat(object_type, '_', key)) AS own_path",
    )
    for alias, path_expr in (
        ("own", "own_path"),
        ("code", "regexp_replace(own_path, 'name$', '')"),
    ):
        entries = spec_dictionary.selectExpr(
            "path", f"struct(docs, field_order) AS {alias}"
        )
        fields = fields.join(entries, expr(f"path = {path_expr}"), "left").drop("path")
    added_cases = " ".join(
        f"WHEN {cond} THEN struct({docs} AS docs, {order} AS field_order)"
        for cond, order, docs in _ADDED_COLUMNS
    )
    alias = f"CASE {added_cases} WHEN coalesce(own.docs, '') = '' AND endswith(field, 'name') THEN code ELSE own END"
    documented = fields.selectExpr(
        "table_name", "field", "type", "count", f"{alias} AS entry"
    ).selectExpr(
        "* EXCEPT (entry)",
        "coalesce(entry.docs, '') AS docs",
        f"coalesce(entry.field_order, {UNKNOWN_ORDER}) AS field_order",
    )
    return documented.union(
        create_local_df(resolved_types.sparkSession, METADATA_FIELDS, FIELDS_SCHEMA)
    )


def is_from_standard(field_order: int) -> bool:
    """Return whether a field with this order is documented by the standard."""
    return FIRST_STANDARD_ORDER <= field_order < UNKNOWN_ORDER


def build_table_catalog(fields: DataFrame) -> DataFrame:
    """Build ``_tables``, listing each table that has a data column ordered after `FIRST_STANDARD_ORDER`.

    ``rows`` is the highest non-null count among those columns. ``row_count`` is the primary key count, which is exact.
    """
    data_filter = f"FILTER (WHERE field_order > {FIRST_STANDARD_ORDER})"
    tables = summarise(
        fields,
        ["table_name"],
        table_order=f"min(field_order) {data_filter}",
        rows=f"max(count) {data_filter}",
        row_count="max(count)",
    )
    return tables.where("table_order IS NOT NULL")


def build_table_hierarchy(tables: DataFrame) -> DataFrame:
    """Pair each top-level table in ``_tables`` with its child tables, matched by name prefix."""
    roots = tables.where("NOT contains(table_name, '_')").selectExpr(
        "table_name AS top_table", "rows AS top_rows"
    )
    children = tables.where("contains(table_name, '_')").selectExpr(
        "substring_index(table_name, '_', 1) AS top_table",
        "table_name AS child_table",
        "rows AS child_rows",
    )
    return roots.join(children, "top_table", "left").select(
        "top_table", "child_table", "top_rows", "child_rows"
    )


def parent_table(table_expr: str, column_expr: str) -> str:
    """Return a SQL expression for the table that a ``_link_<name>`` column references.

    Organisation tables have a name prefix that their foreign key columns omit.
    """
    name = f"substring({column_expr}, 7)"
    prefix = literal(ORGANISATION.table_prefix)
    needs_prefix = (
        f"startswith({table_expr}, {prefix}) AND {name} != {literal(ORGANISATION.name)}"
    )
    return f"IF({needs_prefix}, concat({prefix}, {name}), {name})"


def is_foreign_key(table_expr: str, column_expr: str) -> str:
    """Return a SQL predicate that checks whether a column is a foreign key."""
    return f"startswith({column_expr}, '_link_') AND {table_expr} != {literal(ACTIVITY.name)}"


def profile_foreign_keys(raw_objects: DataFrame) -> DataFrame:
    """Count the ``referring`` rows, and the ``orphans`` among them, for every foreign key in the raw objects.

    Child rows are pre-aggregated by parent key before matching to avoid skew: even millions of them become one row.
    """
    links = ensure_min_parallelism(
        raw_objects.select("object_type", "object")
    ).selectExpr(
        "object_type AS table_name",
        f"explode(map_filter({members('object')}, (key, value) -> startswith(key, '_link') AND value IS NOT NULL))",
    )
    key_values = links.where(
        f"key = '_link' OR {is_foreign_key('table_name', 'key')}"
    ).selectExpr(
        f"IF(key = '_link', table_name, {parent_table('table_name', 'key')}) AS parent_table",
        "value",
        "table_name",
        "key AS column_name",
    )
    key_counts = summarise(
        key_values, key_values.columns, referring="count(*)"
    ).selectExpr(
        "*",
        "bool_or(column_name = '_link') OVER (PARTITION BY parent_table, value) AS has_parent",
    )
    return summarise(
        key_counts.where("column_name != '_link'"),
        ["table_name", "column_name", "parent_table"],
        referring="sum(referring)",
        orphans="sum(IF(has_parent, 0, referring))",
        missing_parents="count_if(NOT has_parent)",
    )


def columns_by_table(fields: Iterable[Field]) -> dict[str, list[Field]]:
    """Group fields by table, in column order."""
    fields_by_table = defaultdict(list)
    for field in sorted(
        fields, key=lambda field: (field.table_name, field.field_order, field.field)
    ):
        fields_by_table[field.table_name].append(field)
    return dict(fields_by_table)


def collect_fields(fields: DataFrame) -> list[Field]:
    """Collect ``_fields``, which defines the table schemas, to the driver. It has a row per column, not per record."""
    return [
        Field(*row) for row in CATALOG_ROW_LIMIT.collect(fields.select(*Field._fields))
    ]
