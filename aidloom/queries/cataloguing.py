"""Queries for schema inference, catalog generation and typed table materialization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.sql import quote
from aidloom.operators import catalog, census
from aidloom.operators.catalog import (
    FIELDS_TABLE,
    FIRST_STANDARD_ORDER,
    TABLES_TABLE,
    UNKNOWN_ORDER,
    Field,
)
from aidloom.operators.grouping import measure
from aidloom.plans import materialize
from aidloom.queries.inputs import Inputs
from aidloom.queries.stored import column_summaries, materialized
from aidloom.sinks.store import Store


def type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's values by JSON type, distinguishing datetimes from other strings."""
    return census.type_census(Inputs(spark, data_dir)["raw_objects"])


def resolve_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single column type for each field from all of its values."""
    return census.resolve_types(type_census(spark, data_dir)).drop("seen_types")


def spec_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and documentation of each column as defined by the standard."""
    return catalog.build_spec_dictionary(Inputs(spark, data_dir)["schema_nodes"])


def _build_catalog_store(inputs: Inputs) -> Store:
    store = inputs.new_store()
    with store.replace() as release:
        materialize.analyse_schema(
            release, inputs["raw_objects"], inputs["schema_nodes"]
        )
    return store


def analyse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the ``_fields`` catalog. ``schema_docs`` holds only documentation from the standard."""
    is_standard_field = (
        f"field_order >= {FIRST_STANDARD_ORDER} AND field_order < {UNKNOWN_ORDER}"
    )
    fields_df = _build_catalog_store(Inputs(spark, data_dir)).read(FIELDS_TABLE)
    return fields_df.selectExpr(
        "* EXCEPT (docs)", f"IF({is_standard_field}, docs, NULL) AS schema_docs"
    )


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the ``_tables`` catalog."""
    return _build_catalog_store(Inputs(spark, data_dir)).read(TABLES_TABLE)


def table_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each top-level table in the catalog with its child tables."""
    return catalog.build_table_hierarchy(table_catalog(spark, data_dir))


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foreign key relationship between the tables with its orphaned row count."""
    return catalog.profile_foreign_keys(Inputs(spark, data_dir)["raw_objects"])


def materialize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed tables and profile each column: non-null count, sum for numbers and range for timestamps."""
    store, fields_by_table = materialized(Inputs(spark, data_dir))

    def build_stats_expr(field: Field) -> str:
        column = quote(field.field)
        sum_expr = f"sum({column})" if field.type == "number" else "NULL"
        min_max_expr = (
            f"min({column}), max({column})"
            if field.type == "datetime"
            else "NULL, NULL"
        )
        return f"struct(count(*), count({column}), {sum_expr}, {min_max_expr})"

    def profile_table(name: str) -> list[tuple]:
        df = store.read(name)
        profiles = zip(
            df.columns,
            fields_by_table[name],
            measure(df, map(build_stats_expr, fields_by_table[name])),
        )
        return [
            (name, column, position, field.type, *stats)
            for position, (column, field, stats) in enumerate(profiles)
        ]

    schema = """
        table_name STRING, field STRING, position INT, type STRING, row_count BIGINT, filled BIGINT,
        number_sum DOUBLE, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"""
    return column_summaries(spark, fields_by_table, profile_table, schema)
