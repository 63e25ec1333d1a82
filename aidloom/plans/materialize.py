"""Materialize schemaless JSON rows as catalogs and typed tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from aidloom.functions.sql import literal, alias_exprs
from aidloom.functions.values import cast_from_text, members
from aidloom.operators.catalog import (
    FIELDS_TABLE,
    FIELDS_SCHEMA,
    METADATA_TABLE,
    TABLES_TABLE,
    Field,
    collect_fields,
    columns_by_table,
    build_field_catalog,
    build_spec_dictionary,
    build_table_catalog,
)
from aidloom.operators.census import resolve_types, type_census
from aidloom.runtime.scratch import temporary_folder
from aidloom.runtime.session import case_sensitive, map_concurrently, run_concurrently
from aidloom.runtime.sizing import create_local_df
from aidloom.sinks.store import Release


def infer_fields(type_counts: DataFrame, schema_nodes: DataFrame) -> list[Field]:
    """Resolve the type, order and description of every column found by type profiling."""
    return collect_fields(
        build_field_catalog(
            resolve_types(type_counts), build_spec_dictionary(schema_nodes)
        )
    )


def write_catalogs(release: Release, fields: Sequence[Field]) -> None:
    """Overwrite the ``_fields`` and ``_tables`` catalogs."""
    fields_df = create_local_df(release.spark, fields, FIELDS_SCHEMA).coalesce(1)
    run_concurrently(
        release.spark,
        lambda: release.write(FIELDS_TABLE, fields_df),
        lambda: release.write(TABLES_TABLE, build_table_catalog(fields_df)),
    )


def analyse_schema(
    release: Release, objects: DataFrame, schema_nodes: DataFrame
) -> list[Field]:
    """Infer the schema of the raw objects, write the catalogs and return the fields."""
    fields = infer_fields(type_census(objects), schema_nodes)
    write_catalogs(release, fields)
    return fields


def parse_typed_table(objects: DataFrame, columns: Sequence[Field]) -> DataFrame:
    """Parse each row's JSON ``object`` into the given typed columns. Missing keys become null."""
    column_exprs = {
        column.field: cast_from_text(f"members[{literal(column.field)}]", column.type)
        for column in columns
    }
    return objects.selectExpr(f"{members('object')} AS members").selectExpr(
        *alias_exprs(column_exprs)
    )


def materialize_tables(
    release: Release, objects: DataFrame, schema_nodes: DataFrame, metadata: DataFrame
) -> list[Field]:
    """Write one typed table per ``object_type``, the catalogs and ``metadata``, and return the fields.

    The objects are first staged on disk, partitioned by type, without a shuffle. Each table then reads only its own
    partition, which avoids a full scan per table.
    """
    spark = release.spark
    with case_sensitive(spark), temporary_folder(spark, "objects") as staging_dir:
        partitioned_writer = objects.selectExpr(
            "object", "sha2(object_type, 256) AS type"
        ).write.partitionBy("type")
        fields, _, _ = run_concurrently(
            spark,
            lambda: analyse_schema(release, objects, schema_nodes),
            lambda: partitioned_writer.parquet(f"{staging_dir}/rows"),
            lambda: release.write(METADATA_TABLE, metadata),
        )
        table_columns = columns_by_table(fields)

        def write_table(name: str) -> None:
            partition_path = (
                f"{staging_dir}/rows/type={hashlib.sha256(name.encode()).hexdigest()}"
            )
            release.write(
                name,
                parse_typed_table(
                    spark.read.schema("object STRING").parquet(partition_path),
                    table_columns[name],
                ),
            )

        map_concurrently(spark, write_table, table_columns.keys() - {METADATA_TABLE})
    return fields
