"""Restore typed tables from downloaded exports, using only the exported files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aidloom.functions.names import folder_name, build_rename_map
from aidloom.functions.sql import quote
from aidloom.functions.values import SPARK_TYPES
from aidloom.operators.catalog import (
    FIELDS_TABLE,
    TABLES_TABLE,
    collect_fields,
    columns_by_table,
)
from aidloom.runtime.limits import TABLE_COUNT_LIMIT
from aidloom.runtime.session import case_sensitive, map_concurrently, run_concurrently
from aidloom.sinks.csv_files import read_csv
from aidloom.sinks.documents import read_stats
from aidloom.sinks.namespace import register_tables
from aidloom.sinks.store import Release, Store, TableSnapshot

RESTORABLE_FORMATS = ("dump", "csv")


def restore_export(
    spark: SparkSession,
    folder: str,
    export_format: str,
    store: Store,
    namespace: str | None = None,
) -> dict[str, str]:
    """Overwrite a store's tables from the ``export_format`` export in ``folder``, and return their SQL names.

    CSV column types and descriptions come from the statistics document and are never inferred from the values. Row
    counts are validated against that document, so an incomplete download raises an error and publishes nothing.
    """
    exports = Store(spark, folder)
    if export_format not in RESTORABLE_FORMATS or export_format not in exports:
        raise ValueError(
            f"{folder} has no {export_format!r} export to restore; only {' and '.join(RESTORABLE_FORMATS)} can be"
        )
    with case_sensitive(spark), store.replace() as release:
        if export_format == "csv":
            _restore_csv(release, exports)
            _check_row_counts(release)
        else:
            dump = Store(spark, exports.location("dump"))
            _check_row_counts(dump)
            release.copy_from(dump, dump.names)
    return register_tables(store, namespace)


def _restore_csv(release: Release, exports: TableSnapshot) -> None:
    spark = release.spark
    stats_df = read_stats(spark, exports.location("stats"))
    fields_df, tables_df = run_concurrently(
        spark,
        partial(
            release.write,
            FIELDS_TABLE,
            stats_df.selectExpr("inline(flatten(map_values(fields)))"),
        ),
        partial(release.write, TABLES_TABLE, stats_df.selectExpr("inline(tables)")),
    )
    table_columns = columns_by_table(collect_fields(fields_df))
    folders = build_rename_map(table_columns, folder_name)

    def restore_table(name: str) -> None:
        schema = StructType.fromDDL(
            ", ".join(
                f"{quote(column.field)} {SPARK_TYPES[column.type]}"
                for column in table_columns[name]
            )
        )
        release.write(
            name, read_csv(spark, f"{exports.location('csv')}/{folders[name]}", schema)
        )

    map_concurrently(
        spark,
        restore_table,
        [row.table_name for row in TABLE_COUNT_LIMIT.collect(tables_df)],
    )


def _check_row_counts(tables: TableSnapshot) -> None:
    expected_counts = dict(
        TABLE_COUNT_LIMIT.collect(
            tables.read(TABLES_TABLE).select("table_name", "row_count")
        )
    )
    actual_counts = dict(
        TABLE_COUNT_LIMIT.collect(
            tables.read_across(list(expected_counts), "_none INT")
            .groupBy("table_name")
            .count()
        )
    )
    for name, expected_count in expected_counts.items():
        if actual_counts.get(name, 0) != expected_count:
            raise ValueError(
                f"The export holds {actual_counts.get(name, 0)} rows of {name}, but should hold {expected_count}"
            )
