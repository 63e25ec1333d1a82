"""Transform nested records into the final relational tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampNTZType

from aidloom.functions.sql import literal, alias_exprs, quote
from aidloom.operators.allocation import AllocationShares, transaction_breakdown
from aidloom.operators.augment import TRANSACTION, augment_while_splitting
from aidloom.operators.catalog import (
    FIELDS_TABLE,
    METADATA_TABLE,
    METADATA_FIELDS,
    Field,
)
from aidloom.operators.census import resolve_types
from aidloom.operators.currency import CurrencyConversion
from aidloom.operators.flatten import NestedRecords
from aidloom.plans.enrich import (
    Derived,
    register_derived,
    write_breakdown,
    write_transactions,
)
from aidloom.plans.materialize import infer_fields, write_catalogs
from aidloom.plans.stages import Once, afresh
from aidloom.runtime.limits import CATALOG_ROW_LIMIT
from aidloom.runtime.session import case_sensitive, map_concurrently, run_concurrently
from aidloom.runtime.sizing import (
    create_local_df,
    ensure_min_parallelism,
    compute_task_count,
    tasks_by_size,
)
from aidloom.sinks.store import Release, TableSnapshot
from aidloom.sources.tables import SCHEMAS

RAW_OBJECTS = "_raw_objects"

LEAST_VALUES_PER_FILE = 200_000
MAX_VALUES_PER_FILE = 20_000_000

_WEIGHTED_TABLES = ("sector", "recipientcountry", "recipientregion")
AUGMENTED_SCHEMA = f"{SCHEMAS['aid_transactions']}, value_usd DOUBLE, sector_code STRING, sector_codename STRING"


class _RecordSplitter:
    """Flattens one or more record sources into tables, using the columns found by type profiling."""

    def __init__(
        self,
        sources: Sequence[NestedRecords],
        conversion: CurrencyConversion | None = None,
    ):
        self.spark = sources[0].records.sparkSession
        self._sources = sources
        self._conversion = conversion
        self.columns: dict[str, dict[str, str | None]] = defaultdict(dict)
        self._values: Counter[str] = Counter()
        self._reading_tasks = max(tasks_by_size(source.records) for source in sources)

    def census(self, table_names: Container[str] | None = None) -> DataFrame:
        return reduce(
            DataFrame.union,
            map_concurrently(
                self.spark,
                lambda source: source.type_census(table_names),
                self._sources,
            ),
        )

    def add_column(
        self, table: str, column: str, column_type: str | None, count: int
    ) -> None:
        self.columns[table][column] = column_type
        self._values[table] += count

    def largest_first(self) -> list[str]:
        return [name for name, _ in self._values.most_common()]

    def table(self, name: str) -> DataFrame:
        """Build a table, compacting its partitions to avoid small files, as most tables hold little of the data.

        Input splits are coalesced only if no task would read more than its share. Otherwise the records are scanned
        at full parallelism, and the output is rebalanced only if it is too small to fill one file per task.
        """
        matching_sources = [
            source for source in self._sources if source.has_table(name)
        ] or self._sources[:1]
        columns = self.columns.get(name, {})
        df = reduce(
            DataFrame.union,
            (self._rows(source, name, columns) for source in matching_sources),
        )
        num_write_tasks = compute_task_count(
            self.spark, self._values[name], LEAST_VALUES_PER_FILE, MAX_VALUES_PER_FILE
        )
        if num_write_tasks >= self._reading_tasks:
            return df.coalesce(num_write_tasks)
        return (
            df.hint("rebalance")
            if self._values[name] < self._reading_tasks * LEAST_VALUES_PER_FILE
            else df
        )

    def _rows(
        self, source: NestedRecords, name: str, columns: Mapping[str, str | None]
    ) -> DataFrame:
        if name == TRANSACTION and self._conversion:
            return augment_while_splitting(source, columns, self._conversion)
        return source.table(name, columns)


def split_records(
    release: Release,
    sources: Sequence[NestedRecords],
    table_names: Container[str] | None = None,
    infer_types: bool = True,
) -> None:
    """Write every non-empty table, optionally limited to ``table_names``, with only its populated columns.

    This does not require the standard. Key columns come first, followed by the rest in name order. Columns are cast
    to their inferred catalog type, or keep their source type if ``infer_types`` is false.
    """
    splitter = _RecordSplitter(sources)
    with case_sensitive(release.spark):
        column_types = CATALOG_ROW_LIMIT.collect(
            resolve_types(splitter.census(table_names))
        )
        for row in sorted(
            column_types, key=lambda row: (not row.key.startswith("_link"), row.key)
        ):
            if table_names is None or row.object_type in table_names:
                splitter.add_column(
                    row.object_type,
                    row.key,
                    row.value_type if infer_types else None,
                    row["count"],
                )
        map_concurrently(
            release.spark,
            lambda name: release.write(name, splitter.table(name)),
            splitter.columns,
        )


def process_records(
    release: Release,
    sources: Sequence[NestedRecords],
    schema_nodes: DataFrame,
    metadata: DataFrame,
    conversion: CurrencyConversion | None,
    run_once: Once = afresh,
) -> None:
    """Write the typed tables, the catalogs and ``metadata``; with a conversion, also enrich and allocate transactions.

    A single scan of the records infers all column types. Each table is then written directly from its own branch of
    the records. Only the breakdown joins large tables, and it runs concurrently with the writes it doesn't depend on.
    The scan and every large table write go through ``run_once``, so a retry can skip completed steps.
    """
    spark = release.spark
    splitter = _RecordSplitter(sources, conversion)

    def write_table(name: str) -> None:
        release.write(name, splitter.table(name))

    def write_table_once(name: str) -> None:
        run_once(name, partial(write_table, name))

    def enrich_transactions() -> list[Derived]:
        if conversion is None:
            return []
        transactions, *_ = run_concurrently(
            spark,
            lambda: write_transactions(release, splitter.table(TRANSACTION), run_once),
            *(
                partial(write_table_once, name)
                for name in _WEIGHTED_TABLES
                if name in splitter.columns
            ),
        )
        augmented_df = ensure_min_parallelism(
            conform_to_schema(release, TRANSACTION, AUGMENTED_SCHEMA)
        )
        return [
            transactions,
            write_breakdown(
                release,
                transaction_breakdown(augmented_df, _build_shares(release)),
                run_once,
            ),
        ]

    with case_sensitive(spark):
        fields = [
            Field(*field)
            for field in run_once(
                FIELDS_TABLE, lambda: infer_fields(splitter.census(), schema_nodes)
            )
        ]
        for field in sorted(
            set(fields) - set(METADATA_FIELDS),
            key=lambda field: (field.field_order, field.field),
        ):
            splitter.add_column(field.table_name, field.field, field.type, field.count)
        independent_tables = splitter.columns.keys() - (
            {TRANSACTION, *_WEIGHTED_TABLES} if conversion else set()
        )
        derived, *_ = run_concurrently(
            spark,
            enrich_transactions,
            partial(write_catalogs, release, fields),
            partial(release.write, METADATA_TABLE, metadata),
            *(
                partial(write_table_once, name)
                for name in splitter.largest_first()
                if name in independent_tables
            ),
        )
        if derived:
            register_derived(release, *derived)


def _build_shares(tables: TableSnapshot) -> AllocationShares:
    sectors, countries, regions = (
        conform_to_schema(tables, name, SCHEMAS["activity_sectors"])
        for name in _WEIGHTED_TABLES
    )
    countries, regions = (
        places.selectExpr("*", f"{literal(location_type)} AS locationtype")
        for location_type, places in (("country", countries), ("region", regions))
    )
    return AllocationShares.of(sectors, countries.union(regions))


def conform_to_schema(tables: TableSnapshot, name: str, schema: str) -> DataFrame:
    """Read a table with the given schema. Missing columns are null, and a missing table gives an empty DataFrame.

    Date columns that were inferred as strings are not cast.
    """
    if name not in tables:
        return create_local_df(tables.spark, [], schema)
    stored_columns = tables.schema(name).names
    columns = {}
    for column in StructType.fromDDL(schema):
        value = quote(column.name) if column.name in stored_columns else "NULL"
        keep_stored_type = column.name in stored_columns and isinstance(
            column.dataType, TimestampNTZType
        )
        columns[column.name] = (
            value
            if keep_stored_type
            else f"try_cast({value} AS {column.dataType.simpleString()})"
        )
    return tables.read(name).selectExpr(*alias_exprs(columns))
