"""Validation checks that read only published tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from aidloom.functions.sql import NULL_STRING, array_of, literal, quote
from aidloom.kinds import ACTIVITY, KINDS
from aidloom.operators.augment import TRANSACTION
from aidloom.operators.catalog import METADATA_TABLE, TABLES_TABLE
from aidloom.operators.currency import CurrencyConversion, with_currency
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import LookupJoin
from aidloom.plans.enrich import BREAKDOWN
from aidloom.plans.process import AUGMENTED_SCHEMA, conform_to_schema
from aidloom.plans.refresh import EXCHANGE_RATES, MONTHLY_CURRENCY
from aidloom.runtime.limits import TABLE_COUNT_LIMIT
from aidloom.runtime.scratch import stage_with_size_stats
from aidloom.sinks.store import TableSnapshot

ABSOLUTE_TOLERANCE_USD = 0.01
RELATIVE_TOLERANCE = 1e-9


def list_data_tables(tables: TableSnapshot) -> list[str]:
    """Return all table names except the raw, rate, catalog and metadata tables."""
    return [
        name
        for name in tables.names
        if not name.startswith("_") and name != METADATA_TABLE
    ]


def get_row_counts(tables: TableSnapshot) -> dict[str, int]:
    """Return the row count of each non-empty data table in a refresh (see `list_data_tables`).

    Only tables missing from the ``_tables`` catalog are scanned.
    """
    names = list_data_tables(tables)
    counts = dict(
        TABLE_COUNT_LIMIT.collect(
            tables.read(TABLES_TABLE).select("table_name", "row_count")
        )
    )
    uncatalogued_rows = tables.read_across(
        [name for name in names if name not in counts], "_link STRING"
    )
    counts.update(
        TABLE_COUNT_LIMIT.collect(uncatalogued_rows.groupBy("table_name").count())
    )
    return {name: counts[name] for name in names if counts.get(name)}


def audit_dollar_values(
    tables: TableSnapshot, as_of: date, rate_month: str = "recent"
) -> DataFrame:
    """Recompute USD values and return the rate, published total and mismatch count per currency and rate month."""
    rates = tables.read(MONTHLY_CURRENCY).withColumnRenamed("yearmonth", "date")
    published = conform_to_schema(
        tables, TRANSACTION, AUGMENTED_SCHEMA
    ).withColumnRenamed("value_usd", "published")
    activities = conform_to_schema(
        tables, ACTIVITY.name, "_link_activity STRING, defaultcurrency STRING"
    )
    recomputed = CurrencyConversion(rates, as_of, rate_month).transactions(
        with_currency(published, activities)
    )
    breakdown_totals = summarise(
        tables.read(BREAKDOWN), ["_link_transaction"], allocated="sum(value_usd)"
    )
    totals = summarise(
        recomputed.join(
            breakdown_totals.withColumnRenamed("_link_transaction", "_link"),
            "_link",
            "left",
        ),
        ["currency", "rate_month", "rate"],
        transactions="count(*)",
        converted="count(published)",
        value_usd="sum(published)",
        breakdown_usd="sum(allocated)",
        mismatches=f"count_if(coalesce(abs(published - value_usd) > {ABSOLUTE_TOLERANCE_USD}, NOT published <=> value_usd))",
    )
    quote_keys = tables.read(EXCHANGE_RATES).selectExpr(
        "left(date, 7) AS rate_month", "lower(currency) AS folded"
    )
    quote_counts = summarise(quote_keys, quote_keys.columns, quotes="count(*)")
    return (
        totals.selectExpr("*", "lower(currency) AS folded")
        .join(quote_counts, quote_keys.columns, "left")
        .selectExpr(
            *totals.columns[:3], "coalesce(quotes, 0) AS quotes", *totals.columns[3:]
        )
    )


def compare_builds(rebuilt: TableSnapshot, fresh: TableSnapshot) -> DataFrame:
    """Diff two builds, returning row counts and the number of unmatched rows per table and publisher.

    Record ids may differ between builds, so each id is resolved to the record's file and position. Each row is reduced
    to a hash of its non-numeric columns. Rows with the same hash are paired in order of their numeric values, which
    are compared with a tolerance for rounding. Skewed records are detected from the link columns alone, so the hashes
    are used only once and aren't materialised.
    """
    builds = {"rebuilt": rebuilt, "fresh": fresh}
    names = sorted({*list_data_tables(rebuilt), *list_data_tables(fresh)})
    digests = reduce(
        DataFrame.union,
        (df for name in names for df in _compute_row_digests(builds, name)),
    )
    record_locations = [
        tables.read(kind.raw_table).selectExpr(
            f"{_record_key(side, kind.name, 'id')} AS record", "path", "pos"
        )
        for side, tables in builds.items()
        for kind in KINDS
    ]
    # Put the digest first: sorting is fastest when the prefix of the first sort column distinguishes rows.
    match_keys = ["digest", "pos", "path", "table_name", "prefix"]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(match_keys)}, is_fresh ORDER BY numbers) AS turn"
    record_keys = reduce(
        DataFrame.union, (_owners(side, tables) for side, tables in builds.items())
    )
    with_locations = LookupJoin(record_keys, "record", "digest")(
        digests,
        stage_with_size_stats(reduce(DataFrame.union, record_locations), "places"),
    )
    pairs = summarise(
        with_locations.repartition(*match_keys).selectExpr("*", row_number_expr),
        [*match_keys, "turn"],
        ours="max(IF(is_fresh, NULL, struct(numbers, record, value_usd)))",
        theirs="max(IF(is_fresh, numbers, NULL))",
    )
    is_close = f"(a, b) -> a <=> b OR abs(a - b) <= {RELATIVE_TOLERANCE} * greatest(abs(a), abs(b))"
    is_equal = (
        f"forall(zip_with(ours.numbers, theirs, {is_close}), close -> close) <=> true"
    )
    return summarise(
        pairs,
        ["table_name", "prefix"],
        row_count="count(ours)",
        records="count(DISTINCT ours.record)",
        value_usd="sum(ours.value_usd)",
        fresh_rows="count(theirs)",
        differing=f"sum(IF({is_equal}, 0, int(ours IS NOT NULL) + int(theirs IS NOT NULL)))",
    )


def _record_key(side: str, filetype: str, record_id: str) -> str:
    return f"concat({literal(f'{side} {filetype} ')}, {record_id})"


def _owners(side: str, tables: TableSnapshot) -> DataFrame:
    """Return the ``record`` key of each row in a build's compact tables, in one scan. Used only for skew handling."""
    names = [name for name in list_data_tables(tables) if tables.is_compact(name)]
    links = tables.read_across(
        names, ", ".join(f"{kind.link_column} STRING" for kind in KINDS)
    )
    key_exprs = ", ".join(
        _record_key(side, kind.name, kind.link_column) for kind in KINDS
    )
    return links.selectExpr(f"coalesce({key_exprs}) AS record")


def _compute_row_digests(
    builds: Mapping[str, TableSnapshot], table_name: str
) -> Iterator[DataFrame]:
    """Compute a table's row digests for each build that has it, over the merged schema. Missing columns are null."""
    dfs_by_side = {
        side: tables.read(table_name)
        for side, tables in builds.items()
        if table_name in tables
    }
    column_types = {entry for df in dfs_by_side.values() for entry in df.dtypes}
    text_columns = sorted(
        {column for column, data_type in column_types if data_type != "double"}
    )
    numeric_columns = sorted({column for column, _ in column_types} - set(text_columns))

    def hash_rows(side: str, df: DataFrame) -> DataFrame:
        kind = next(
            (kind for kind in KINDS if kind.link_column in df.columns), ACTIVITY
        )

        def cast_to_string(column: str) -> str:
            if column not in df.columns:
                return NULL_STRING
            is_array = dict(df.dtypes)[column].startswith("array")
            return f"{'to_json' if is_array else 'string'}({quote(column)})"

        def strip_record_id(column: str) -> str:
            link = cast_to_string(column)
            record_id = cast_to_string(kind.link_column)
            return f"IF(substring_index({link}, '.', 1) = {record_id}, substring({link}, length({record_id}) + 1), {link})"

        def cast_to_double(column: str) -> str:
            return f"try_cast({quote(column) if column in df.columns else 'NULL'} AS DOUBLE)"

        hash_input = array_of(
            (
                strip_record_id(column)
                if column.startswith("_link")
                else cast_to_string(column)
            )
            for column in text_columns
        )
        return df.selectExpr(
            f"{literal(table_name)} AS table_name",
            f"{literal(side == 'fresh')} AS is_fresh",
            f"{cast_to_string('prefix')} AS prefix",
            f"{_record_key(side, kind.name, cast_to_string(kind.link_column))} AS record",
            f"unhex(md5(to_json({hash_input}))) AS digest",
            f"{array_of(map(cast_to_double, numeric_columns), 'DOUBLE')} AS numbers",
            f"{cast_to_double('value_usd')} AS value_usd",
        )

    return (hash_rows(side, df) for side, df in dfs_by_side.items())
