"""Queries that convert transactions to USD and allocate them by sector and geography."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.sql import translate
from aidloom.operators import allocation, augment, currency
from aidloom.operators.catalog import FIELDS_TABLE
from aidloom.operators.pinning import BLOCK_COLUMN, pinned
from aidloom.plans import enrich
from aidloom.queries.inputs import AS_OF, Inputs
from aidloom.runtime.sizing import ensure_min_parallelism
from aidloom.sources.tables import LinkedTables


@contextmanager
def _open_linked_tables(inputs: Inputs) -> Iterator[LinkedTables]:
    """Yield the linked tables with transactions partitioned across all cores.

    Writing the wide derived tables dominates the runtime, so the write should use every core.
    """
    tables = inputs.linked()
    lookup_dfs = (
        tables.activities,
        tables.transaction_sectors,
        tables.sectors,
        tables.places,
    )
    with pinned(
        ensure_min_parallelism(tables.transactions), *lookup_dfs
    ) as transactions_df:
        yield replace(tables, transactions=transactions_df)


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exchange rate per currency and month."""
    return currency.monthly_rates(Inputs(spark, data_dir)["exchange_rates"])


def convert_currency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Convert each transaction to USD at both the recent rate and the historical rate for its month."""
    inputs = Inputs(spark, data_dir, as_of)
    conversion_columns = "rate_month, rate, value_usd"
    recent_df = inputs.converted().selectExpr(
        f"* EXCEPT ({conversion_columns})", f"struct({conversion_columns}) AS recent"
    )
    return (
        inputs.conversion("historical")
        .amounts(recent_df)
        .selectExpr(
            "_link",
            "currency",
            "recent.*",
            "rate_month AS historical_month",
            "IF(has_activity, value_usd, NULL) AS historical_usd",
        )
    )


def convert_at_value_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to USD at the latest rate as of its value date, or its transaction date if null."""
    inputs = Inputs(spark, data_dir)
    amounts_df = currency.with_currency(
        inputs["aid_transactions"], inputs["activities"]
    ).selectExpr(
        "_link",
        "value",
        "lower(currency) AS currency",
        "date(coalesce(value_valuedate, transactiondate_isodate)) AS day",
    )
    converted_df = currency.convert_at_last_known_rate(
        amounts_df, inputs["exchange_rates"]
    )
    return converted_df.select("_link", "currency", "rate_date", "rate", "value_usd")


def augment_transactions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Add the USD value and default sector to each transaction, then write the table and read it back."""
    inputs = Inputs(spark, data_dir, as_of)
    with _open_linked_tables(inputs) as tables, inputs.new_store().update() as release:
        augmented_df = augment.augment_transactions(tables, inputs.conversion())
        transactions_table = enrich.write_transactions(
            release, augmented_df.drop(BLOCK_COLUMN)
        )
        enrich.register_derived(release, transactions_table)
    return transactions_table.rows.select(
        "_link",
        "_link_activity",
        "value",
        "value_currency",
        "value_usd",
        "sector_code",
        "sector_codename",
    )


def sector_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each activity's sector percentages into shares that sum to 1."""
    return allocation.compute_sector_shares(Inputs(spark, data_dir)["activity_sectors"])


def geography_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each activity's country and region percentages into a single set of shares."""
    return allocation.compute_geography_shares(
        Inputs(spark, data_dir)["recipient_places"]
    )


def transaction_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Allocate each transaction across its activity's sectors and locations, then write and read back the result."""
    inputs = Inputs(spark, data_dir, as_of)
    with _open_linked_tables(inputs) as tables, inputs.new_store().update() as release:
        breakdown_table = enrich.write_breakdown(
            release, augment.augment_and_allocate(tables, inputs.conversion())
        )
        enrich.register_derived(release, breakdown_table)
    return breakdown_table.rows


def register_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the derived columns in ``_fields`` and return their entries with each table's row count."""
    inputs = Inputs(spark, data_dir)
    with _open_linked_tables(inputs) as tables, inputs.new_store().update() as release:
        augmented_df = augment.augment_transactions(tables, inputs.conversion())
        transactions_table = enrich.write_transactions(
            release, augmented_df.drop(BLOCK_COLUMN)
        )
        breakdown_df = allocation.transaction_breakdown(
            augmented_df,
            inputs.shares(),
            currency.build_activity_join(tables.transactions),
        )
        breakdown_table = enrich.write_breakdown(release, breakdown_df)
        enrich.register_derived(release, transactions_table, breakdown_table)
    row_count_expr = translate(
        "table_name",
        {
            table.name: table.row_count
            for table in (transactions_table, breakdown_table)
        },
    )
    return release.read(FIELDS_TABLE).selectExpr(
        "* EXCEPT (docs)", f"bigint({row_count_expr}) AS row_count"
    )
