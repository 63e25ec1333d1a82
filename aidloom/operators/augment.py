"""Enrich transactions with a USD value and a default sector."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aidloom.functions import lineage
from aidloom.functions.sql import NULL_STRING, literal, quote
from aidloom.operators.allocation import AllocationShares, transaction_breakdown
from aidloom.operators.currency import (
    CurrencyConversion,
    build_activity_join,
    with_currency,
)
from aidloom.operators.flatten import NestedRecords
from aidloom.operators.grouping import summarise
from aidloom.operators.labels import code_key
from aidloom.operators.layout import NestingLevel
from aidloom.operators.pinning import build_lookup_join
from aidloom.operators.skew import LookupJoin
from aidloom.sources.tables import LinkedTables

TRANSACTION = "transaction"
ADDED_COLUMNS = ("value_usd", "sector_code", "sector_codename")

_SECTOR_CODE_PATH = "transaction/sector/@code"


def _is_default_vocabulary(vocabulary_expr: str) -> str:
    """Return a SQL predicate for the default vocabulary. ``''`` matches here, unlike for activity sectors."""
    return f"coalesce({vocabulary_expr}, '') IN ('', '1')"


def default_sector_candidates(transaction_sectors: DataFrame) -> DataFrame:
    """Filter transaction sectors to those in the default vocabulary."""
    return transaction_sectors.where(_is_default_vocabulary("vocabulary"))


def with_default_sector(
    transactions: DataFrame, transaction_sectors: DataFrame
) -> DataFrame:
    """Add ``sector_code`` and ``sector_codename`` from each transaction's first sector in the default vocabulary."""
    candidates = default_sector_candidates(transaction_sectors)
    first_sector = f"min(struct({lineage.position()}, _link, code, codename))"
    defaults = summarise(
        candidates, ["_link_transaction"], first=first_sector
    ).selectExpr(
        "_link_transaction AS _link",
        "first.code AS sector_code",
        "first.codename AS sector_codename",
    )
    return build_lookup_join(transactions, "_link", None)(transactions, defaults)


def _build_augmented_transactions(
    tables: LinkedTables, conversion: CurrencyConversion, join: LookupJoin
) -> DataFrame:
    with_sector = with_default_sector(tables.transactions, tables.transaction_sectors)
    return conversion.transactions(with_currency(with_sector, tables.activities, join))


def augment_transactions(
    tables: LinkedTables, conversion: CurrencyConversion, join: LookupJoin | None = None
) -> DataFrame:
    """Return every transaction with its original columns plus the `ADDED_COLUMNS`.

    To reuse a `build_activity_join` for later joins, pass it as ``join``. Any salt columns it adds are then retained.
    """
    augmented = _build_augmented_transactions(
        tables, conversion, join or build_activity_join(tables.transactions)
    )
    salt_columns = join.salt_in(augmented) if join else []
    return augmented.selectExpr(
        *map(quote, tables.transactions.columns), *ADDED_COLUMNS, *salt_columns
    )


def augment_and_allocate(
    tables: LinkedTables, conversion: CurrencyConversion
) -> DataFrame:
    """Augment transactions and build their `transaction_breakdown`, with one shuffle for all three activity joins."""
    join = build_activity_join(tables.transactions)
    return transaction_breakdown(
        _build_augmented_transactions(tables, conversion, join),
        AllocationShares.of(tables.sectors, tables.places),
        join,
    )


def augment_while_splitting(
    records: NestedRecords,
    column_types: Mapping[str, str | None],
    conversion: CurrencyConversion,
) -> DataFrame:
    """Flatten and augment transactions in one pass, avoiding the two large joins in `augment_transactions`.

    The result is the same as flattening first and augmenting afterwards. The nested record already contains a
    transaction's activity and sectors, so only the exchange rates and labels need to be joined.
    """

    def build_extra_columns(level: NestingLevel) -> dict[str, str]:
        sector_code = NULL_STRING
        for sector in (
            child for child in level.children if child.name == "transaction_sector"
        ):
            is_candidate = f"({sector.has_row}) AND {_is_default_vocabulary(sector.value('vocabulary'))}"
            candidates = f"filter({sector.items}, {sector.item} -> {is_candidate})"
            sector_code = f"get(transform({candidates}, {sector.item} -> {sector.value('code')}), 0)"
        return {
            "currency": f"coalesce({level.value('value_currency')}, _default_currency)",
            "has_activity": "_has_activity",
            "sector_code": sector_code,
        }

    base_columns = {
        name: column_type
        for name, column_type in column_types.items()
        if name not in ADDED_COLUMNS
    }
    transactions = records.table(
        TRANSACTION,
        {"_link": "string", "value": "number", "value_valuedate": "string"}
        | base_columns,
        from_record={
            "_default_currency": records.root.value("defaultcurrency"),
            "_has_activity": records.root.has_row,
        },
        extra=build_extra_columns,
    )
    if records.labels:
        join_key = code_key(literal(_SECTOR_CODE_PATH), "sector_code")
        transactions = records.labels.attach(
            transactions, join_key, "sector_codename", "_link"
        )
    else:
        transactions = transactions.selectExpr("*", f"{NULL_STRING} AS sector_codename")
    return conversion.transactions(transactions).selectExpr(
        *map(quote, [*base_columns, *ADDED_COLUMNS])
    )
