"""Build a self-contained extract of the linked tables for each recipient country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.functions.sql import literal
from aidloom.operators.allocation import IS_COUNTRY
from aidloom.operators.currency import build_activity_join
from aidloom.operators.skew import join_lookup
from aidloom.runtime.scratch import workspace
from aidloom.runtime.session import map_concurrently
from aidloom.sinks.store import Store, TableSnapshot
from aidloom.sources.tables import SCHEMAS, LinkedTables

_HAS_OWN_LOCATION = (
    "(recipientcountry_code IS NOT NULL OR recipientregion_code IS NOT NULL)"
)


def write_country_extracts(store: Store, tables: LinkedTables) -> None:
    """Overwrite the store with the five linked tables, writing each row once to each of its countries' partitions.

    A transaction with its own location is assigned only to the country it names; any other inherits all countries of
    its activity. Transaction sectors are partitioned with their transaction. An activity, with its sectors and places,
    is written to every country that it lists or that one of its transactions is assigned to, which preserves
    referential integrity. Amounts are not split across countries.
    """
    with workspace(store.spark, "extracts") as scratch, store.replace() as release:
        listed_countries = tables.places.where(
            f"{IS_COUNTRY} AND code != ''"
        ).selectExpr("_link_activity", "code AS country")
        listed_countries = scratch.stage(listed_countries.distinct())
        explicit_df = tables.transactions.where("recipientcountry_code != ''")
        explicit_df = explicit_df.selectExpr("*", "recipientcountry_code AS country")
        inherited_df = build_activity_join(tables.transactions)(
            tables.transactions.where(f"NOT {_HAS_OWN_LOCATION}"), listed_countries
        )
        transactions = explicit_df.unionByName(
            inherited_df.where("country IS NOT NULL")
        )
        transaction_countries = transactions.selectExpr(
            "_link AS _link_transaction", "country"
        )
        activity_countries = scratch.stage(
            listed_countries.union(
                explicit_df.select(listed_countries.columns)
            ).distinct()
        )
        extracts = LinkedTables(
            tables.activities.join(activity_countries, "_link_activity"),
            transactions,
            join_lookup(
                tables.transaction_sectors,
                transaction_countries,
                "_link_transaction",
                "_link",
            ),
            join_lookup(tables.sectors, activity_countries, "_link_activity", "_link"),
            join_lookup(tables.places, activity_countries, "_link_activity", "_link"),
        )

        def write_table(named_df: tuple[str, DataFrame]) -> None:
            name, df = named_df
            output_df = df.where("country IS NOT NULL").selectExpr(
                "*", f"{_folder('country')} AS extract"
            )
            output_df.hint("rebalance", "extract").write.parquet(
                release.reserve(name), partitionBy="extract"
            )

        map_concurrently(
            store.spark, write_table, zip(LinkedTables.NAMES, vars(extracts).values())
        )


def read_extracts(
    extracts: TableSnapshot, name: str, country: str | None = None
) -> DataFrame:
    """Read one of the five tables with its ``country`` column. If a country is given, read only its partition."""
    schema = f"{SCHEMAS[name]}, country STRING, extract STRING"
    df = extracts.spark.read.schema(schema).parquet(extracts.location(name))
    return (
        df if country is None else df.where(f"extract = {_folder(literal(country))}")
    ).drop("extract")


def _folder(country: str) -> str:
    """Return SQL for the partition value. Malformed codes are hashed, as file systems may case-fold or reject them."""
    return rf"IF({country} RLIKE r'\A[A-Z]{{2,3}}\z', {country}, sha1({country}))"
