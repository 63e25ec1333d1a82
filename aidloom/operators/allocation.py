"""Allocate amounts across their activity's sectors, countries and regions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from aidloom.functions.sql import alias_exprs, quote
from aidloom.operators.currency import build_activity_join
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import Lookup, LookupJoin

WEIGHT = "coalesce(percentage, 100D)"
IN_DEFAULT_VOCABULARY = "coalesce(vocabulary, '1') = '1'"
IS_COUNTRY = "locationtype = 'country'"
IS_REGION = f"locationtype = 'region' AND {IN_DEFAULT_VOCABULARY}"

# Round totals before comparing them to absorb floating-point error, so that 64.1 + 0.1 + 35.8 equals 100.
TOTAL_DECIMALS = 6

# Maps each allocated column to the share column that fills it when the amount has no value of its own.
_FILL_SOURCE_COLUMNS = {
    "sector_code": "code",
    "sector_codename": "codename",
    "recipientcountry_code": "country_code",
    "recipientcountry_codename": "country_codename",
    "recipientregion_code": "region_code",
    "recipientregion_codename": "region_codename",
}

BREAKDOWN_COLUMNS = (
    "prefix",
    "_link_activity",
    "_link_transaction",
    "aididentifier",
    "reportingorg_ref",
    "transactiontype_code",
    "transactiontype_codename",
    "transactiondate_isodate",
    *_FILL_SOURCE_COLUMNS,
    "value",
    "value_currency",
    "value_valuedate",
    "value_usd",
    "percentage_used",
)


def round_total(total_expr: str) -> str:
    """Return a SQL expression that rounds a sum of weights for comparison."""
    return f"round({total_expr}, {TOTAL_DECIMALS})"


def _safe_divisor(total_expr: str) -> str:
    return f"CASE WHEN {round_total(total_expr)} != 0 THEN {total_expr} END"


def compute_sector_shares(sectors: DataFrame) -> DataFrame:
    """Compute each default-vocabulary sector's ``share`` of its activity.

    Zero-weight sectors are dropped. The share is null if the activity's weights sum to zero.
    """
    eligible = sectors.where(f"{IN_DEFAULT_VOCABULARY} AND {WEIGHT} != 0").selectExpr(
        "_link", "_link_activity", "code", "codename", f"{WEIGHT} AS weight"
    )
    totals = summarise(
        eligible, ["_link_activity"], _total=_safe_divisor("sum(weight)")
    )
    with_totals = build_activity_join(sectors)(eligible, totals)
    return with_totals.selectExpr("* EXCEPT (_total)", "weight / _total AS share")


def compute_geography_shares(locations: DataFrame) -> DataFrame:
    """Compute each country's and region's ``share`` of its activity.

    Zero-weight rows are dropped, and the share is null if the activity's weights sum to zero. Regions are included
    only when the countries total less than 100 percent. The region columns are ``''`` on country rows, and vice versa.
    """
    eligible = locations.where(
        f"({IS_COUNTRY} OR {IS_REGION}) AND {WEIGHT} != 0"
    ).selectExpr(
        "_link",
        "_link_activity",
        "locationtype",
        "code",
        "codename",
        f"{WEIGHT} AS weight",
    )
    totals = summarise(
        eligible,
        ["_link_activity"],
        countries=f"sum(IF({IS_COUNTRY}, weight, 0))",
        both="sum(weight)",
    )
    totals = totals.selectExpr(
        "_link_activity",
        f"{round_total('countries')} >= 100 AS _covered",
        f"{_safe_divisor('IF(_covered, countries, both)')} AS _total",
    )
    return (
        build_activity_join(locations)(eligible, totals)
        .where(f"{IS_COUNTRY} OR NOT _covered")
        .selectExpr(
            "_link",
            "_link_activity",
            "locationtype",
            *(
                f"IF({IS_COUNTRY}, {column}, '') AS country_{column}"
                for column in ("code", "codename")
            ),
            *(
                f"IF({IS_COUNTRY}, '', {column}) AS region_{column}"
                for column in ("code", "codename")
            ),
            "weight",
            "weight / _total AS share",
        )
    )


@dataclass(frozen=True)
class AllocationShares:
    """Non-null sector and geography shares for all activities, plus the source tables used to detect skewed keys."""

    sectors: DataFrame
    places: DataFrame
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, sectors: DataFrame, locations: DataFrame) -> AllocationShares:
        """Compute the shares from the activity sector and location tables."""
        sector_shares = compute_sector_shares(sectors)
        geo_shares = compute_geography_shares(locations).drop("locationtype")
        valid_shares = (
            df.where("share IS NOT NULL").drop("_link", "weight")
            for df in (sector_shares, geo_shares)
        )
        return cls(*valid_shares, {"sector": sectors, "place": locations})

    def merged(
        self, by_sector: bool = True, by_region: bool = True
    ) -> AllocationShares:
        """Pre-aggregate to one share per activity and code, for reports that sum over the other columns anyway.

        ``parts`` is the number of rows merged into each share.
        """

        def aggregate_shares(shares: DataFrame, code_columns: list[str]) -> DataFrame:
            return summarise(
                shares,
                ["_link_activity", *code_columns],
                share="sum(share)",
                parts="count(*)",
            )

        return AllocationShares(
            aggregate_shares(self.sectors, ["code"] if by_sector else []),
            aggregate_shares(
                self.places,
                ["country_code", "region_code"] if by_region else ["country_code"],
            ),
            self.sources,
        )

    def allocate(self, amounts: DataFrame, join: LookupJoin) -> DataFrame:
        """Split each amount into one row per combination of its activity's sectors and locations.

        ``percentage_used`` is the allocated fraction, and ``value`` and ``value_usd`` are scaled by it. An amount is
        not split on a dimension if it already has its own code there (a sector, or a country or region), or if its
        activity has no shares there. With `merged` shares, ``parts`` is the number of unmerged rows that each row
        represents.
        """
        input_columns = amounts.columns

        def build_lookup(
            shares: DataFrame, dimension: str, *code_columns: str
        ) -> Lookup:
            has_no_code = (
                " AND ".join(
                    f"{code} IS NULL" for code in code_columns if code in input_columns
                )
                or "true"
            )
            renames = {"share": f"_{dimension}_share", "parts": f"_{dimension}_parts"}
            return Lookup(
                shares.withColumnsRenamed(renames),
                has_no_code,
                self.sources.get(dimension),
            )

        joined = join(
            amounts,
            build_lookup(self.sectors, "sector", "sector_code"),
            build_lookup(
                self.places, "place", "recipientcountry_code", "recipientregion_code"
            ),
        )
        fraction = "coalesce(_sector_share, 1D) * coalesce(_place_share, 1D)"
        exprs = {name: quote(name) for name in joined.columns if name in input_columns}
        exprs |= {
            name: f"{name} * ({fraction})"
            for name in ("value", "value_usd")
            if name in input_columns
        }
        share_columns = {*self.sectors.columns, *self.places.columns}
        for name, source in _FILL_SOURCE_COLUMNS.items():
            if source in share_columns:
                exprs[name] = (
                    f"coalesce({name}, {source})" if name in input_columns else source
                )
        exprs["percentage_used"] = fraction
        if "parts" in share_columns:
            exprs["parts"] = "coalesce(_sector_parts, 1) * coalesce(_place_parts, 1)"
        return joined.selectExpr(*alias_exprs(exprs))


def transaction_breakdown(
    augmented: DataFrame, shares: AllocationShares, join: LookupJoin | None = None
) -> DataFrame:
    """Allocate augmented transactions by sector and location, and select the `BREAKDOWN_COLUMNS`."""
    allocated = shares.allocate(augmented, join or build_activity_join(augmented))
    return allocated.withColumnRenamed("_link", "_link_transaction").select(
        *BREAKDOWN_COLUMNS
    )
