"""Spending reports. All reports take transactions that already have a ``value_usd`` column.

The sector and country reports are equivalent to aggregating ``transaction_breakdown`` but never materialise it.
Transactions with the same allocation are pre-aggregated, so an activity with millions of them fans out to few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aidloom.functions import lineage
from aidloom.functions.sql import alias_exprs
from aidloom.operators.allocation import AllocationShares
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import LookupJoin, with_running_totals
from aidloom.runtime.scratch import stage, stage_bucketed
from aidloom.runtime.sizing import is_small

# Transaction types: 1 is incoming funds, 2 a commitment, 3 a disbursement and 4 an expenditure.
IS_INCOMING = "transactiontype_code = '1'"
IS_COMMITMENT = "transactiontype_code = '2'"
IS_DISBURSEMENT = "transactiontype_code = '3'"
IS_SPENDING = "transactiontype_code IN ('3', '4')"

MONTHLY_KEYS = ["month", "recipientcountry_code"]
# The only columns needed to augment a transaction and aggregate it in `monthly_spend`.
MONTHLY_INPUTS = [
    "_link",
    "_link_activity",
    "transactiontype_code",
    "transactiondate_isodate",
    "value",
    "value_currency",
    "value_valuedate",
    "recipientcountry_code",
    "recipientregion_code",
]

_TRANSACTION_CODE_COLUMNS = [
    "sector_code",
    "recipientcountry_code",
    "recipientregion_code",
]


def _aggregate_spending(
    augmented: DataFrame, activity_keys: Sequence[str], keys: Mapping[str, str]
) -> DataFrame:
    spending = augmented.where(IS_SPENDING).selectExpr(
        *activity_keys, *_TRANSACTION_CODE_COLUMNS, *alias_exprs(keys), "value_usd"
    )
    return summarise(
        spending,
        [*activity_keys, *_TRANSACTION_CODE_COLUMNS, *keys],
        value_usd="sum(value_usd)",
        transactions="count(*)",
        unconverted="count_if(value_usd IS NULL)",
    )


def _aggregate_and_allocate_spending(
    augmented: DataFrame,
    shares: AllocationShares,
    join: LookupJoin | None = None,
    **keys: str,
) -> DataFrame:
    """Aggregate spending by activity, transaction-level codes and ``keys``, then allocate it.

    If the shares are too large to broadcast, the aggregates are staged so that skewed activity keys can be salted. If
    the ``join`` between transactions and activities is provided, aggregation and allocation reuse its partitioning.
    """
    exceeds_broadcast_limit = not (is_small(shares.sectors) and is_small(shares.places))
    if exceeds_broadcast_limit and join:
        salted, join_keys = join.keyed(augmented)
        return shares.allocate(
            stage_bucketed(_aggregate_spending(salted, join_keys, keys), *join_keys),
            join,
        )
    aggregated = _aggregate_spending(augmented, ["_link_activity"], keys)
    if exceeds_broadcast_limit:
        aggregated = stage(aggregated, "bundles")
    return shares.allocate(
        aggregated,
        LookupJoin(
            aggregated, "_link_activity", ", ".join([*_TRANSACTION_CODE_COLUMNS, *keys])
        ),
    )


def usd_by_sector_country(augmented: DataFrame, shares: AllocationShares) -> DataFrame:
    """Aggregate USD spending by year, sector, country and region, with transaction and activity counts."""
    return summarise(
        _aggregate_and_allocate_spending(
            augmented, shares.merged(), year="year(transactiondate_isodate)"
        ),
        ["year", *_TRANSACTION_CODE_COLUMNS],
        value_usd="sum(value_usd)",
        transactions="sum(transactions)",
        activities="count(DISTINCT _link_activity)",
    )


def top_funders_by_country(
    augmented: DataFrame, shares: AllocationShares, top_n: int = 10
) -> DataFrame:
    """Return each country's ``top_n`` organisations by USD spending, with its total number of ``funders``."""
    country_shares = shares.merged(by_sector=False, by_region=False)
    allocated = _aggregate_and_allocate_spending(
        augmented, country_shares, reportingorg_ref="reportingorg_ref"
    )
    totals = summarise(
        allocated.where(
            "value_usd IS NOT NULL AND reportingorg_ref IS NOT NULL AND recipientcountry_code != ''"
        ),
        ["recipientcountry_code", "reportingorg_ref"],
        value_usd="sum(value_usd)",
        activities="count(DISTINCT _link_activity)",
    )
    totals = stage(totals, "funders")
    rank = "row_number() OVER (PARTITION BY recipientcountry_code ORDER BY round(value_usd, 2) DESC, reportingorg_ref)"
    ranked = totals.selectExpr(
        "recipientcountry_code", f"{rank} AS rank", "* EXCEPT (recipientcountry_code)"
    )
    funder_counts = summarise(totals, ["recipientcountry_code"], funders="count(*)")
    return ranked.where(f"rank <= {top_n}").join(funder_counts, "recipientcountry_code")


def monthly_shares(shares: AllocationShares) -> AllocationShares:
    """Roll up allocation shares to the country grain used by `monthly_spend`."""
    return shares.merged(by_sector=False, by_region=False)


def monthly_spend(
    augmented: DataFrame, shares: AllocationShares, join: LookupJoin | None = None
) -> DataFrame:
    """Aggregate USD spending by month and country, with the number of underlying breakdown rows.

    Pass the ``join`` that augmented the transactions to avoid another shuffle by activity.
    """
    return summarise(
        _aggregate_and_allocate_spending(
            augmented,
            shares,
            join,
            month="left(string(date(transactiondate_isodate)), 7)",
        ),
        MONTHLY_KEYS,
        breakdown_rows="sum(transactions * parts)",
        unconverted_rows="sum(unconverted * parts)",
        value_usd="sum(value_usd)",
    )


def commitment_vs_spend(converted: DataFrame, activities: DataFrame) -> DataFrame:
    """Sum each activity's incoming funds, commitments and spending, and count those transactions with no USD value."""
    amount_filters = {
        "incoming_usd": IS_INCOMING,
        "committed_usd": IS_COMMITMENT,
        "spent_usd": IS_SPENDING,
    }
    totals = summarise(
        converted.where(" OR ".join(amount_filters.values())),
        ["_link_activity"],
        **{
            name: f"sum(value_usd) FILTER (WHERE {predicate})"
            for name, predicate in amount_filters.items()
        },
        unconverted="count_if(value_usd IS NULL)",
        last_spend=f"max(transactiondate_isodate) FILTER (WHERE {IS_SPENDING})",
    )
    return (
        activities.select("_link_activity")
        .join(totals, "_link_activity", "left")
        .selectExpr(
            "_link_activity",
            *(f"coalesce({name}, 0) AS {name}" for name in amount_filters),
            "CASE WHEN committed_usd > 0.005 THEN coalesce(spent_usd, 0) / committed_usd END AS spent_share",
            "coalesce(unconverted, 0) AS unconverted",
            "last_spend",
        )
    )


def cumulative_spend(converted: DataFrame) -> DataFrame:
    """Return each payment's sequence number, running total and days since the previous payment, per activity.

    Payments without a date or a USD value are excluded.
    """
    payments = converted.where(
        f"{IS_SPENDING} AND transactiondate_isodate IS NOT NULL AND value_usd IS NOT NULL"
    )
    columns = ["_link", "_link_activity", "transactiondate_isodate"]
    return with_running_totals(
        payments.selectExpr(*columns, "value_usd", f"{lineage.position()} AS position"),
        group=["_link_activity"],
        order=["transactiondate_isodate", "position", "_link"],
        totals={"payment_number": "1", "cumulative_usd": "value_usd"},
        previous={"previous_date": "transactiondate_isodate"},
    ).selectExpr(
        *columns,
        "payment_number",
        "value_usd",
        "cumulative_usd",
        "datediff(date(transactiondate_isodate), date(previous_date)) AS days_since_previous",
    )
