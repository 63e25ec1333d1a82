"""Reports on budgets and results, computed directly from nested records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aidloom.analysis.spending import IS_SPENDING
from aidloom.functions.sql import field, literal
from aidloom.operators.allocation import AllocationShares
from aidloom.operators.currency import CurrencyConversion, build_activity_join
from aidloom.operators.flatten import ERROR_COLUMN, NestedRecords
from aidloom.operators.grouping import summarise
from aidloom.operators.layout import NestingLevel
from aidloom.operators.skew import join_lookup

# Bit width of the date key (year * 512 + month * 32 + day), which sorts in the same order as the date string.
_DATE_KEY_BITS = 23

_AMOUNT_COLUMNS = {
    "_link": "string",
    "value": "number",
    "value_currency": "string",
    "value_valuedate": "string",
}
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+([.][0-9]+)? *\z"


def _convert_to_usd(amounts: DataFrame, conversion: CurrencyConversion) -> DataFrame:
    return conversion.amounts(
        amounts.selectExpr("*", "coalesce(value_currency, defaultcurrency) AS currency")
    )


def extract_payments(
    records: NestedRecords, columns: list[str], conversion: CurrencyConversion
) -> DataFrame:
    """Return disbursements and expenditures with the given string columns and ``value_usd``."""
    column_types = (
        dict.fromkeys(["transactiontype_code", *columns], "string") | _AMOUNT_COLUMNS
    )
    items = records.items(
        "transaction",
        column_types,
        {"defaultcurrency": records.root.value("defaultcurrency")},
    )
    return _convert_to_usd(items.where(IS_SPENDING), conversion)


def _extract_budgets(
    records: NestedRecords,
    table: str,
    columns: list[str],
    conversion: CurrencyConversion,
) -> DataFrame:
    """Return the non-null items of a budget table with their period, the given string columns and ``value_usd``."""
    string_columns = [
        ERROR_COLUMN,
        "periodstart_isodate",
        "periodend_isodate",
        *columns,
    ]
    items = records.table(
        table,
        dict.fromkeys(string_columns, "string") | _AMOUNT_COLUMNS,
        keep_empty=True,
        from_record={
            name: records.root.value(name)
            for name in ("defaultcurrency", "organisationidentifier")
        },
    )
    return _convert_to_usd(items.where(f"{ERROR_COLUMN} IS NULL"), conversion)


def budget_breakdown(
    records: NestedRecords, conversion: CurrencyConversion
) -> DataFrame:
    """Allocate each activity budget in USD across sectors and locations, using the same rules as for transactions."""
    column_types = dict.fromkeys(
        ["_link", "_link_activity", "vocabulary", "code", "codename"], "string"
    )
    sectors, countries, regions = (
        records.items(name, column_types | {"percentage": "number"})
        for name in ("sector", "recipientcountry", "recipientregion")
    )
    locations = countries.selectExpr("*", "'country' AS locationtype").union(
        regions.selectExpr("*", "'region'")
    )
    budgets = _extract_budgets(records, "budget", ["_link_activity"], conversion)
    return (
        AllocationShares.of(sectors, locations)
        .allocate(budgets, build_activity_join(budgets))
        .selectExpr(
            "_link AS _link_budget",
            "periodstart_isodate",
            "sector_code",
            "recipientcountry_code",
            "recipientregion_code",
            "percentage_used",
            "value_usd",
        )
    )


def quarterly_budgets(
    records: NestedRecords, conversion: CurrencyConversion
) -> DataFrame:
    """Return budgeted USD per reporting organisation and calendar quarter, prorating each budget by day.

    Publishers use arbitrary budget periods, so this normalises them to calendar quarters. Budgets with the same period
    are summed before prorating. Those without a USD value or a valid period can't be prorated; their count and any
    USD value are reported under a null quarter.
    """
    budgets = _extract_budgets(
        records, "budget", ["reportingorg_ref"], conversion
    ).selectExpr(
        "reportingorg_ref",
        "try_cast(left(periodstart_isodate, 10) AS DATE) AS first_day",
        "try_cast(left(periodend_isodate, 10) AS DATE) AS last_day",
        "value_usd",
    )
    period_totals = summarise(
        budgets.selectExpr(
            "*",
            "(first_day <= last_day AND value_usd IS NOT NULL) <=> true AS is_placed",
        ),
        ["reportingorg_ref", "first_day", "last_day", "is_placed"],
        budgets="count(*)",
        usd="sum(value_usd)",
    )
    quarters = "IF(is_placed, sequence(trunc(first_day, 'quarter'), last_day, INTERVAL 3 MONTHS), NULL)"
    overlap_days = "datediff(least(last_day + 1, add_months(quarter, 3)), greatest(first_day, quarter))"
    return summarise(
        period_totals.selectExpr("*", f"explode_outer({quarters}) AS quarter"),
        ["reportingorg_ref", "quarter"],
        budgets="sum(budgets)",
        budget_usd=f"sum(IF(is_placed, usd / (datediff(last_day, first_day) + 1) * {overlap_days}, usd))",
    )


def _date_sort_key(column: str) -> str:
    year, month, day = (
        f"int(substring({column}, {start}, {length}))"
        for start, length in ((1, 4), (6, 2), (9, 2))
    )
    return f"CASE WHEN {column} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN {year} * 512 + {month} * 32 + {day} END"


def organisation_budget_vs_spend(
    records: NestedRecords, conversion: CurrencyConversion
) -> DataFrame:
    """Compare each total budget of an organisation with the spending its activities report in the budget period.

    A range join of budgets to payments would be quadratic for a large organisation. Instead, payments are
    pre-aggregated into aligned blocks of 1, 2, 4, ... days (dyadic intervals). Any period decomposes into at most two
    blocks of each size, giving an equi-join on a few dozen keys regardless of period length or overlap.
    """
    explode_levels = f"explode(sequence(0, {_DATE_KEY_BITS})) AS size"
    block_key = "concat(size, ' ', block, ' ', organisation) AS block_key"

    payments = extract_payments(
        records, ["reportingorg_ref", "transactiondate_isodate"], conversion
    ).selectExpr(
        "reportingorg_ref AS organisation",
        f"{_date_sort_key('transactiondate_isodate')} AS day",
        "value_usd",
    )
    daily_totals = summarise(
        payments,
        ["organisation", "day"],
        payments="count(*)",
        spent_usd="sum(value_usd)",
    )
    daily_totals = daily_totals.selectExpr("*", explode_levels).selectExpr(
        "*", "shiftright(day, size) AS block", block_key
    )
    block_totals = summarise(
        daily_totals,
        ["block_key"],
        payments="sum(payments)",
        spent_usd="sum(spent_usd)",
    )

    budgets = _extract_budgets(
        records, "organisation_totalbudget", [], conversion
    ).selectExpr(
        "_link",
        "organisationidentifier AS organisation",
        "periodstart_isodate AS period_start",
        "periodend_isodate AS period_end",
        "value_usd AS budget_usd",
    )
    # Blocks in [first, after) lie within the period. Keep the boundary blocks unless a larger block covers them.
    budget_blocks = (
        budgets.selectExpr("*", explode_levels)
        .selectExpr(
            "*",
            f"shiftright({_date_sort_key('period_start')} - 1, size) + 1 AS first",
            f"shiftright({_date_sort_key('period_end')} + 1, size) AS after",
        )
        .where("first < after OR size = 0")
        .selectExpr(
            "*", "stack(2, first, first, after, after - 1) AS (edge, candidate)"
        )
        .selectExpr(
            "*",
            "IF(first < after AND edge % 2 = 1, candidate, NULL) AS block",
            block_key,
        )
        .where("block IS NOT NULL OR size = 0")
    )
    return summarise(
        join_lookup(budget_blocks, block_totals, "block_key", "_link"),
        budgets.columns,
        payments="coalesce(sum(payments), 0)",
        spent_usd="coalesce(sum(spent_usd), 0)",
    )


def result_achievement(records: NestedRecords) -> DataFrame:
    """Return each reporting period's first numeric target and actual, and whether the target was ``met``."""

    def build_result_columns(period: NestingLevel) -> Mapping[str, str]:
        def first_numeric_value(name: str) -> str:
            values = field(period.item, name, "@value")
            return f"double(get(filter({values}, text -> text RLIKE {literal(_DECIMAL_PATTERN)}), 0))"

        ascending = f"coalesce({field(period.parent.item, '@ascending')}, true)"
        return {
            "target": first_numeric_value("target"),
            "actual": first_numeric_value("actual"),
            "ascending": ascending,
        }

    column_types = dict.fromkeys(
        ["_link", "aididentifier", "periodend_isodate", ERROR_COLUMN], "string"
    )
    periods = records.table(
        "result_indicator_period",
        column_types,
        keep_empty=True,
        extra=build_result_columns,
    )
    return periods.where(f"{ERROR_COLUMN} IS NULL").selectExpr(
        "_link",
        "aididentifier",
        "periodend_isodate AS period_end",
        "target",
        "actual",
        "IF(ascending, actual >= target, actual <= target) AS met",
    )
