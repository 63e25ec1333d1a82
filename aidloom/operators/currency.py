"""Convert amounts to US dollars. Exchange rates are in currency units per dollar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from aidloom.functions.lexical import VALID_DATE_PATTERN
from aidloom.functions.sql import literal
from aidloom.operators.grouping import summarise
from aidloom.operators.pinning import build_lookup_join
from aidloom.operators.skew import SIDE_TABLE_BYTES, Lookup, LookupJoin, join_lookup

# Rates are published with a lag, so the latest reliable month is the one this many days before the as-of date.
RATE_DELAY_DAYS = 60

_MONTH_FUNCTION_BY_RULE = {"recent": "greatest", "historical": "least"}


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Return one ``rate`` per ``yearmonth`` and lower-cased ``currency``: the lowest on the month's earliest date."""
    valid_rates = rates.where("date IS NOT NULL AND currency IS NOT NULL").selectExpr(
        "left(date, 7) AS yearmonth", "lower(currency) AS currency", "date", "rate"
    )
    return summarise(
        valid_rates,
        ["yearmonth", "currency"],
        rate="min(struct(date, rate IS NULL, rate)).rate",
    )


def build_activity_join(child_df: DataFrame) -> LookupJoin:
    """Build a lookup join from a child table to activity-level data. The activity join key may be heavily skewed."""
    return build_lookup_join(child_df, "_link_activity", "_link")


def with_currency(
    transactions: DataFrame, activities: DataFrame, join: LookupJoin | None = None
) -> DataFrame:
    """Add ``has_activity`` and each transaction's ``currency``, falling back to its activity's default.

    To share one shuffle with later joins on the activity key, pass their `build_activity_join` as ``join``.
    """
    defaults = activities.selectExpr(
        "_link_activity", "defaultcurrency AS _default", "true AS _found"
    )
    joined = (join or build_activity_join(transactions))(
        transactions, defaults, more_to_come=join is not None
    )
    return joined.selectExpr(
        "* EXCEPT (_default, _found)",
        "coalesce(value_currency, _default) AS currency",
        "_found IS NOT NULL AS has_activity",
    )


@dataclass(frozen=True)
class CurrencyConversion:
    """Converts amounts to USD at monthly exchange rates, as of a given date.

    The ``recent`` rule uses the later of an amount's own month and the cut-off month, so all older amounts are
    converted at current rates. The ``historical`` rule uses the earlier. Undated amounts always use the cut-off month.
    """

    rates: DataFrame
    as_of: date
    rate_month: str = "recent"

    def __post_init__(self) -> None:
        if self.rate_month not in _MONTH_FUNCTION_BY_RULE:
            raise ValueError(
                f"rate_month must be one of {sorted(_MONTH_FUNCTION_BY_RULE)}, not {self.rate_month!r}"
            )

    @property
    def cut_off(self) -> str:
        """The latest month with complete rates, as ``YYYY-MM``."""
        return f"{self.as_of - timedelta(days=RATE_DELAY_DAYS):%Y-%m}"

    def amounts(self, amounts: DataFrame) -> DataFrame:
        """Add ``rate_month``, ``rate`` and ``value_usd`` to rows with ``value``, ``currency`` and ``value_valuedate``.

        Amounts in ``USD`` (case-sensitive) need no rate. Otherwise, a missing or zero rate gives a null ``value_usd``.
        """
        value_month = "nullif(left(string(value_valuedate), 7), '')"
        keyed_amounts = amounts.selectExpr(
            "*",
            f"{_MONTH_FUNCTION_BY_RULE[self.rate_month]}({value_month}, {literal(self.cut_off)}) AS rate_month",
            "concat(rate_month, ' ', lower(currency)) AS _rate_key",
        )
        rates = monthly_rates(self.rates).selectExpr(
            "concat(yearmonth, ' ', currency) AS _rate_key", "rate"
        )
        return join_lookup(
            keyed_amounts, rates, "_rate_key", "_link", SIDE_TABLE_BYTES
        ).selectExpr(
            "* EXCEPT (_rate_key)",
            "IF(currency = 'USD', value, try_divide(value, rate)) AS value_usd",
        )

    def transactions(self, transactions: DataFrame) -> DataFrame:
        """Apply `amounts` to the output of `with_currency`. Transactions with no activity get a null ``value_usd``."""
        converted = self.amounts(transactions)
        return converted.selectExpr(
            "* EXCEPT (value_usd)", "IF(has_activity, value_usd, NULL) AS value_usd"
        )


def convert_at_last_known_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``rate`` and ``value_usd`` to rows with ``value``, lower-cased ``currency`` and ``day``.

    Each valid rate applies until the currency's next rate, and is exploded to one row per month of that interval. This
    turns the as-of join into an equi-join on currency and month, which matches only a few rates per row and never
    sorts the amounts. Days after a currency's latest rate are clamped to that rate's date for the lookup.
    """
    valid_rates = rates.where(
        rf"rate > 0 AND date RLIKE {literal(rf'\A{VALID_DATE_PATTERN}\z')}"
    )
    parsed_rates = valid_rates.selectExpr(
        "lower(currency) AS currency", "try_cast(date AS DATE) AS rate_date", "rate"
    )
    daily_rates = summarise(parsed_rates, ["currency", "rate_date"], rate="min(rate)")
    latest_dates = summarise(parsed_rates, ["currency"], _last_day="max(rate_date)")
    intervals = daily_rates.selectExpr(
        "*",
        "coalesce(lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) - 1, rate_date) AS _until",
    ).selectExpr(
        "*",
        f"explode(sequence({_month_number('rate_date')}, {_month_number('_until')})) AS month",
    )
    intervals = intervals.selectExpr(
        "concat(month, ' ', currency) AS _rate_key",
        "rate_date",
        "_until",
        "rate AS _rate",
    )

    keyed_amounts = join_lookup(
        amounts, latest_dates, "currency", "_link", SIDE_TABLE_BYTES
    ).selectExpr(
        "* EXCEPT (_last_day)",
        "IF(day > _last_day, _last_day, day) AS _day",
        f"IF(currency = 'usd', NULL, concat({_month_number('_day')}, ' ', currency)) AS _rate_key",
    )
    rate_join = LookupJoin(keyed_amounts, "_rate_key", "_link", SIDE_TABLE_BYTES)
    return rate_join(
        keyed_amounts, Lookup(intervals, "_day BETWEEN rate_date AND _until")
    ).selectExpr(
        "* EXCEPT (_day, _rate_key, _until, _rate)",
        "IF(currency = 'usd', 1D, _rate) AS rate",
        "value / rate AS value_usd",
    )


def _month_number(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}))"
