"""DuckDB SQL equivalents of the queries in `aidloom.queries.reports`."""

from aidloom.queries.money_sql import (
    CONVERTED_TRANSACTIONS,
    GEOGRAPHY_SHARES,
    MONTHLY_RATES,
    SECTOR_SHARES,
    TRANSACTION_BREAKDOWN,
)


def list_items(filetype: str, name: str) -> str:
    """Build SQL that unnests a top-level list of the raw records into one row per ``item``, with its ``_link``."""
    return f"""
    SELECT *, id || '.{name.replace("-", "")}.' || (place - 1) AS _link
    FROM (SELECT id, prefix, object."aid-identifier" AS identifier, object."organisation-identifier" AS organisation,
                 object."reporting-org"."@ref" AS reporter, object."@default-currency" AS default_currency,
                 unnest(object."{name}") AS item, generate_subscripts(object."{name}", 1) AS place
          FROM raw_records WHERE filetype = '{filetype}')"""


def items_in_dollars(filetype: str, name: str) -> str:
    """Build SQL that selects the non-null `list_items` of a list of amounts and adds their value in ``usd``."""
    currency = 'coalesce(item.value."@currency", default_currency)'
    return f"""
    SELECT i.*, item.value."$" / IF({currency} = 'USD', 1, nullif(rate, 0)) AS usd
    FROM ({list_items(filetype, name)}) i
    LEFT JOIN ({MONTHLY_RATES}) r ON r.currency = lower({currency})
         AND r.yearmonth = greatest(coalesce(left(item.value."@value-date", 7), ''), '2024-05')
    WHERE item IS NOT NULL"""


SPENDING_PARTS = (
    f"SELECT * FROM ({TRANSACTION_BREAKDOWN}) WHERE transactiontype_code IN ('3', '4')"
)

RECORD_PAYMENTS = f"""
SELECT * FROM ({items_in_dollars("activity", "transaction")}) WHERE item."transaction-type"."@code" IN ('3', '4')
"""

DOLLARS_BY_SECTOR_AND_COUNTRY = f"""
SELECT year(transactiondate_isodate)::INT AS year, sector_code, recipientcountry_code, recipientregion_code,
       sum(value_usd) AS value_usd, count(DISTINCT _link_transaction) AS transactions,
       count(DISTINCT _link_activity) AS activities
FROM ({SPENDING_PARTS})
GROUP BY ALL
"""

TOP_FUNDERS = f"""
SELECT recipientcountry_code,
       row_number() OVER (country ORDER BY round(total, 2) DESC, reportingorg_ref)::INT AS rank,
       reportingorg_ref, total AS value_usd, activities, count(*) OVER country AS funders
FROM (
    SELECT recipientcountry_code, reportingorg_ref, sum(value_usd) AS total,
           count(DISTINCT _link_activity) AS activities
    FROM ({SPENDING_PARTS})
    WHERE value_usd IS NOT NULL AND reportingorg_ref IS NOT NULL AND recipientcountry_code != ''
    GROUP BY ALL
)
WINDOW country AS (PARTITION BY recipientcountry_code)
QUALIFY rank <= 10
"""

COMMITMENT_AND_SPEND = f"""
SELECT a._link_activity,
       coalesce(sum(value_usd) FILTER (transactiontype_code = '1'), 0) AS incoming_usd,
       coalesce(sum(value_usd) FILTER (transactiontype_code = '2'), 0) AS committed_usd,
       coalesce(sum(value_usd) FILTER (transactiontype_code IN ('3', '4')), 0) AS spent_usd,
       CASE WHEN committed_usd > 0.005 THEN spent_usd / committed_usd END AS spent_share,
       count(*) FILTER (transactiontype_code IN ('1', '2', '3', '4') AND value_usd IS NULL) AS unconverted,
       max(transactiondate_isodate) FILTER (transactiontype_code IN ('3', '4')) AS last_spend
FROM activities a LEFT JOIN ({CONVERTED_TRANSACTIONS}) t ON t._link_activity = a._link_activity
GROUP BY a._link_activity
"""

CUMULATIVE_SPEND = f"""
SELECT _link, _link_activity, transactiondate_isodate, row_number() OVER payments AS payment_number, value_usd,
       sum(value_usd) OVER payments AS cumulative_usd,
       (transactiondate_isodate::DATE - lag(transactiondate_isodate::DATE) OVER payments)::INT AS days_since_previous
FROM ({CONVERTED_TRANSACTIONS})
WHERE transactiontype_code IN ('3', '4') AND transactiondate_isodate IS NOT NULL AND value_usd IS NOT NULL
WINDOW payments AS (
    PARTITION BY _link_activity ORDER BY transactiondate_isodate, split_part(_link, '.', -1)::BIGINT, _link
)
"""

_WEIGHTED = """_link, id AS _link_activity, item."@code" AS code, NULL AS codename, item."@percentage" AS percentage"""

BUDGET_BREAKDOWN = f"""
WITH activity_sectors AS (
    SELECT {_WEIGHTED}, item."@vocabulary" AS vocabulary FROM ({list_items("activity", "sector")})
), recipient_places AS (
    SELECT {_WEIGHTED}, item."@vocabulary" AS vocabulary, 'region' AS locationtype
    FROM ({list_items("activity", "recipient-region")})
    UNION ALL
    SELECT {_WEIGHTED}, NULL, 'country' FROM ({list_items("activity", "recipient-country")})
)
SELECT b._link AS _link_budget, item."period-start"."@iso-date" AS periodstart_isodate, s.code AS sector_code,
       country_code AS recipientcountry_code, region_code AS recipientregion_code,
       coalesce(s.share, 1) * coalesce(g.share, 1) AS percentage_used, usd * percentage_used AS value_usd
FROM ({items_in_dollars("activity", "budget")}) b
LEFT JOIN (FROM ({SECTOR_SHARES}) WHERE share IS NOT NULL) s ON s._link_activity = b.id
LEFT JOIN (FROM ({GEOGRAPHY_SHARES}) WHERE share IS NOT NULL) g ON g._link_activity = b.id
"""

QUARTERLY_BUDGETS = f"""
WITH budgets AS (
    SELECT _link, reporter, usd,
           generate_series(try_cast(item."period-start"."@iso-date" AS DATE),
                           try_cast(item."period-end"."@iso-date" AS DATE), INTERVAL 1 DAY) AS days
    FROM ({items_in_dollars("activity", "budget")})
)
SELECT reporter AS reportingorg_ref, date_trunc('quarter', day)::DATE AS quarter, count(DISTINCT _link) AS budgets,
       sum(usd_per_day) AS budget_usd
FROM (SELECT _link, reporter, usd / len(days) AS usd_per_day, unnest(days) AS day FROM budgets WHERE usd IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT reporter, NULL, count(*), sum(usd) FROM budgets WHERE usd IS NULL OR coalesce(len(days), 0) = 0 GROUP BY reporter
"""

BUDGETS_AND_SPEND = f"""
SELECT b._link, b.organisation, period_start, period_end, b.usd AS budget_usd, count(p._link) AS payments,
       coalesce(sum(p.usd), 0) AS spent_usd
FROM (
    SELECT *, item."period-start"."@iso-date" AS period_start, item."period-end"."@iso-date" AS period_end
    FROM ({items_in_dollars("organisation", "total-budget")})
) b
LEFT JOIN (SELECT *, nullif(item."transaction-date"."@iso-date", '') AS day FROM ({RECORD_PAYMENTS})) p
       ON p.reporter = b.organisation AND day BETWEEN nullif(period_start, '') AND period_end
GROUP BY ALL
"""

_FIRST_NUMBER = """
[trim(x."@value") FOR x IN period.{} IF regexp_full_match(x."@value", ' *[+-]?[0-9]+([.][0-9]+)? *')][1]::DOUBLE"""

RESULT_ACHIEVEMENT = f"""
WITH indicators AS (
    SELECT identifier, _link || '.indicator.' || (generate_subscripts(item.indicator, 1) - 1) AS link,
           unnest(item.indicator) AS indicator
    FROM ({list_items("activity", "result")})
), periods AS (
    SELECT identifier, link || '.period.' || (generate_subscripts(indicator.period, 1) - 1) AS _link,
           indicator."@ascending" AS ascending, unnest(indicator.period) AS period
    FROM indicators
)
SELECT _link, identifier AS aididentifier, period."period-end"."@iso-date" AS period_end,
       {_FIRST_NUMBER.format("target")} AS target, {_FIRST_NUMBER.format("actual")} AS actual,
       IF(ascending IS FALSE, actual <= target, actual >= target) AS met
FROM periods
WHERE period IS NOT NULL
"""
