"""DuckDB reference SQL for the queries in `aidloom.queries.money`."""

MONTHLY_RATES = """
SELECT left(date, 7) AS yearmonth, lower(currency) AS currency, first(rate ORDER BY date, rate NULLS LAST) AS rate
FROM exchange_rates
WHERE date IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2
"""

CONVERTED_TRANSACTIONS = f"""
WITH priced AS (
    SELECT t.*, a._link_activity IS NOT NULL AS has_activity,
           coalesce(t.value_currency, a.defaultcurrency) AS currency,
           coalesce(strftime(t.value_valuedate, '%Y-%m'), '2024-05') AS own_month
    FROM aid_transactions t LEFT JOIN activities a ON a._link_activity = t._link_activity
)
SELECT p.*, greatest(own_month, '2024-05') AS rate_month, least(own_month, '2024-05') AS historical_month, recent.rate,
       CASE WHEN has_activity THEN value / IF(p.currency = 'USD', 1, nullif(recent.rate, 0)) END AS value_usd,
       CASE WHEN has_activity THEN value / IF(p.currency = 'USD', 1, nullif(past.rate, 0)) END AS historical_usd
FROM priced p
LEFT JOIN ({MONTHLY_RATES}) recent
       ON recent.currency = lower(p.currency) AND recent.yearmonth = greatest(own_month, '2024-05')
LEFT JOIN ({MONTHLY_RATES}) past ON past.currency = lower(p.currency) AND past.yearmonth = least(own_month, '2024-05')
"""

RECENT_AND_HISTORICAL_DOLLARS = f"""
SELECT _link, currency, rate_month, rate, value_usd, historical_month, historical_usd FROM ({CONVERTED_TRANSACTIONS})
"""

DOLLARS_AT_LAST_KNOWN_RATE = f"""
WITH daily AS (
    SELECT lower(currency) AS currency, try_cast(date AS DATE) AS rate_date, min(rate) AS rate
    FROM exchange_rates
    WHERE rate > 0 AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND lower(currency) != 'usd'
    GROUP BY 1, 2
), amounts AS (
    SELECT _link, value, lower(currency) AS currency, coalesce(value_valuedate, transactiondate_isodate)::DATE AS day
    FROM ({CONVERTED_TRANSACTIONS})
), latest AS (
    SELECT _link, any_value(value) AS value, any_value(a.currency) AS currency, max(rate_date) AS rate_date,
           arg_max(rate, rate_date) AS found
    FROM amounts a LEFT JOIN daily d ON d.currency = a.currency AND d.rate_date <= a.day
    GROUP BY _link
)
SELECT _link, currency, rate_date, IF(currency = 'usd', 1, found) AS rate, value / rate AS value_usd FROM latest
"""

AUGMENTED_TRANSACTIONS = f"""
SELECT t.*, s.code AS sector_code, s.codename AS sector_codename
FROM ({CONVERTED_TRANSACTIONS}) t
LEFT JOIN (
    SELECT * FROM transaction_sectors
    WHERE coalesce(vocabulary, '') IN ('', '1')
    QUALIFY row_number() OVER (PARTITION BY _link_transaction ORDER BY split_part(_link, '.', -1)::BIGINT, _link) = 1
) s ON s._link_transaction = t._link
"""

DOLLARS_AND_DEFAULT_SECTOR = f"""
SELECT _link, _link_activity, value, value_currency, value_usd, sector_code, sector_codename
FROM ({AUGMENTED_TRANSACTIONS})
"""

_SHARE = """
CASE WHEN round(sum(weight) OVER (PARTITION BY _link_activity), 6) != 0
     THEN weight / sum(weight) OVER (PARTITION BY _link_activity) END"""

SECTOR_SHARES = f"""
SELECT _link, _link_activity, code, codename, weight, {_SHARE} AS share
FROM (SELECT *, coalesce(percentage, 100) AS weight FROM activity_sectors)
WHERE weight != 0 AND (vocabulary IS NULL OR vocabulary = '1')
"""

GEOGRAPHY_SHARES = f"""
WITH weighted AS (
    SELECT *, coalesce(percentage, 100) AS weight, locationtype = 'country' AS is_country FROM recipient_places
), covering AS (
    SELECT *, round(sum(IF(is_country, weight, 0)) OVER (PARTITION BY _link_activity), 6) >= 100 AS covered
    FROM weighted
)
SELECT _link, _link_activity, locationtype,
       IF(is_country, code, '') AS country_code, IF(is_country, codename, '') AS country_codename,
       IF(is_country, '', code) AS region_code, IF(is_country, '', codename) AS region_codename,
       weight, {_SHARE} AS share
FROM covering
WHERE weight != 0
  AND (is_country OR locationtype = 'region' AND NOT covered AND (vocabulary IS NULL OR vocabulary = '1'))
"""

TRANSACTION_BREAKDOWN = f"""
WITH parts AS (
    SELECT t.*, s.code, s.codename, g.country_code, g.country_codename, g.region_code, g.region_codename,
           coalesce(s.share, 1) * coalesce(g.share, 1) AS fraction
    FROM (
        SELECT *, IF(sector_code IS NULL, _link_activity, NULL) AS by_sector,
               IF(recipientcountry_code IS NULL AND recipientregion_code IS NULL, _link_activity, NULL) AS by_place
        FROM ({AUGMENTED_TRANSACTIONS})
    ) t
    LEFT JOIN (FROM ({SECTOR_SHARES}) WHERE share IS NOT NULL) s ON s._link_activity = by_sector
    LEFT JOIN (FROM ({GEOGRAPHY_SHARES}) WHERE share IS NOT NULL) g ON g._link_activity = by_place
)
SELECT prefix, _link_activity, _link AS _link_transaction, aididentifier, reportingorg_ref,
       transactiontype_code, transactiontype_codename, transactiondate_isodate,
       ifnull(sector_code, code) AS sector_code, ifnull(sector_codename, codename) AS sector_codename,
       ifnull(recipientcountry_code, country_code) AS recipientcountry_code,
       ifnull(recipientcountry_codename, country_codename) AS recipientcountry_codename,
       ifnull(recipientregion_code, region_code) AS recipientregion_code,
       ifnull(recipientregion_codename, region_codename) AS recipientregion_codename,
       value * fraction AS value, value_currency, value_valuedate, value_usd * fraction AS value_usd,
       fraction AS percentage_used
FROM parts
"""

DERIVED_FIELDS = f"""
WITH added AS (
    SELECT 'transaction' AS table_name, 10000 AS first_order, count(*) AS row_count,
           to_json({{value_usd: count(value_usd), sector_code: count(sector_code),
                    sector_codename: count(sector_codename)}}) AS counts
    FROM ({AUGMENTED_TRANSACTIONS})
    UNION ALL
    SELECT 'transaction_breakdown', 0, c.percentage_used, to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM ({TRANSACTION_BREAKDOWN})) c
), listed AS (
    SELECT *, unnest(json_keys(counts)) AS field, generate_subscripts(json_keys(counts), 1) - 1 AS place FROM added
)
SELECT table_name, field,
       CASE WHEN field IN ('value', 'value_usd', 'percentage_used') THEN 'number'
            WHEN field LIKE '%date' THEN 'datetime' ELSE 'string' END AS type,
       (counts ->> field)::BIGINT AS count, IF(field = 'prefix', -1, first_order + place)::INT AS field_order, row_count
FROM listed
"""
