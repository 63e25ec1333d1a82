"""DuckDB reference SQL for the queries in `aidloom.queries.audits`."""

from aidloom.queries.cataloguing_sql import TYPED_VALUES
from aidloom.queries.money_sql import CONVERTED_TRANSACTIONS, MONTHLY_RATES

CONVERSION_GAPS = f"""
SELECT prefix, currency, reason, count(*) AS transactions, count(DISTINCT _link_activity) AS activities
FROM (
    SELECT *, CASE WHEN NOT has_activity THEN 'no_activity'
                   WHEN value IS NULL THEN 'no_value'
                   WHEN currency IS NULL THEN 'no_currency'
                   WHEN lower(currency) NOT IN (SELECT currency FROM ({MONTHLY_RATES})) THEN 'unknown_currency'
                   WHEN rate = 0 THEN 'zero_rate'
                   ELSE 'no_rate' END AS reason
    FROM ({CONVERTED_TRANSACTIONS})
    WHERE value_usd IS NULL
)
GROUP BY ALL
"""

_PERCENTAGE_TOTAL_TEMPLATE = "SELECT round(sum(coalesce(percentage, 100)), 6) FROM {} x WHERE x._link_activity = a._link_activity AND {}"
_DEFAULT_VOCABULARY = "(vocabulary IS NULL OR vocabulary = '1')"

PERCENTAGE_AUDIT = f"""
SELECT *, (country_total >= 100) IS TRUE AS fully_covered, (sector_total = 100) IS TRUE AS sectors_ok,
       round(coalesce(country_total, 0) + coalesce(region_total, 0), 6) = 100 AS places_ok
FROM (
    SELECT _link_activity,
           ({_PERCENTAGE_TOTAL_TEMPLATE.format("activity_sectors", _DEFAULT_VOCABULARY)}) AS sector_total,
           ({_PERCENTAGE_TOTAL_TEMPLATE.format("recipient_places", "locationtype = 'country'")}) AS country_total,
           ({_PERCENTAGE_TOTAL_TEMPLATE.format("recipient_places", "locationtype = 'region' AND " + _DEFAULT_VOCABULARY)}) AS region_total
    FROM (SELECT _link_activity FROM activities
          UNION SELECT _link_activity FROM activity_sectors
          UNION SELECT _link_activity FROM recipient_places) a
)
"""

DATE_AUDIT = """
SELECT prefix, count(*) FILTER (_link IS NULL) AS activities,
       count(*) FILTER (_link IS NULL AND coalesce(plannedstart, actualstart) IS NULL) AS without_start,
       count(*) FILTER (plannedend < plannedstart OR actualend < actualstart) AS end_before_start,
       count(*) FILTER (actualstart >= '2024-07-01' OR actualend >= '2024-07-01') AS actual_in_future,
       count(_link) AS transactions, count(_link) - count(transactiondate_isodate) AS undated,
       count(*) FILTER (age < 0) AS dated_in_future, (min(age) FILTER (age >= 0))::INT AS days_since_latest
FROM (FROM activities
      UNION ALL BY NAME
      SELECT *, DATE '2024-06-30' - transactiondate_isodate::DATE AS age FROM aid_transactions)
GROUP BY prefix
"""

UNUSUAL_AMOUNTS = f"""
SELECT _link, prefix, transactiontype_code, value_usd, median(value_usd) OVER peers AS median_usd,
       value_usd / median_usd AS ratio, count(*) OVER peers AS group_size
FROM ({CONVERTED_TRANSACTIONS})
WHERE value_usd > 0
WINDOW peers AS (PARTITION BY prefix, transactiontype_code)
QUALIFY round(ratio, 6) > 100
"""

TYPE_CONFLICTS = f"""
WITH cells AS (FROM ({TYPED_VALUES}) WHERE value_type != 'null'), usual AS (
    SELECT object_type, key, first(value_type ORDER BY uses DESC, value_type) AS usual_type
    FROM (SELECT object_type, key, value_type, count(*) AS uses FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT object_type, key, prefix, value_type, usual_type, count(*) AS odd_values, count(DISTINCT dataset) AS datasets,
       min(_link) AS example_link
FROM cells JOIN usual USING (object_type, key)
WHERE value_type != usual_type
GROUP BY ALL
"""

ACTIVITY_COPIES = """
SELECT _link_activity, identifier, count(*) OVER copies AS copies, count(DISTINCT prefix) OVER copies AS publishers,
       first_value(_link_activity)
           OVER (copies ORDER BY lastupdateddatetime DESC NULLS LAST, _link_activity::HUGEINT) AS kept_link,
       kept_link = _link_activity AS is_kept, transactions
FROM (SELECT *, nullif(lower(trim(aididentifier, ' ')), '') AS identifier,
             (SELECT count(*) FROM aid_transactions t WHERE t._link_activity = a._link_activity) AS transactions
      FROM activities a)
WINDOW copies AS (PARTITION BY identifier, IF(identifier IS NULL, _link_activity, ''))
"""

DUPLICATE_TRANSACTIONS = f"""
SELECT first(_link ORDER BY split_part(_link, '.', -1)::BIGINT, _link) AS first_link, _link_activity,
       transactiontype_code, transactiondate_isodate, value, count(*) AS entries,
       sum(value_usd) - any_value(value_usd) AS surplus_usd
FROM ({CONVERTED_TRANSACTIONS})
WHERE transactiondate_isodate IS NOT NULL AND value != 0
GROUP BY _link_activity, transactiontype_code, transactiondate_isodate, value, value_currency, value_valuedate,
         description_narrative, providerorg_ref, providerorg_provideractivityid, receiverorg_ref,
         receiverorg_receiveractivityid, receiverorg_narrative, recipientcountry_code, recipientregion_code
HAVING entries > 1
"""

REPORTED_FLOWS = f"""
WITH converted AS ({CONVERTED_TRANSACTIONS}), payments AS (
    SELECT true AS is_sent, aididentifier AS funder, receiverorg_receiveractivityid AS receiver, value, value_usd,
           transactiondate_isodate::DATE AS day
    FROM converted WHERE transactiontype_code = '3'
    UNION ALL
    SELECT false, providerorg_provideractivityid, aididentifier, value, value_usd, transactiondate_isodate::DATE
    FROM converted WHERE transactiontype_code = '1'
), checked AS (
    SELECT *, EXISTS (FROM payments s WHERE s.is_sent AND s.funder = p.funder AND s.receiver = p.receiver
                      AND s.value = p.value AND p.day - s.day BETWEEN 0 AND 30) AS was_sent
    FROM payments p
    WHERE funder IS NOT NULL AND receiver IS NOT NULL
)
SELECT funder, receiver, count(*) FILTER (is_sent) AS sent, count(*) FILTER (NOT is_sent) AS received,
       sum(value_usd) FILTER (is_sent) AS sent_usd, sum(value_usd) FILTER (NOT is_sent) AS received_usd,
       count(*) FILTER (was_sent AND NOT is_sent) AS confirmed
FROM checked
GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes, so check for an edit distance of at most one character by comparing the prefix and
# suffix around each position.
RECEIVER_MATCHES = """
WITH cleaned AS (
    SELECT trim(regexp_replace(replace(lower(receiverorg_narrative), '.', ''), ' +', ' ', 'g'), ' ') AS name,
           receiverorg_ref AS ref, count(*) AS uses, length(name) AS size
    FROM aid_transactions
    WHERE name != ''
    GROUP BY name, ref
), wanted AS (FROM cleaned WHERE ref IS NULL), candidates AS (
    SELECT w.name, k.ref AS matched_ref, k.name AS matched_name, (w.name != k.name)::INT AS distance, k.uses
    FROM wanted w JOIN cleaned k ON k.ref IS NOT NULL AND k.size BETWEEN w.size - 1 AND w.size + 1
         AND (w.size < 8 OR left(w.name, 3) = left(k.name, 3) OR right(w.name, 3) = right(k.name, 3))
    WHERE list_bool_or([
        left(w.name, i) = left(k.name, i)
            AND substring(w.name, i + 1 + (w.size >= k.size)::INT) = substring(k.name, i + 1 + (k.size >= w.size)::INT)
        FOR i IN range(w.size + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY w.name ORDER BY distance, k.uses DESC, k.ref, k.name) = 1
)
SELECT name, wanted.uses AS transactions, matched_ref, matched_name, distance
FROM wanted LEFT JOIN candidates USING (name)
"""
