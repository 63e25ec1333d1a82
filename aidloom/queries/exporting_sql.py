"""DuckDB reference SQL for the results that `aidloom.queries.exporting` reads back from its exports."""

from aidloom.queries.cataloguing_sql import (
    FIELD_CATALOG,
    TABLE_CATALOG,
    TYPED_COLUMNS,
    TYPED_VALUES,
)

DISTINCT_IDENTIFIERS = "SELECT DISTINCT aididentifier FROM activities"

EXPORTED_TRANSACTIONS = """
SELECT _link, aididentifier, transactiontype_code, transactiondate_isodate, value, value_currency,
       description_narrative, receiverorg_narrative, recipientcountry_code, recipientcountry_codename,
       recipientregion_code
FROM aid_transactions
"""

STORED_COLUMNS = f"""
SELECT c.table_name AS object_type, field AS key,
       IF(c.table_name = 'transaction', 'trans', regexp_replace(lower(c.table_name), '[^a-z0-9]+', '_', 'g'))
           AS table_name,
       position,
       IF(position = min(position) OVER (PARTITION BY c.table_name, lower(field)), field, field || '_' || position)
           AS column_name,
       row_count, filled, longest::INT AS longest
FROM ({TYPED_COLUMNS}) c
"""

DATABASE_COLUMNS = f"SELECT * EXCLUDE (object_type, key) FROM ({STORED_COLUMNS})"

LINK_INDEXES = f"""
WITH links AS (
    SELECT object_type, key, count(*) AS uses FROM ({TYPED_VALUES})
    WHERE starts_with(key, '_link') AND value_type != 'null' GROUP BY object_type, key, text
)
SELECT table_name, column_name, table_name || '_' || column_name AS index_name,
       sum(uses)::BIGINT AS filled, count(*) AS links, max(uses) AS most_rows
FROM ({STORED_COLUMNS}) JOIN links USING (object_type, key)
GROUP BY table_name, column_name
"""

RESTORED_COLUMNS = f"""
WITH sizes AS (
    SELECT object_type AS table_name, key AS field, sum(length(text)) AS of_texts,
           sum(length(array_to_string(from_json(IF(value_type = 'array', text, NULL), '["VARCHAR"]'), ''))) AS of_items
    FROM ({TYPED_VALUES}) GROUP BY ALL
)
SELECT format, c.* EXCLUDE (format, schema_docs, longest),
       CASE WHEN type = 'array' THEN coalesce(of_items, 0) WHEN longest IS NOT NULL THEN of_texts END::BIGINT
           AS characters
FROM (SELECT *, unnest(['dump', 'csv']) AS format FROM ({TYPED_COLUMNS})) c JOIN sizes USING (table_name, field)
WHERE format = 'dump' OR table_name IN (SELECT table_name FROM ({TABLE_CATALOG}))
"""

PORTABLE_COLUMNS = rf"""
SELECT table_name, position, regexp_replace(field, '[^\pL\pN_]', '', 'g') AS column_name,
       CASE type WHEN 'number' THEN 'double' WHEN 'datetime' THEN 'string' ELSE type END AS stored_type,
       filled, strftime(last_time, '%Y-%m-%dT%H:%M:%S') AS latest, schema_docs
FROM ({TYPED_COLUMNS})
"""

EXPORT_SIZES = f"""
SELECT format, table_name, greatest(1, (SELECT count(*) FROM raw_objects WHERE object_type = table_name)) AS row_count,
       count(*)::INT AS column_count
FROM (SELECT *, unnest(['dump', 'csv', 'database', 'portable']) AS format FROM ({FIELD_CATALOG}))
GROUP BY format, table_name
HAVING format != 'csv' OR max(field_order) > 10
"""

COUNTRY_EXTRACT_SIZES = """
WITH listed AS (
    SELECT DISTINCT _link_activity, code AS country FROM recipient_places WHERE locationtype = 'country' AND code != ''
), paid AS (
    SELECT _link, _link_activity, recipientcountry_code AS country FROM aid_transactions WHERE country != ''
    UNION ALL
    SELECT _link, _link_activity, country FROM aid_transactions JOIN listed USING (_link_activity)
    WHERE recipientcountry_code IS NULL AND recipientregion_code IS NULL
), reached AS (
    FROM listed UNION SELECT _link_activity, country FROM paid
)
SELECT country, table_name, count(*) AS row_count, count(DISTINCT _link_activity) AS activities
FROM (
    SELECT 'aid_transactions' AS table_name, _link_activity, country FROM paid
    UNION ALL SELECT 'transaction_sectors', s._link_activity, country
              FROM transaction_sectors s JOIN paid ON paid._link = s._link_transaction
    UNION ALL SELECT 'activities', reached.* FROM activities JOIN reached USING (_link_activity)
    UNION ALL SELECT 'activity_sectors', reached.* FROM activity_sectors JOIN reached USING (_link_activity)
    UNION ALL SELECT 'recipient_places', reached.* FROM recipient_places JOIN reached USING (_link_activity)
)
GROUP BY ALL
"""
