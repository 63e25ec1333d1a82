"""DuckDB reference SQL for the queries in `aidloom.queries.cataloguing`."""

TYPED_VALUES = r"""
SELECT object_type, key, text, object ->> 'prefix' AS prefix, object ->> 'dataset' AS dataset,
       object ->> '_link' AS _link,
       CASE WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            WHEN kind != 'VARCHAR' THEN 'number'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d*)?(Z|-\d\d:\d\d)?)?') THEN 'datetime'
            ELSE 'string' END AS value_type
FROM (SELECT o.object_type, o.object, m.key, m.type AS kind, m.value ->> '$' AS text
      FROM raw_objects o, json_each(o.object) m)
"""

TYPE_CENSUS = f"SELECT object_type, key, value_type, count(*) AS count FROM ({TYPED_VALUES}) GROUP BY ALL"

SEEN_TYPES = f"""
SELECT object_type, key, IF(min(value_type) = max(value_type), min(value_type), 'string') AS value_type,
       array_to_string(list_sort(list(DISTINCT value_type)), ',') AS seen_types, count(*) AS count
FROM ({TYPED_VALUES})
WHERE value_type != 'null'
GROUP BY object_type, key
"""

RESOLVED_TYPES = f"SELECT * EXCLUDE (seen_types) FROM ({SEEN_TYPES})"

STANDARD_DICTIONARY = """
WITH RECURSIVE tree AS (
    SELECT node, [seq] AS route, docs FROM schema_nodes WHERE node = 'aid-activity/' || name AND name NOT LIKE '@%'
    UNION ALL
    SELECT n.node, list_append(route, seq), n.docs FROM tree t JOIN schema_nodes n ON n.node = t.node || '/' || n.name
)
SELECT path, max(number)::INT AS field_order, arg_max(docs, number) AS docs
FROM (SELECT replace(regexp_replace(node[14:], '[-@]', '', 'g'), '/', '_') AS path, docs,
             9 + row_number() OVER (ORDER BY route) AS number
      FROM tree)
GROUP BY path
"""

FIELD_CATALOG = f"""
WITH dictionary AS ({STANDARD_DICTIONARY}), fields AS (
    SELECT *, IF(object_type = 'activity', key, object_type || '_' || key) AS own,
           CASE WHEN key IN ('dataset', 'prefix') OR starts_with(key, '_link') THEN 0
                WHEN key = 'aididentifier' THEN 1
                WHEN key = 'reportingorg_ref' AND object_type != 'activity' THEN 2
                ELSE 2 + list_position(['plannedstart', 'actualstart', 'plannedend', 'actualend'], key) END AS fixed
    FROM ({RESOLVED_TYPES})
), sought AS (
    SELECT *, CASE WHEN fixed IS NOT NULL THEN NULL
                   WHEN key LIKE '%name' AND own NOT IN (SELECT path FROM dictionary WHERE docs != '')
                   THEN left(own, -4)
                   ELSE own END AS path
    FROM fields
)
SELECT object_type AS table_name, key AS field, value_type AS type, count,
       coalesce(fixed, field_order, 9999)::INT AS field_order, docs AS schema_docs
FROM sought LEFT JOIN dictionary USING (path)
UNION ALL
SELECT 'metadata', unnest(['data_dump_updated_at', 'tables_updated_at']), 'datetime', 1, 9999, NULL
"""

TABLE_CATALOG = f"""
SELECT table_name, min(field_order) AS table_order, max(count) AS rows,
       greatest(1, (SELECT count(*) FROM raw_objects WHERE object_type = table_name)) AS row_count
FROM ({FIELD_CATALOG})
WHERE field_order > 10
GROUP BY table_name
"""

TABLE_HIERARCHY = f"""
WITH listed AS ({TABLE_CATALOG})
SELECT t.table_name AS top_table, c.table_name AS child_table, t.rows AS top_rows, c.rows AS child_rows
FROM listed t LEFT JOIN listed c ON starts_with(c.table_name, t.table_name || '_')
WHERE NOT contains(t.table_name, '_')
"""

RELATIONS = f"""
WITH cells AS ({TYPED_VALUES}), referring AS (
    SELECT object_type AS table_name, key AS column_name, text,
           IF(starts_with(object_type, 'organisation_') AND key != '_link_organisation', 'organisation_', '')
               || key[7:] AS parent_table
    FROM cells
    WHERE starts_with(key, '_link_') AND value_type != 'null' AND object_type != 'activity'
)
SELECT table_name, column_name, parent_table, count(*) AS referring, count(*) FILTER (p._link IS NULL) AS orphans,
       count(DISTINCT text) FILTER (p._link IS NULL) AS missing_parents
FROM referring
LEFT JOIN (SELECT DISTINCT object_type, _link FROM cells) p ON p.object_type = parent_table AND p._link = text
GROUP BY ALL
"""

TYPED_COLUMNS = f"""
WITH cells AS (
    SELECT f.*, value_type, text,
           CASE WHEN type = 'datetime' AND text[12:13] != '24'
                THEN try_cast(text[:10] || regexp_replace(text[11:], '[Z-].*', '') AS TIMESTAMP) END AS moment
    FROM ({FIELD_CATALOG}) f JOIN ({TYPED_VALUES}) ON object_type = table_name AND key = field
    WHERE value_type != 'null'
)
SELECT table_name, field,
       (row_number() OVER (PARTITION BY table_name ORDER BY field_order, field) - 1)::INT AS position,
       type, (SELECT count(*) FROM raw_objects WHERE object_type = table_name) AS row_count,
       IF(type = 'datetime', count(moment), count(*)) AS filled,
       sum(CASE WHEN type = 'number' THEN text::DOUBLE END) AS number_sum,
       min(moment) AS first_time, max(moment) AS last_time, schema_docs,
       CASE WHEN type = 'string' AND bool_and(value_type IN ('string', 'datetime'))
            THEN max(length(text)) END AS longest
FROM cells
GROUP BY table_name, field, field_order, type, schema_docs
"""

COLUMN_PROFILES = f"SELECT * EXCLUDE (schema_docs, longest) FROM ({TYPED_COLUMNS})"
