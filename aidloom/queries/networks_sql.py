"""DuckDB SQL equivalents of the queries in `aidloom.queries.networks`."""

from aidloom.queries.reports_sql import RECORD_PAYMENTS, list_items

_NODES = """
SELECT DISTINCT object."aid-identifier" AS identifier, prefix FROM raw_records
WHERE filetype = 'activity' AND identifier IS NOT NULL
"""

_RELATIONS = f"""
SELECT identifier, item."@ref" AS other, item."@type" AS type
FROM ({list_items("activity", "related-activity")})
WHERE other != identifier AND other IN (SELECT identifier FROM ({_NODES}))
"""

ACTIVITY_HIERARCHY = f"""
WITH RECURSIVE parents AS (
    SELECT identifier, min(other) AS parent
    FROM ({_NODES}) LEFT JOIN (FROM ({_RELATIONS}) WHERE type = '1') USING (identifier)
    GROUP BY identifier
), reached AS (
    SELECT identifier, identifier AS root, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.identifier, root, depth + 1 FROM reached r JOIN parents p ON p.parent = r.identifier
)
SELECT identifier, parent, root, depth FROM parents LEFT JOIN reached USING (identifier)
"""

PROGRAMME_TOTALS = f"""
WITH RECURSIVE nodes AS (
    SELECT identifier, parent, coalesce(sum(usd), 0) AS own_usd
    FROM ({ACTIVITY_HIERARCHY}) LEFT JOIN ({RECORD_PAYMENTS}) USING (identifier)
    WHERE root IS NOT NULL
    GROUP BY ALL
), upwards AS (
    SELECT identifier, own_usd AS usd FROM nodes
    UNION ALL
    SELECT parent, usd FROM upwards JOIN nodes USING (identifier) WHERE parent IS NOT NULL
)
SELECT identifier, count(*) - 1 AS descendants, own_usd, sum(usd) AS total_usd
FROM nodes JOIN upwards USING (identifier)
GROUP BY ALL
"""

RELATED_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT identifier, other FROM ({_RELATIONS}) UNION SELECT other, identifier FROM ({_RELATIONS})
), reached AS (
    SELECT identifier, identifier AS start FROM ({_NODES})
    UNION
    SELECT other, start FROM reached JOIN links USING (identifier) WHERE start < other
), members AS (
    SELECT identifier, min(start) AS group_id FROM reached GROUP BY identifier
), sizes AS (
    SELECT group_id, count(DISTINCT identifier) AS group_size, count(DISTINCT prefix) AS publishers
    FROM members JOIN ({_NODES}) USING (identifier)
    GROUP BY group_id
)
SELECT identifier, group_id, group_size, publishers FROM members JOIN sizes USING (group_id)
"""

ORGANISATION_DIRECTORY = """
WITH mentions AS (
    SELECT id, prefix, kind, ref, role, [n."$" FOR n IN narrative IF n."$" != ''][1] AS name
    FROM (
        SELECT id, prefix, 'participating' AS kind, e."@ref" AS ref, e."@role" AS role, e.narrative
        FROM (SELECT id, prefix, unnest(object."participating-org") AS e FROM raw_records)
        UNION ALL SELECT id, prefix, 'reporting', e."@ref", NULL, e.narrative
        FROM (SELECT id, prefix, object."reporting-org" AS e FROM raw_records)
        UNION ALL SELECT id, prefix, 'providing', e."provider-org"."@ref", NULL, e."provider-org".narrative
        FROM (SELECT id, prefix, unnest(object."transaction") AS e FROM raw_records)
        UNION ALL SELECT id, prefix, 'receiving', e."receiver-org"."@ref", NULL, e."receiver-org".narrative
        FROM (SELECT id, prefix, unnest(object."transaction") AS e FROM raw_records)
        UNION ALL SELECT id, prefix, 'receiving', e."recipient-org"."@ref", NULL, e."recipient-org".narrative
        FROM (SELECT id, prefix, unnest(object."recipient-org-budget") AS e FROM raw_records)
    )
    WHERE ref != ''
)
SELECT ref, first(name ORDER BY name IS NULL, uses DESC, name) AS name, count(DISTINCT name) AS names,
       count(*) FILTER (kind = 'reporting') AS reporting, count(*) FILTER (kind = 'participating') AS participating,
       count(*) FILTER (kind = 'providing') AS providing, count(*) FILTER (kind = 'receiving') AS receiving,
       coalesce(string_agg(DISTINCT role, ',' ORDER BY role), '') AS roles,
       count(DISTINCT id) AS records, count(DISTINCT prefix) AS publishers,
       EXISTS (FROM raw_records WHERE filetype = 'organisation' AND object."organisation-identifier" = ref)
           AS has_record
FROM (SELECT *, count(*) OVER (PARTITION BY ref, name) AS uses FROM mentions)
GROUP BY ref
"""
