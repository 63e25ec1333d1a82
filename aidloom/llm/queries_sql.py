"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normal
WINDOW copies AS (PARTITION BY content)
"""

PAGE_VERDICTS = """
WITH rules(domain, beginning, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), addresses AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[strpos(url, '://') + 3:], '?', 1), '#', 1)
                ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT page_id, address[length(split_part(address, '/', 1)) + 1:] AS path,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM addresses
)
SELECT page_id, host, path, domain || beginning AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, beginning)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || beginning) DESC) = 1
"""
