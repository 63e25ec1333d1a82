"""DuckDB reference SQL for the only query in `aidloom.queries.estimates` that has an exact result."""

FREQUENT_RECEIVERS = """
SELECT receiverorg_ref, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total
FROM aid_transactions
WHERE receiverorg_ref IS NOT NULL
GROUP BY receiverorg_ref
QUALIFY estimate * 200 >= total
"""
