"""DuckDB SQL that computes the final results of the queries in `aidloom.queries.streams`."""

from aidloom.queries.reports_sql import SPENDING_PARTS

DAILY_UPDATES = """
SELECT fetched_at::DATE AS day, split_part(path, '/', -2) AS prefix,
       count(*) FILTER (action = 'put') AS puts, count(*) FILTER (action = 'delete') AS deletes,
       count(*) FILTER (received_at - fetched_at > INTERVAL 1 HOUR) AS late, max(fetched_at) AS last_fetched
FROM (SELECT DISTINCT * FROM file_updates)
GROUP BY ALL
"""

MONTHLY_SPEND = f"""
SELECT strftime(transactiondate_isodate, '%Y-%m') AS month, recipientcountry_code, count(*) AS breakdown_rows,
       count(*) - count(value_usd) AS unconverted_rows, sum(value_usd) AS value_usd
FROM ({SPENDING_PARTS})
GROUP BY ALL
"""
