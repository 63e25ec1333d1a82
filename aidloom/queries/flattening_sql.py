"""DuckDB reference SQL for the single-table queries in `aidloom.queries.flattening`."""

from aidloom.queries.reports_sql import list_items

FLAT_TRANSACTIONS = f"""
SELECT _link, item."@ref" AS ref, item."@humanitarian" AS humanitarian,
       item."transaction-type"."@code" AS transactiontype_code,
       item."transaction-date"."@iso-date" AS transactiondate_isodate,
       item.value."$" AS value, item.value."@currency" AS value_currency, item.value."@value-date" AS value_valuedate,
       item."provider-org"."@ref" AS providerorg_ref,
       item."provider-org"."@provider-activity-id" AS providerorg_provideractivityid,
       item."receiver-org"."@ref" AS receiverorg_ref,
       item."receiver-org"."@receiver-activity-id" AS receiverorg_receiveractivityid,
       item."recipient-country"."@code" AS recipientcountry_code,
       item."recipient-region"."@code" AS recipientregion_code,
       item."recipient-region"."@vocabulary" AS recipientregion_vocabulary, item."flow-type"."@code" AS flowtype_code
FROM ({list_items("activity", "transaction")})
WHERE item IS NULL
   OR len([name FOR name IN json_keys(to_json(item))
           IF name NOT IN ('sector', 'aid-type') AND json_type(to_json(item), '/' || name) != 'NULL']) > 0
"""
