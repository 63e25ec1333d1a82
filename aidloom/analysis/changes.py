"""Change detection between consecutive dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.operators.grouping import summarise
from aidloom.operators.updates import get_latest_updates
from aidloom.operators.written import scan_activity_headers
from aidloom.sources.dump import Dump

_COMPARISON_AGGREGATES = {
    "copies": "count_if({side})",
    "transactions": "sum(IF({side}, transactions, 0))",
    "updated": "max(IF({side}, updated, NULL))",
}


def dump_changes(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the activities that the updates add, remove or change, keyed by identifier.

    Moving an activity to another file does not count as a change. Each record is flagged with the dumps it belongs
    to, so a file present in both is parsed only once.
    """
    updated_paths = updates.selectExpr("path", "true AS touched").distinct()
    header_columns = ["identifier", "transactions", "updated"]
    existing = scan_activity_headers(Dump(files)).join(updated_paths, "path", "left")
    existing = existing.selectExpr(
        *header_columns, "true AS old", "touched IS NULL AS new"
    )
    incoming = scan_activity_headers(Dump(get_latest_updates(updates))).selectExpr(
        *header_columns, "false AS old", "true AS new"
    )
    comparison = summarise(
        existing.union(incoming),
        ["identifier"],
        **{
            f"{side}_{name}": sql.format(side=side)
            for name, sql in _COMPARISON_AGGREGATES.items()
            for side in ("old", "new")
        },
    )
    return comparison.where(
        " OR ".join(f"NOT old_{name} <=> new_{name}" for name in _COMPARISON_AGGREGATES)
    ).selectExpr(
        "identifier",
        "CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'changed' END AS change",
        "* EXCEPT (identifier)",
    )
