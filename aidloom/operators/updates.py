"""Apply dataset upserts and deletes that may arrive late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from aidloom.operators.grouping import summarise
from aidloom.operators.skew import can_broadcast_keys

# Sort columns that determine the latest update for a path.
UPDATE_ORDER = "fetched_at, update_id"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each path, with null content for deletes.

    Map-side partial aggregation means that a frequently updated path is shuffled only once per task.
    """
    update_struct = f"struct({UPDATE_ORDER}, action, filetype, IF(action = 'delete', NULL, content) AS content)"
    return summarise(
        updates, ["path"], winner=f"max_by({update_struct}, struct({UPDATE_ORDER}))"
    ).select("path", "winner.*")


def apply_updates(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the latest updates into a table of files: a put upserts its path, and a delete removes it."""
    updated_paths = updates.select("path").distinct()
    unchanged_files = files.join(
        (
            broadcast(updated_paths)
            if can_broadcast_keys(updated_paths)
            else updated_paths
        ),
        "path",
        "left_anti",
    )
    return unchanged_files.unionByName(
        get_latest_updates(updates).where("action != 'delete'").select(files.columns)
    )
