"""Reclaim storage from superseded and aborted refreshes in a process that runs refreshes repeatedly."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from aidloom.runtime.files import hadoop_path
from aidloom.runtime.session import map_concurrently
from aidloom.sinks.namespace import register_tables
from aidloom.sinks.store import Store


class CleanupResult(NamedTuple):
    """The folders that were ``removed``, and the unused ones ``left`` in place because other processes created them."""

    removed: list[str]
    left: list[str]


def clean_up_old_refreshes(
    spark: SparkSession, target: str, namespace: str | None = None
) -> CleanupResult:
    """Delete the table and export folders that this process created under ``target`` and that aren't published.

    A folder is deleted only if this process tracked its creation, never based on a directory listing or a manifest.
    A wrong target or a corrupt manifest therefore can't delete anyone else's files, and folders left by other
    processes are only reported.

    The ``namespace`` is first synced with the published tables and drops the previous release, so no registered name
    points to deleted files. As with any change to a store, no other job may write to it concurrently.
    """
    stores = [Store(spark, f"{target}/{name}") for name in ("tables", "exports")]
    if namespace and stores[0].number:
        register_tables(stores[0], namespace)

    def delete_folder(folder: str) -> bool:
        filesystem, path = hadoop_path(spark, folder)
        return filesystem.delete(path, True)

    result = CleanupResult([], [])
    for store in stores:
        unused_folders = sorted(store.made_here - store.folders)
        result.removed.extend(
            folder
            for folder, deleted in zip(
                unused_folders, map_concurrently(spark, delete_folder, unused_folders)
            )
            if deleted
        )
        store.made_here.difference_update(unused_folders)
        result.left.extend(store.superseded())
    return result
