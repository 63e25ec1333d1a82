"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/<version>``. A *release* commits its folders by adding one small
manifest, so readers never see partial results, an aborted run leaves nothing visible, and a table that a run no longer
produces is omitted from the manifest. No files are deleted here: `Store.superseded` lists the folders that a
retention job can remove.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from aidloom.functions.names import folder_name
from aidloom.functions.sql import quote, translate
from aidloom.runtime.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    copy_folders,
    create_text,
    find_last_glob_match,
    read_text,
    list_subfolders,
)
from aidloom.runtime.sizing import create_local_df

MANIFESTS_DIR = "manifests.d"
STREAMS_DIR = "streams.d"

# A table is compacted once it has accumulated more than this many upserts and deletes.
MAX_CHANGES = 32

# The name of the folder that a row was read from. Avoids `split_part`, which would compile a regex for every row.
_PARENT_FOLDER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)

_created_folders: dict[str, set[str]] = {}


def read_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    file_format: str,
    schema: str,
    **options: str | bool,
) -> DataFrame:
    """Read folders with distinct base names in one scan, adding each one's key in ``folders`` as ``table_name``."""
    if not folders:
        return create_local_df(spark, [], f"table_name STRING, {schema}")
    table_by_folder = {
        folder.rpartition("/")[2]: name for name, folder in folders.items()
    }
    table_name_expr = translate(_PARENT_FOLDER_EXPR, table_by_folder)
    df = spark.read.load(list(folders.values()), file_format, schema, **options)
    return df.selectExpr(f"{table_name_expr} AS table_name", "*")


class TableSnapshot:
    """A read-only view of the tables listed in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def number(self) -> int:
        """The release number, starting at 1, or 0 if nothing has been committed yet."""
        return self._manifest["number"]

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._manifest["tables"])

    @property
    def state(self) -> dict[str, Any]:
        """Metadata committed together with the tables, such as the next available record id."""
        return self._manifest["state"]

    @property
    def folders(self) -> set[str]:
        """All data folders referenced by this snapshot."""
        parts = (
            part
            for table in self._manifest["tables"].values()
            for part in table["parts"]
        )
        return {f"{self.root}/{part['folder']}" for part in parts}

    @property
    def made_here(self) -> set[str]:
        """The folders under the root that were created by the current process."""
        return _created_folders.setdefault(self.root, set())

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def parts(self, name: str) -> list[dict[str, Any]]:
        """Return a table's writes in order, each with a ``folder``, optional merge ``keys`` and ``deletes`` flag."""
        return self._manifest["tables"][name]["parts"]

    def is_compact(self, name: str) -> bool:
        """Return whether a table is a single folder that any Parquet reader can read directly."""
        return len(self.parts(name)) == 1

    def location(self, name: str) -> str:
        """Return the folder of a compacted table or an export."""
        if not self.is_compact(name):
            raise ValueError(
                f"Table {name} has been changed since it was written; compact it first"
            )
        return f"{self.root}/{self.parts(name)[0]['folder']}"

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, excluding those superseded by a later upsert or delete (merge-on-read)."""
        parts = self.parts(name)
        schema = self.schema(name)
        df = self._scan(schema, [part for part in parts if not part.get("deletes")])
        change_parts = [part for part in parts[1:] if "keys" in part]
        if not change_parts:
            return df
        merge_keys = [quote(key) for key in change_parts[0]["keys"]]
        version_expr = f"{_PARENT_FOLDER_EXPR} AS _version"
        changed_keys_df = (
            self._scan(schema, change_parts)
            .selectExpr(*merge_keys, version_expr)
            .alias("new")
        )
        join_condition = " AND ".join(
            [
                *(f"old.{key} <=> new.{key}" for key in merge_keys),
                "old._version < new._version",
            ]
        )
        return (
            df.selectExpr("*", version_expr)
            .alias("old")
            .join(changed_keys_df, expr(join_condition), "left_anti")
            .drop("_version")
        )

    def read_across(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read the same columns from several tables in one scan, adding ``table_name``. Missing columns are null."""
        return read_folders(
            self.spark, {name: self.location(name) for name in names}, "parquet", schema
        )

    def _scan(self, schema: StructType, parts: Sequence[dict[str, Any]]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part['folder']}" for part in parts)
        )


class Release(TableSnapshot):
    """A write transaction. Its changes are readable through it immediately, and by other readers after the commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        super().__init__(spark, root, manifest)
        self._lock = threading.Lock()
        self._writes = 0

    def _new_folder(self, name: str) -> str:
        """Allocate a version folder. Versions sort in write order and never collide with those of an aborted run."""
        with self._lock:
            self._writes += 1
            folder = f"{folder_name(name)}/{self.number:08d}-{self._writes:06d}-{uuid.uuid4().hex[:12]}"
        self.made_here.add(f"{self.root}/{folder}")
        return folder

    def _save(
        self, name: str, rows: DataFrame, keep: bool, **part_metadata: Any
    ) -> DataFrame:
        if keep and name in self:
            existing_dtypes = {
                (field.name, field.dataType.simpleString())
                for field in self.schema(name)
            }
            if incompatible_columns := [
                column
                for column, data_type in rows.dtypes
                if (column, data_type) not in existing_dtypes
            ]:
                raise ValueError(
                    f"Columns {incompatible_columns} don't fit the stored table {name}; replace it instead"
                )
        part = {"folder": self._new_folder(name), **part_metadata}
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.root}/{part['folder']}"
        )
        if keep and name in self:
            self._manifest["tables"][name]["parts"].append(part)
        else:
            self._manifest["tables"][name] = {
                "schema": rows.schema.toNullable().jsonValue(),
                "parts": [part],
            }
        if (
            sum(
                "keys" in existing_part
                for existing_part in self._manifest["tables"][name]["parts"]
            )
            > MAX_CHANGES
        ):
            self.compact(name)
        return self._scan(rows.schema, [part])

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table. Like `append` and `upsert`, this returns the written rows, read back from storage."""
        return self._save(name, rows, keep=False)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._save(name, rows, keep=True)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert rows, replacing existing rows with the same keys. Only the new rows are written."""
        return self._save(name, rows, keep=True, keys=list(keys))

    def delete(self, name: str, keys: DataFrame) -> None:
        """Logically delete the rows that match ``keys`` by writing tombstones."""
        if name in self:
            self._save(name, keys, keep=True, keys=keys.columns, deletes=True)

    def compact(self, name: str) -> None:
        """Rewrite a table's current rows into a single folder."""
        self.write(name, self.read(name))

    def reserve(self, name: str) -> str:
        """Allocate a new folder for files in any format, to be published as ``name``."""
        self._manifest["tables"][name] = {"parts": [{"folder": self._new_folder(name)}]}
        return self.location(name)

    def copy_from(self, source: TableSnapshot, names: Sequence[str]) -> None:
        """Import tables or exports from another store by copying their files."""
        copy_folders(
            self.spark, {source.location(name): self.reserve(name) for name in names}
        )
        for name in names:
            self._manifest["tables"][name] = {
                **source._manifest["tables"][name],
                **self._manifest["tables"][name],
            }

    def excerpt(self, table_name: str | None = None) -> dict[str, Any]:
        """Return the uncommitted manifest, or just its entry for ``table_name``, for a retry to `adopt`."""
        if table_name is None:
            return self._manifest
        return {
            "tables": (
                {table_name: self._manifest["tables"][table_name]}
                if table_name in self
                else {}
            ),
            "state": {},
        }

    def adopt(self, partial_manifest: Mapping[str, Any]) -> None:
        """Merge the tables and state from a previous attempt at this release into the manifest."""
        for section in ("tables", "state"):
            self._manifest[section].update(partial_manifest[section])

    def withdraw(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self._manifest["tables"].pop(name, None)


class Store(TableSnapshot):
    """The committed tables under ``root``, which may be any Hadoop URI. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root.rstrip("/"), {"number": 0, "tables": {}, "state": {}}
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        if manifest_path := find_last_glob_match(
            self.spark, f"{self.root}/{MANIFESTS_DIR}/*.json"
        ):
            self._manifest = json.loads(read_text(self.spark, manifest_path))

    def update(self) -> AbstractContextManager[Release]:
        """Start a release from the current tables. It is committed when the context exits without an error."""
        self.refresh()
        return self._release(copy.deepcopy(self._manifest))

    def replace(self) -> AbstractContextManager[Release]:
        """Like `update`, but start from an empty manifest."""
        self.refresh()
        return self._release({"tables": {}, "state": {}})

    @contextmanager
    def _release(self, manifest: dict[str, Any]) -> Iterator[Release]:
        manifest["number"] = self.number + 1
        yield Release(self.spark, self.root, manifest)
        create_text(
            self.spark,
            f"{self.root}/{MANIFESTS_DIR}/{manifest['number']:08d}.json",
            json.dumps(manifest),
        )
        self._manifest = manifest

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this store."""
        return f"{self.root}/{STREAMS_DIR}/{stream_name}"

    def superseded(self) -> list[str]:
        """List the folders from previous or aborted runs that no current table references."""
        if not self.number:
            return []
        version_folders = {
            f"{self.root}/{table}/{version}"
            for table in list_subfolders(self.spark, self.root)
            if table == folder_name(table)
            for version in list_subfolders(self.spark, f"{self.root}/{table}")
            if version[:8].isdigit() and int(version[:8]) <= self.number
        }
        return sorted(version_folders - self.folders)
