"""File utilities for shared storage: small text file I/O on the driver, and bulk writes and copies on executors."""

from __future__ import annotations

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import chain, groupby
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from aidloom.runtime.sizing import (
    create_local_df,
    ensure_min_parallelism,
    compute_task_count,
)

COPY_BUFFER_BYTES = 8 << 20
ENTRIES_PER_TASK = 200

# Writer options that skip the _SUCCESS marker, for output whose completeness is guaranteed by a manifest
# or by the job that reads it next.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, so that it resolves identically on every node."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as expected by `open_folder`."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path, in name order, that matches a glob pattern, or None if there is no match."""
    filesystem, path = hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    filesystem, path = hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in filesystem.listStatus(path)
        if status.isDirectory()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 text file."""
    filesystem, path = hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 text file. Raise `FileExistsError` if it already exists."""
    filesystem, path = hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(location)


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_uri`, for use inside tasks."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def safe_join_path(folder: str, relative_path: str) -> str:
    """Join an untrusted relative path to a folder, rejecting absolute paths and path traversal."""
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"Path leads outside its folder: {relative_path!r}")
    return f"{folder}/{relative_path}"


@contextmanager
def new_file(filesystem: pyarrow.fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed or retried task never leaves a partial target file."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_files(
    chunks_df: DataFrame, folder: str, index_path: str | None = None
) -> DataFrame | None:
    """Write ``content`` to ``path`` in a new folder, concatenating consecutive rows with the same path into one file.

    Spark's built-in writers generate their own file names, whereas dump files are looked up by name. No file is
    written for null content. If ``index_path`` is given, write and return a Parquet table there with one row per
    path, containing the remaining columns and the file size in ``bytes``.
    """
    if exists(chunks_df.sparkSession, folder):
        raise FileExistsError(folder)
    uri = qualify_uri(chunks_df.sparkSession, folder)
    index_schema = (
        chunks_df.drop("content")
        .selectExpr("*", "CAST(NULL AS BIGINT) AS bytes")
        .schema
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        if (first_batch := next(batches, None)) is None:
            return
        entries = []
        rows = (
            row for batch in chain([first_batch], batches) for row in batch.to_pylist()
        )
        for path, group in groupby(rows, key=lambda row: row["path"]):
            entries.append(entry := next(group) | {"bytes": 0})
            if (content := entry.pop("content")) is not None:
                with new_file(filesystem, safe_join_path(root, path)) as stream:
                    chunks = chain([content], (row["content"] for row in group))
                    entry["bytes"] = sum(
                        stream.write(_as_bytes(chunk)) for chunk in chunks
                    )
        schema = first_batch.drop_columns("content").schema.append(
            pa.field("bytes", pa.int64())
        )
        yield pa.RecordBatch.from_pylist(entries, schema)

    writer = chunks_df.mapInArrow(write_partition, index_schema).write
    if not index_path:
        return writer.format("noop").mode("append").save()
    writer.parquet(index_path)
    return chunks_df.sparkSession.read.schema(index_schema).parquet(index_path)


def _as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and size in ``bytes`` of every non-hidden file under a folder.

    The driver lists only the top-level entries. The recursive listing runs on executors.
    """
    uri = qualify_uri(spark, folder)
    filesystem, root = open_folder(uri)
    entries = filesystem.get_file_info(pyarrow.fs.FileSelector(root))
    return _list_files_recursively(
        spark, [(uri, None, entry.base_name) for entry in entries]
    ).select("path", "bytes")


def with_file_status(files_df: DataFrame, folder: str) -> DataFrame:
    """Add the size in ``bytes`` and ``modified`` time of each ``path`` in a folder. Both are 0 for missing files."""
    uri = qualify_uri(files_df.sparkSession, folder)
    paths_df = files_df.drop("bytes")

    def add_file_status(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [safe_join_path(root, path) for path in batch["path"].to_pylist()]
            )
            batch = batch.append_column(
                "bytes", pa.array([info.size or 0 for info in file_infos], pa.int64())
            )
            yield batch.append_column(
                "modified",
                pa.array([info.mtime_ns or 0 for info in file_infos], pa.int64()),
            )

    return ensure_min_parallelism(paths_df).mapInArrow(
        add_file_status,
        paths_df.selectExpr("*", "0L AS bytes", "0L AS modified").schema.toNullable(),
    )


def copy_folders(spark: SparkSession, source_to_target: Mapping[str, str]) -> None:
    """Copy each source folder to its target folder, byte for byte, in one distributed job."""
    entries = [
        (qualify_uri(spark, source), qualify_uri(spark, target), "")
        for source, target in source_to_target.items()
    ]
    files_df = _list_files_recursively(spark, entries).repartition(
        spark.sparkContext.defaultParallelism
    )
    files_df.mapInArrow(_copy_files, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _list_files_recursively(
    spark: SparkSession, entries: Sequence[tuple[str, str | None, str]]
) -> DataFrame:
    """Return one row per non-hidden file at or under each ``path`` of a ``source`` folder."""

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                filesystem, root = open_folder(entry["source"])
                file_infos = [
                    entry_info := filesystem.get_file_info(
                        f"{root}/{entry['path']}".rstrip("/")
                    )
                ]
                if not entry_info.is_file:
                    file_infos = filesystem.get_file_info(
                        pyarrow.fs.FileSelector(entry_info.path, recursive=True)
                    )
                files = (
                    info
                    for info in file_infos
                    if info.is_file and not info.base_name.startswith(".")
                )
                rows = [
                    entry
                    | {"path": posixpath.relpath(info.path, root), "bytes": info.size}
                    for info in files
                ]
                yield pa.RecordBatch.from_pylist(
                    rows, batch.schema.append(pa.field("bytes", pa.int64()))
                )

    schema = "source STRING, target STRING, path STRING"
    num_tasks = compute_task_count(
        spark, len(entries), ENTRIES_PER_TASK, ENTRIES_PER_TASK
    )
    return (
        create_local_df(spark, entries, schema)
        .coalesce(num_tasks)
        .mapInArrow(list_partition_files, f"{schema}, bytes BIGINT")
    )


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_folder_cached = cache(open_folder)
    for batch in batches:
        for row in batch.to_pylist():
            source_fs, source_root = open_folder_cached(row["source"])
            target_fs, target_root = open_folder_cached(row["target"])
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{row['path']}", compression=None
                ) as input_stream,
                new_file(target_fs, f"{target_root}/{row['path']}") as output_stream,
            ):
                shutil.copyfileobj(input_stream, output_stream, COPY_BUFFER_BYTES)
        yield batch
