"""Write named files from ordered chunks, splitting large files across tasks to avoid skew.

A running total assigns each chunk of a large file its byte offset, and the byte ranges are written in parallel. On a
mounted file system, all tasks write to one hidden temporary file, which is then renamed. Other file systems don't
support random writes, so each range is written as a part file and the parts are concatenated in order. Task retries
are idempotent: they write the same bytes to the same location.
"""

from __future__ import annotations

import hashlib
import os
import shutil
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import chain, groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aidloom.operators.grouping import summarise
from aidloom.operators.skew import with_running_totals
from aidloom.runtime.files import (
    COPY_BUFFER_BYTES,
    qualify_uri,
    new_file,
    open_folder,
    safe_join_path,
    write_files,
)
from aidloom.runtime.scratch import stage, stage_and_observe, temporary_folder
from aidloom.runtime.sizing import compute_task_count

LEAST_BYTES_PER_TASK = 1 << 20
MOST_BYTES_PER_TASK = 512 << 20
MOUNTED_SCHEME = "file:"


class _WriteTarget(NamedTuple):
    """URIs of the output folder and the part file folder. No part files are needed when writing ``in_place``."""

    folder: str
    parts: str
    in_place: bool

    def open_range(self, path: str, offset: int) -> AbstractContextManager[BinaryIO]:
        if not self.in_place:
            filesystem, root = open_folder(self.parts)
            return new_file(filesystem, f"{root}/{_hash_path(path)}-{offset}")
        temp_path = self._draft(path)
        os.makedirs(os.path.dirname(temp_path), exist_ok=True)
        stream = open(
            os.open(temp_path, os.O_WRONLY | os.O_CREAT | os.O_DSYNC, 0o666),
            "wb",
            COPY_BUFFER_BYTES,
        )
        stream.seek(offset)
        return stream

    def finish(self, path: str, offsets: list[int]) -> None:
        (filesystem, root), (part_filesystem, part_root) = open_folder(
            self.folder
        ), open_folder(self.parts)
        if not self.in_place:
            with new_file(filesystem, safe_join_path(root, path)) as output_stream:
                for offset in offsets:
                    with part_filesystem.open_input_stream(
                        f"{part_root}/{_hash_path(path)}-{offset}"
                    ) as part_stream:
                        shutil.copyfileobj(
                            part_stream, output_stream, COPY_BUFFER_BYTES
                        )
        elif not os.path.exists(safe_join_path(root, path)):
            os.replace(self._draft(path), safe_join_path(root, path))

    def _draft(self, path: str) -> str:
        return f"{os.path.dirname(safe_join_path(open_folder(self.folder)[1], path))}/.{_hash_path(path)}.draft"


def write_ordered_files(pieces: DataFrame, folder: str, index: str) -> int:
    """Write the ``content`` of each ``path`` ordered by ``place``, and return the number of ranges in large files.

    ``folder`` must be new. The ``index`` table is written last, with one row per file: its size in ``bytes`` and the
    remaining columns, which must be constant within a file. ``pieces`` is scanned several times, so materialize it.
    """
    spark = pieces.sparkSession
    file_columns = [name for name in pieces.columns if name not in ("place", "content")]
    with temporary_folder(spark, "parts") as scratch_dir:
        sizes_df = summarise(pieces, file_columns, bytes="sum(octet_length(content))")
        metrics_expr = "struct(coalesce(sum(bytes), 0), coalesce(max(bytes), 0))"
        files_df, (total_bytes, max_file_bytes) = stage_and_observe(
            sizes_df, "files", metrics_expr, scratch_dir
        )
        num_tasks = compute_task_count(
            spark, total_bytes, LEAST_BYTES_PER_TASK, MOST_BYTES_PER_TASK
        )
        range_bytes = max(LEAST_BYTES_PER_TASK, total_bytes // (2 * num_tasks))
        # At most two files per task can exceed this size, which bounds the broadcast.
        large_paths_df = broadcast(
            files_df.where(f"bytes > {range_bytes}").select("path")
        )
        chunks_df = pieces.selectExpr("path", "place", "binary(content) AS content")
        small_files_df = (
            chunks_df.join(large_paths_df, "path", "left_anti")
            if max_file_bytes > range_bytes
            else chunks_df
        )
        write_files(
            small_files_df.repartition(num_tasks, "path")
            .sortWithinPartitions("path", "place")
            .drop("place"),
            folder,
        )
        num_ranges = 0
        if max_file_bytes > range_bytes:
            uri = qualify_uri(spark, folder)
            target = _WriteTarget(
                uri, qualify_uri(spark, scratch_dir), uri.startswith(MOUNTED_SCHEME)
            )
            large_files_df = stage(
                chunks_df.join(large_paths_df, "path", "left_semi"),
                "pieces",
                scratch_dir,
            )
            num_ranges = _write_ranges(
                large_files_df, target, range_bytes, num_tasks, scratch_dir
            )
        files_df.write.parquet(index)
    return num_ranges


def _write_ranges(
    pieces: DataFrame,
    target: _WriteTarget,
    range_bytes: int,
    num_tasks: int,
    scratch_dir: str,
) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (path, _), range_rows in groupby(
            rows, key=lambda row: (row["path"], row["offset"] // range_bytes)
        ):
            first_row = next(range_rows)
            with target.open_range(path, first_row["offset"]) as stream:
                for row in chain([first_row], range_rows):
                    stream.write(row["content"])
            yield pa.record_batch({"path": [path], "offset": [first_row["offset"]]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                target.finish(row["path"], row["offsets"])
            yield batch.select(["path"])

    offsets_df = with_running_totals(
        pieces, ["path"], ["place"], {"end": "length(content)"}
    )
    offsets_df = offsets_df.selectExpr(
        "path", "end - length(content) AS offset", "content"
    )
    partitioned_df = offsets_df.repartitionById(
        num_tasks,
        expr(f"int(pmod(hash(path) + offset DIV {range_bytes}, {num_tasks}))"),
    )
    written_df = partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        write_partition, "path STRING, offset BIGINT"
    )
    ranges_df, num_ranges = stage_and_observe(
        written_df, "ranges", "count(*)", scratch_dir
    )
    files_df = summarise(
        ranges_df.repartition(num_tasks, "path"),
        ["path"],
        offsets="sort_array(collect_list(offset))",
    )
    files_df.mapInArrow(commit_files, "path STRING").write.format("noop").mode(
        "append"
    ).save()
    return num_ranges


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()
