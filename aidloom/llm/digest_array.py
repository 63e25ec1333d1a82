"""A string-to-payload lookup table, sorted by 64-bit xxhash key and stored in files that tasks memory-map.

Spark sorts the entries and range-partitions them into shards. A lookup touches only the pages its binary searches
visit, and all workers on a machine share those pages, so per-worker memory doesn't grow with the array.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from aidloom.llm.arrays import expand_segments
from aidloom.runtime.files import qualify_uri, open_folder

# Must match the seed of Spark's xxhash64, which generates the stored keys.
SEED = 42
ENTRIES_PER_SHARD = 1 << 20


@dataclass(frozen=True)
class DigestArray:
    """Shard ``files`` under ``uri``, ordered by their ``first_keys``. Keys are truncated to their top ``bits`` bits."""

    uri: str
    files: list[str]
    first_keys: list[int]
    bits: int

    def find(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array | None]:
        """Look up byte strings and return the indices of those found, with their payloads (None if nothing matches)."""
        encoded = texts.dictionary_encode()
        digests = np.array(
            [xxh64_intdigest(text, SEED) for text in encoded.dictionary.to_pylist()],
            np.uint64,
        )
        keys = digests.view(np.int64)[encoded.indices.to_numpy()] >> 64 - self.bits
        sort_order = np.argsort(keys)
        _, *probes_by_shard = np.split(
            sort_order, np.searchsorted(keys[sort_order], self.first_keys)
        )
        matches, payloads = [sort_order[:0]], []
        for file, probes in zip(self.files, probes_by_shard):
            if len(probes):
                shard = self._shard(file)
                starts, ends = (
                    shard["key"].to_numpy().searchsorted(keys[probes], side)
                    for side in ("left", "right")
                )
                probe_indices, offsets = expand_segments(ends - starts)
                probes, row_indices = (
                    probes[probe_indices],
                    starts[probe_indices] + offsets,
                )
                is_match = pc.equal(
                    shard["text"].take(row_indices), texts.take(probes)
                ).to_numpy(zero_copy_only=False)
                matches.append(probes[is_match])
                payloads.append(shard["payload"].take(row_indices[is_match]))
        positions = np.concatenate(matches)
        return positions, pa.concat_arrays(payloads) if len(positions) else None

    @cached_property
    def _mapped(self) -> dict[str, pa.RecordBatch]:
        return {}

    def _shard(self, file: str) -> pa.RecordBatch:
        if file not in self._mapped:
            self._mapped[file] = pa.ipc.open_file(
                pa.memory_map(_get_local_path(self.uri, file))
            ).get_batch(0)
        return self._mapped[file]


def write_digest_array(
    entries: DataFrame,
    folder: str,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    bits: int = 64,
) -> DigestArray:
    """Write rows with a unique ``text`` and a ``payload`` as shards. Lowering ``bits`` only adds key collisions.

    Each task attempt writes its own file, and only files from successful attempts are listed in the result.
    """
    uri = qualify_uri(entries.sparkSession, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            shard = pa.concat_batches(batch_list)
            file = f"{uuid.uuid4().hex}.arrow"
            filesystem, root = open_folder(uri)
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/{file}"
            ) as sink, pa.ipc.new_file(sink, shard.schema) as writer:
                writer.write_batch(shard)
            yield pa.record_batch({"first_key": shard["key"][:1], "file": [file]})

    keyed_df = entries.selectExpr(
        f"shiftright(xxhash64(text), {64 - bits}) AS key",
        "binary(text) AS text",
        "payload",
    )
    partitioned_df = keyed_df.repartitionByRange(
        max(1, math.ceil(entries.count() / entries_per_shard)), "key"
    )
    shards = sorted(
        partitioned_df.sortWithinPartitions("key")
        .mapInArrow(write_shard, "key BIGINT, file STRING")
        .collect()
    )
    return DigestArray(
        uri, [shard.file for shard in shards], [shard.key for shard in shards], bits
    )


def _get_local_path(uri: str, file: str) -> str:
    """Return a local path to memory-map. Each executor downloads a remote file once, to its SparkFiles directory."""
    filesystem, root = open_folder(uri)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        return f"{root}/{file}"
    local_path = os.path.abspath(os.path.join(SparkFiles.getRootDirectory(), file))
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        pyarrow.fs.copy_files(f"{root}/{file}", temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path
