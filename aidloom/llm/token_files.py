"""Read and write token ids in a compact binary format.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte. Ranks are encoded as in
Lemire, Kurz and Rupp, "Stream VByte" (2018): one to four bytes each, with the lengths of each group of four packed into
a control byte that is stored separately. Directory layout:

    ranks.json      the token id for each rank
    part-*.svb      blocks of documents, sorted by ascending ``doc_id`` within and across parts
    index/          Parquet: the ``file``, ``documents`` and ``tokens`` of each ``part``; unlisted files are ignored

Block layout (little-endian): ``SVB1``; the document, control byte and data byte counts (8 bytes each); the documents'
ids (8 bytes each), token counts (4) and null-id flags (1); control bytes; data bytes.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from aidloom.llm.arrays import lengths_to_offsets
from aidloom.llm.batches import broadcast_cached, iter_text_batches
from aidloom.llm.documents import TEXT_BYTES
from aidloom.llm.tokens import ID_TYPE, Tokenizer, encode_ids_column
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import with_running_totals
from aidloom.runtime.files import (
    create_text,
    exists,
    qualify_uri,
    open_folder,
    read_text,
)
from aidloom.runtime.scratch import SHUFFLE_CLEANUP_SETTING, temporary_folder
from aidloom.runtime.session import switched_on
from aidloom.runtime.sizing import MAX_TASKS, tasks_by_size

MAGIC = b"SVB1"
HEADER_FORMAT = "<4sQQQ"
INDEX_SCHEMA = "part BIGINT, file STRING, documents BIGINT, tokens BIGINT"

BlockSource = Callable[[Iterator[pa.RecordBatch]], Iterator["Block"]]

_CODE_SHIFTS = 2 * np.arange(4, dtype=np.uint8)
# For each control byte, a mask of which of the 16 bytes of its four 32-bit values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CODE_SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes, zero-padding to a multiple of four values."""
    values = np.pad(ranks.astype(ID_TYPE, copy=False), (0, -len(ranks) % 4))
    codes = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.bitwise_or.reduce(
        [codes[lane::4] << shift for lane, shift in enumerate(_CODE_SHIFTS)]
    )
    return control, values.view(np.uint8).take(_stored_byte_indices(control))


def decode_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four values per control byte, using a lookup table to position each data byte."""
    values = np.zeros(4 * len(control), ID_TYPE)
    values.view(np.uint8)[_stored_byte_indices(control)] = data
    return values


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


class Block(NamedTuple):
    """The concatenated token ids or ranks of a batch of documents, with each document's offsets."""

    doc_ids: pa.Array
    values: np.ndarray
    bounds: np.ndarray


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new folder with one file per ``doc_id`` range.

    Texts are sorted and tokenized once, into staging files. Token frequencies are counted from those files, and each
    is then re-encoded by rank. Every task attempt writes its own file and the index lists only successful attempts, so
    the write tolerates executor loss.

    A null or empty text is stored as just the end id, and long texts are not truncated. Duplicate rows are kept, rows
    with the same ``doc_id`` are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    get_tokenizer = broadcast_cached(spark, Tokenizer(tokenizer_file))
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT_BYTES} AS text",
        f"xxhash64({TEXT_BYTES}) AS tie",
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch, texts in iter_text_batches(batches):
            yield Block(batch["doc_id"], *get_tokenizer().encode(texts, end_id))

    with temporary_folder(spark, "drafts") as staging_dir, switched_on(
        spark, SHUFFLE_CLEANUP_SETTING
    ):
        _write_partitions(
            _range_partition_texts(texts_df), tokenize_batches, staging_dir
        )
        files_df = _repartition_by_file(_read_index(spark, staging_dir))
        read_staged_blocks = partial(
            _read_indexed_blocks, qualify_uri(spark, staging_dir)
        )
        ranked_ids = _collect_ids_by_frequency(files_df, read_staged_blocks)
        create_text(spark, f"{folder}/ranks.json", json.dumps(ranked_ids))
        id_to_rank = np.zeros(max(ranked_ids, default=0) + 1, ID_TYPE)
        id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

        def map_ids_to_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            return (
                block._replace(values=id_to_rank.take(block.values))
                for block in read_staged_blocks(batches)
            )

        _write_partitions(files_df, map_ids_to_ranks, folder)


def _range_partition_texts(texts_df: DataFrame) -> DataFrame:
    """Range-partition and sort the texts, exceeding the session's shuffle partitions if their known size needs it."""
    sort_cols = [texts_df.doc_id.asc_nulls_last(), texts_df.tie]
    num_tasks = tasks_by_size(texts_df)
    needs_more_partitions = (
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        < num_tasks
        < MAX_TASKS
    )
    partitioned_df = (
        texts_df.repartitionByRange(num_tasks, *sort_cols)
        if needs_more_partitions
        else texts_df.repartitionByRange(*sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and ``ids`` (see `encode_ids_column`)."""
    index_df = _read_index(spark, folder)
    offsets_df = with_running_totals(
        index_df.selectExpr("*", "0 AS corpus"),
        ["corpus"],
        ["part"],
        {"through": "tokens"},
    )
    rank_to_id = np.array(json.loads(read_text(spark, f"{folder}/ranks.json")), ID_TYPE)
    uri = qualify_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["through"] - entry["tokens"]
            for doc_ids, ranks, offsets in read_blocks(uri, entry["file"]):
                ids = encode_ids_column(rank_to_id.take(ranks), offsets)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": ids}
                )
                start += len(ranks)
            if start != entry["through"]:
                raise ValueError(
                    f"{entry['file']} doesn't hold the {entry['tokens']} ids that the index lists"
                )

    return _repartition_by_file(offsets_df).mapInArrow(
        read_parts, "doc_id BIGINT, start BIGINT, ids BINARY"
    )


def read_blocks(uri: str, file: str) -> Iterator[Block]:
    """Stream the blocks of one file in the folder at ``uri``. Does not require Spark."""
    filesystem, root = open_folder(uri)
    with filesystem.open_input_stream(f"{root}/{file}") as stream:

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        while header := stream.read(struct.calcsize(HEADER_FORMAT)):
            magic, num_docs, num_control_bytes, num_data_bytes = struct.unpack(
                HEADER_FORMAT, header
            )
            if magic != MAGIC:
                raise ValueError(f"{file} doesn't hold token ids")
            doc_ids, offsets, is_null = (
                read_array(num_docs, "<i8"),
                lengths_to_offsets(read_array(num_docs, "<u4")),
                read_array(num_docs, "?"),
            )
            values = decode_ranks(
                read_array(num_control_bytes, "u1"), read_array(num_data_bytes, "u1")
            )
            yield Block(pa.array(doc_ids, mask=is_null), values[: offsets[-1]], offsets)


def _write_block(stream: pa.NativeFile, block: Block) -> None:
    control, data = encode_ranks(block.values)
    doc_ids = block.doc_ids.fill_null(0).to_numpy()
    is_null = block.doc_ids.is_null().to_numpy(zero_copy_only=False)
    stream.write(
        struct.pack(HEADER_FORMAT, MAGIC, len(doc_ids), len(control), len(data))
    )
    for values in (
        doc_ids.astype("<i8"),
        np.diff(block.bounds).astype("<u4"),
        is_null,
        control,
        data,
    ):
        stream.write(values.tobytes())


def _write_partitions(df: DataFrame, block_source: BlockSource, folder: str) -> None:
    """Write each partition's blocks to one file in an existing folder, then write the index."""
    uri = qualify_uri(df.sparkSession, folder)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = block_source(batches)
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        entry = {
            "part": partition_id,
            "file": f"part-{partition_id:06d}-{uuid.uuid4().hex}.svb",
            "documents": 0,
            "tokens": 0,
        }
        filesystem, root = open_folder(uri)
        with filesystem.open_output_stream(f"{root}/{entry['file']}") as stream:
            for block in chain([first_block], blocks):
                _write_block(stream, block)
                entry["documents"] += len(block.doc_ids)
                entry["tokens"] += len(block.values)
        yield pa.RecordBatch.from_pylist([entry])

    df.mapInArrow(write_part, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _repartition_by_file(index_df: DataFrame) -> DataFrame:
    return index_df.repartitionById(
        1 + (index_df.selectExpr("max(part)").first()[0] or 0),
        index_df.part.cast("int"),
    )


def _read_indexed_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    return (
        block
        for batch in batches
        for file in batch["file"].to_pylist()
        for block in read_blocks(uri, file)
    )


def _collect_ids_by_frequency(
    files_df: DataFrame, block_source: BlockSource
) -> list[int]:
    """Return the distinct token ids, most frequent first. The collected result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_source(batches):
            frequencies = np.bincount(block.values)
            yield pa.record_batch(
                {
                    "id": np.flatnonzero(frequencies),
                    "uses": frequencies[frequencies > 0],
                }
            )

    counts = summarise(
        files_df.mapInArrow(count_tokens, "id BIGINT, uses BIGINT"),
        ["id"],
        uses="sum(uses)",
    ).collect()
    return [row.id for row in sorted(counts, key=lambda row: (-row.uses, row.id))]
