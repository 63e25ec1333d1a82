"""Helpers for passing text to NumPy in size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from aidloom.llm.arrays import runs
from aidloom.runtime.session import session_settings

Value = TypeVar("Value")

BATCH_BYTES = 1 << 20


class TextBuffer(NamedTuple):
    """Byte strings in one contiguous buffer, where string ``n`` is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """Length of each string in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Convert the buffer to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


def slices(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total length, excluding each slice's first element, is below ``max_size``."""
    starts, _ = runs(np.cumsum(lengths, dtype=np.int64) // max_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lengths)])
    )


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
    batch_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield batches with about ``batch_bytes`` bytes of ``column``, each paired with that column's `TextBuffer`."""
    for batch in batches:
        for chunk in slices(byte_lengths(batch[column]), batch_bytes):
            yield batch[chunk], TextBuffer.of(batch[column][chunk])


def map_texts(
    func: Callable[[TextBuffer], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of about ``batch_bytes`` bytes."""

    def map_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(TextBuffer.of(column[chunk]))
                for chunk in slices(byte_lengths(column), batch_bytes)
            ]
        )

    return arrow_udf(map_batch, return_type)(col("text").cast("binary"))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size, since both the JVM and Python retain the memory of their largest batch."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES)}
    )


def broadcast_cached(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size and return a getter for it.

    Each worker deserializes the object once and reuses it, including its caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    return get_value
