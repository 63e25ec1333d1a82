"""Aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from aidloom.functions.sql import alias_exprs
from aidloom.runtime.sizing import LEAST_BYTES_PER_TASK, estimate_input_bytes


def summarise(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the key columns and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(expr, alias_exprs(aggregates)))


def measure(df: DataFrame, aggregates: Iterable[str]) -> Row:
    """Compute global aggregates. Input small enough for one task is coalesced to avoid a shuffle."""
    input_df = (
        df.coalesce(1) if estimate_input_bytes(df) <= LEAST_BYTES_PER_TASK else df
    )
    return input_df.selectExpr(*aggregates).first()
