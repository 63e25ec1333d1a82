"""Helpers for building small test DataFrames and inspecting their query plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidloom.runtime.sizing import create_local_df
from aidloom.sources.tables import SCHEMAS


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or an input table name; columns missing from dict rows are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    tuples = (
        tuple(map(row.get, struct.names)) if isinstance(row, dict) else row
        for row in rows
    )
    return create_local_df(spark, tuples, struct)


def get_query_plan(df: DataFrame) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)
