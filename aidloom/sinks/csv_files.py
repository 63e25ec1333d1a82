"""Lossless compressed CSV that preserves whitespace, line breaks, leading zeros, and nulls versus empty strings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from aidloom.functions.sql import literal, alias_exprs, quote
from aidloom.runtime.files import NO_SUCCESS_MARKER_OPTIONS
from aidloom.runtime.sizing import ensure_min_parallelism

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_csv_read_options() -> dict[str, str | bool]:
    """Return reader options that parse only unquoted empty fields as null."""
    # Spark also reads any field equal to nullValue as null, so use a sentinel that won't occur in the data.
    return {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write gzipped part files, each with a header. Arrays become JSON and timestamps ``YYYY-MM-DD hh:mm:ss``."""
    string_exprs = {field.name: to_text_expr(field) for field in df.schema}
    writer = (
        ensure_min_parallelism(df)
        .selectExpr(*alias_exprs(string_exprs))
        .write.options(**NO_SUCCESS_MARKER_OPTIONS)
    )
    writer.csv(folder, compression="gzip", lineSep="\n", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export and restore the column types given in ``schema``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        folder, string_schema, multiLine=True, lineSep="\n", **get_csv_read_options()
    )
    return raw_df.selectExpr(
        *alias_exprs({field.name: _from_text_expr(field) for field in schema})
    )


def to_text_expr(field: StructField) -> str:
    """Return a SQL expression that serializes a column to a string for export."""
    quoted_name = quote(field.name)
    return (
        f"to_json({quoted_name})"
        if isinstance(field.dataType, ArrayType)
        else f"CAST({quoted_name} AS STRING)"
    )


def _from_text_expr(field: StructField) -> str:
    quoted_name = quote(field.name)
    target_type = field.dataType.simpleString()
    if isinstance(field.dataType, ArrayType):
        return f"from_json({quoted_name}, {literal(target_type)})"
    return f"CAST({quoted_name} AS {target_type})"
