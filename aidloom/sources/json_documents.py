"""Read arbitrarily nested JSON documents as records, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions import lineage
from aidloom.functions.sql import literal, quote
from aidloom.kinds import RecordKind
from aidloom.runtime.session import case_sensitive


def read_json_records(
    spark: SparkSession, folder: str, kind: RecordKind, id_field: str
) -> DataFrame:
    """Read JSON Lines files as raw records of one kind, using the top-level field ``id_field`` as the record id.

    The schema is inferred from all documents, so it includes fields that appear in only one of them.
    """
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    with case_sensitive(spark):
        documents_df = spark.read.json(
            folder, mode="FAILFAST", recursiveFileLookup=True
        )
        if not documents_df.columns:
            documents_df = spark.read.json(
                folder, f"{quote(id_field)} BIGINT", recursiveFileLookup=True
            )
        return documents_df.selectExpr(
            f"{quote(id_field)} AS id",
            f"{literal(kind.name)} AS filetype",
            f"{lineage.prefix(path_expr)} AS prefix",
            f"{lineage.dataset(path_expr)} AS dataset",
            "struct(*) AS object",
        )
