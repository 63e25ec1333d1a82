"""The Parquet input tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_files": "path STRING, filetype STRING, content STRING",
    "extension_files": "path STRING, filetype STRING, content STRING",
    "file_updates": """
        update_id BIGINT, path STRING, filetype STRING, action STRING,
        fetched_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, content STRING""",
    "side_files": "path STRING, content STRING",
    "schema_nodes": """
        node STRING, filetype STRING, parent STRING, name STRING, seq INT, value_type STRING,
        required BOOLEAN, repeats BOOLEAN, legacy STRING, docs STRING""",
    "exchange_rates": """
        date STRING, rate DOUBLE, currency STRING, frequency STRING, source STRING,
        country_code STRING, country STRING""",
    "raw_objects": """
        id BIGINT, object_key STRING, parent_keys STRING, object_type STRING, object STRING, filetype STRING""",
    "activities": """
        _link_activity STRING, dataset STRING, prefix STRING, aididentifier STRING, reportingorg_ref STRING,
        defaultcurrency STRING, lastupdateddatetime TIMESTAMP_NTZ, title_narrative STRING, activitystatus_code STRING,
        plannedstart TIMESTAMP_NTZ, actualstart TIMESTAMP_NTZ, plannedend TIMESTAMP_NTZ, actualend TIMESTAMP_NTZ""",
    "aid_transactions": """
        _link STRING, _link_activity STRING, dataset STRING, prefix STRING, aididentifier STRING,
        reportingorg_ref STRING, transactiontype_code STRING, transactiontype_codename STRING,
        transactiondate_isodate TIMESTAMP_NTZ, value DOUBLE, value_currency STRING, value_valuedate TIMESTAMP_NTZ,
        description_narrative STRING, providerorg_ref STRING, providerorg_provideractivityid STRING,
        receiverorg_ref STRING, receiverorg_receiveractivityid STRING, receiverorg_narrative STRING,
        recipientcountry_code STRING, recipientcountry_codename STRING,
        recipientregion_code STRING, recipientregion_codename STRING""",
    "transaction_sectors": """
        _link STRING, _link_transaction STRING, _link_activity STRING,
        vocabulary STRING, code STRING, codename STRING""",
    "activity_sectors": """
        _link STRING, _link_activity STRING, prefix STRING,
        vocabulary STRING, code STRING, codename STRING, percentage DOUBLE""",
    "recipient_places": """
        _link STRING, _link_activity STRING, prefix STRING, locationtype STRING,
        vocabulary STRING, code STRING, codename STRING, percentage DOUBLE""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class LinkedTables:
    """The five input tables for currency conversion and allocation, sharing the join key ``_link_activity``."""

    activities: DataFrame
    transactions: DataFrame
    transaction_sectors: DataFrame
    sectors: DataFrame
    places: DataFrame

    NAMES = (
        "activities",
        "aid_transactions",
        "transaction_sectors",
        "activity_sectors",
        "recipient_places",
    )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LinkedTables:
        """Read all five tables from a folder of Parquet tables."""
        return cls(*(read_table(spark, data_dir, name) for name in cls.NAMES))
