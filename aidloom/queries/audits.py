"""Data quality and duplicate detection reports for the published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import changes, matching, quality
from aidloom.queries.inputs import Inputs


def conversion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why transactions have no USD value, by publisher and currency."""
    inputs = Inputs(spark, data_dir)
    return quality.conversion_gaps(inputs.converted(), inputs["exchange_rates"])


def percentage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each activity's sector and place percentages add up."""
    inputs = Inputs(spark, data_dir)
    return quality.percentage_audit(
        inputs["activities"], inputs["activity_sectors"], inputs["recipient_places"]
    )


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, reversed and future dates, and transaction freshness, for each publisher."""
    inputs = Inputs(spark, data_dir)
    return quality.date_audit(
        inputs["activities"], inputs["aid_transactions"], inputs.as_of
    )


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier transactions that are far larger than is typical for their publisher."""
    return quality.unusual_amounts(Inputs(spark, data_dir).converted())


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers whose values force a date, number or list column to be widened to text."""
    return quality.type_conflicts(Inputs(spark, data_dir)["raw_objects"])


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are used but not in any code list, and suggest a correction."""
    return quality.unknown_codes(Inputs(spark, data_dir).labelled_records())


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's malformed, outdated, invalid and duplicate files and records."""
    inputs = Inputs(spark, data_dir)
    return quality.publisher_scorecard(inputs.dump(), inputs.standard())


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activities added, removed or changed between the original and the updated dump."""
    inputs = Inputs(spark, data_dir)
    return changes.dump_changes(inputs["dump_files"], inputs["file_updates"])


def latest_activity_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities published more than once and identify the copy to keep."""
    inputs = Inputs(spark, data_dir)
    return matching.latest_activity_copies(
        inputs["activities"], inputs["aid_transactions"]
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions within each activity and the USD amount they overcount."""
    return matching.duplicate_transactions(Inputs(spark, data_dir).converted())


def match_reported_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amounts that funders report sending with those that activities report receiving."""
    return matching.match_reported_flows(Inputs(spark, data_dir).converted())


def match_receiver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each receiver identified only by name to its most likely organisation."""
    return matching.match_receiver_names(Inputs(spark, data_dir)["aid_transactions"])
