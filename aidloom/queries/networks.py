"""Graph queries over the relationships between activities and organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import directory, networks, tracing
from aidloom.queries.inputs import Inputs


def activity_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent, root programme and depth of each activity."""
    return networks.activity_hierarchy(Inputs(spark, data_dir).records())


def programme_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending from sub-activities to every ancestor programme."""
    inputs = Inputs(spark, data_dir)
    return networks.programme_rollup(inputs.records(), inputs.conversion())


def related_activity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of declared activity relationships."""
    return networks.related_activity_groups(Inputs(spark, data_dir).records())


def funding_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funding hops from each activity to its nearest original funder."""
    inputs = Inputs(spark, data_dir)
    return networks.funding_chain_depth(
        inputs["activities"], inputs["aid_transactions"]
    )


def organisation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each organisation by its centrality in the disbursement graph."""
    return networks.organisation_rank(Inputs(spark, data_dir)["aid_transactions"])


def trace_funds_to_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute final spending to the organisations that originally funded it."""
    return tracing.trace_funds_to_origin(Inputs(spark, data_dir).converted())


def organisation_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each organisation referenced in the records with its most common name and its roles."""
    return directory.organisation_directory(Inputs(spark, data_dir)["raw_records"])
