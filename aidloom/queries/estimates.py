"""Queries for approximate data profiling and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import estimates, models
from aidloom.queries.inputs import Inputs


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each string field."""
    return estimates.field_cardinality(Inputs(spark, data_dir)["raw_objects"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of USD amounts per publisher and transaction type."""
    return estimates.amount_quantiles(Inputs(spark, data_dir).converted())


def frequent_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receiver organisations whose share of transactions meets the frequency threshold."""
    return estimates.frequent_receivers(Inputs(spark, data_dir)["aid_transactions"])


def predict_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each activity's sector category from its title and log the holdout accuracy."""
    inputs = Inputs(spark, data_dir)
    predictions_df, _ = models.predict_sectors(
        inputs["activities"], inputs["activity_sectors"]
    )
    return predictions_df


def cluster_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group publishers into five clusters by sector distribution."""
    return models.cluster_publishers(Inputs(spark, data_dir)["activity_sectors"])
