"""Reports on spending, budgets and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import budgets, spending
from aidloom.queries.inputs import Inputs


def usd_by_sector_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD spending by year, sector and country or region."""
    inputs = Inputs(spark, data_dir)
    return spending.usd_by_sector_country(inputs.augmented(), inputs.shares())


def top_funders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organisations by spending in each country."""
    inputs = Inputs(spark, data_dir)
    return spending.top_funders_by_country(inputs.augmented(), inputs.shares())


def commitment_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's incoming funds, commitments and spending in USD."""
    inputs = Inputs(spark, data_dir)
    return spending.commitment_vs_spend(inputs.converted(), inputs["activities"])


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total of each activity's spending, with one row per payment."""
    return spending.cumulative_spend(Inputs(spark, data_dir).converted())


def budget_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate activity budgets in USD across sectors and recipient countries or regions."""
    inputs = Inputs(spark, data_dir)
    return budgets.budget_breakdown(inputs.records(), inputs.conversion())


def quarterly_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity budgets in USD by organisation and calendar quarter."""
    inputs = Inputs(spark, data_dir)
    return budgets.quarterly_budgets(inputs.records(), inputs.conversion())


def organisation_budget_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organisation's declared budgets with the spending its activities report in the same periods."""
    inputs = Inputs(spark, data_dir)
    return budgets.organisation_budget_vs_spend(inputs.records(), inputs.conversion())


def result_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual results with their targets for each indicator period."""
    return budgets.result_achievement(Inputs(spark, data_dir).records())
