"""Data profiling with mergeable sketches, which need a single pass and fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.operators.census import extract_typed_values
from aidloom.operators.grouping import summarise

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

MIN_RECEIVER_SHARE = 0.005


def field_cardinality(objects: DataFrame) -> DataFrame:
    """Estimate the number of distinct strings per field, which helps distinguish keys, codes and free text."""
    # The sketch ignores empty strings, so hash the values first.
    sketch = f"hll_sketch_agg(CASE WHEN text IS NOT NULL THEN xxhash64(text) END, {HLL_PRECISION})"
    field_stats = summarise(
        extract_typed_values(objects),
        ["object_type", "key"],
        string_values="count(text)",
        distinct_estimate=f"least(count(text), hll_sketch_estimate({sketch}))",
    )
    return field_stats.where("string_values > 0")


def amount_quantiles(usd_transactions: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 of USD amounts per publisher and transaction type."""
    amount_stats = summarise(
        usd_transactions.where("value_usd IS NOT NULL"),
        ["prefix", "transactiontype_code"],
        transactions="count(*)",
        least_usd="min(value_usd)",
        greatest_usd="max(value_usd)",
        quantiles=f"percentile_approx(value_usd, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return amount_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_usd",
        "quantiles[1] AS p90_usd",
        "quantiles[2] AS p99_usd",
    )


def frequent_receivers(
    transactions: DataFrame, min_share: float = MIN_RECEIVER_SHARE
) -> DataFrame:
    """Return the receivers that appear in at least ``min_share`` of the transactions with a receiver ref.

    Counting a single column with partial aggregation costs about as much as a sketch would, so the counts are exact.
    """
    with_receiver = transactions.where("receiverorg_ref IS NOT NULL")
    counts = summarise(with_receiver, ["receiverorg_ref"], estimate="count(*)")
    return counts.withColumn(
        "total", with_receiver.selectExpr("count(*)").scalar()
    ).where(f"estimate >= total * {min_share}")
