"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup, with_running_totals
from aidloom.runtime.scratch import stage_with_size_stats, stage

_SKETCH_ACCURACY = 10_000

# Minimum group size -> quantile margin on either side of the median. The margin covers the sketch's rank error plus
# two ranks for the middle values themselves.
_QUANTILE_MARGINS = {10_000: 0.0004, 100: 0.03, 0: 0.5}


def exact_medians(
    df: DataFrame, key: str, value_column: str, salt_by: str
) -> DataFrame:
    """Return the ``size`` and exact ``median`` of each group's non-null values.

    Spark's built-in median collects each group in one task. Instead, a quantile sketch with a guaranteed rank error
    first bounds the median. Values are clamped to those bounds, and the few distinct values that remain are ranked
    across range partitions.
    """
    df = df.where(f"{value_column} IS NOT NULL")
    quantiles = ", ".join(
        f"0.5D - {margin}, 0.5D + {margin}" for margin in _QUANTILE_MARGINS.values()
    )
    sketch_expr = (
        f"percentile_approx({value_column}, array({quantiles}), {_SKETCH_ACCURACY})"
    )
    group_stats = summarise(df, [key], size="count(*)", ends=sketch_expr)
    cases = (
        f"WHEN size >= {min_size} THEN slice(ends, {2 * index + 1}, 2)"
        for index, min_size in enumerate(_QUANTILE_MARGINS)
    )
    bounds = group_stats.selectExpr(
        key, "size", f"CASE {' '.join(cases)} END AS bracket"
    )
    clamped = join_lookup(
        df, stage_with_size_stats(bounds, "brackets"), key, salt_by
    ).selectExpr(
        key,
        "size",
        f"least(greatest({value_column}, bracket[0]), bracket[1]) AS candidate",
    )
    value_counts = stage(
        summarise(clamped, clamped.columns, copies="count(*)"), "candidates"
    )
    ranked = with_running_totals(
        value_counts, [key], ["candidate"], {"through": "copies"}
    )
    middle_values = ranked.where(
        "through >= (size + 1) DIV 2 AND through - copies <= size DIV 2"
    )
    return summarise(middle_values, [key, "size"], median="avg(candidate)")
