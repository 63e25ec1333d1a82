"""Data quality reports that identify problems in the published data and the publishers responsible."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from aidloom.functions import lineage
from aidloom.kinds import ACTIVITY, KINDS
from aidloom.operators.allocation import (
    IN_DEFAULT_VOCABULARY,
    IS_COUNTRY,
    IS_REGION,
    WEIGHT,
    round_total,
)
from aidloom.operators.census import type_census, extract_typed_values
from aidloom.operators.currency import monthly_rates
from aidloom.operators.decoding import checked_records
from aidloom.operators.flatten import NestedRecords
from aidloom.operators.grouping import summarise
from aidloom.operators.labels import code_key
from aidloom.operators.leaves import extract_coded_values
from aidloom.operators.quantiles import exact_medians
from aidloom.operators.skew import SIDE_TABLE_BYTES, join_lookup
from aidloom.operators.validation import violation_count
from aidloom.operators.written import scan_activity_headers, first_text
from aidloom.runtime.scratch import stage_with_size_stats, stage
from aidloom.sources.dump import Dump
from aidloom.sources.standard import Standard

OUTLIER_RATIO = 100


def conversion_gaps(converted: DataFrame, rates: DataFrame) -> DataFrame:
    """Count transactions with no USD value by publisher, currency and first applicable failure reason."""
    reason_expr = """CASE
        WHEN NOT has_activity THEN 'no_activity'
        WHEN value IS NULL THEN 'no_value'
        WHEN currency IS NULL THEN 'no_currency'
        WHEN rate = 0 THEN 'zero_rate'
        ELSE 'no_rate' END"""
    gaps = summarise(
        converted.where("value_usd IS NULL").selectExpr(
            "*", f"{reason_expr} AS reason"
        ),
        ["prefix", "currency", "reason"],
        transactions="count(*)",
        activities="count(DISTINCT _link_activity)",
    )
    known_currencies = (
        monthly_rates(rates)
        .selectExpr("currency AS folded", "true AS is_known")
        .distinct()
    )
    return (
        gaps.selectExpr("*", "lower(currency) AS folded")
        .join(known_currencies, "folded", "left")
        .selectExpr(
            "prefix",
            "currency",
            "IF(reason = 'no_rate' AND is_known IS NULL, 'unknown_currency', reason) AS reason",
            "transactions",
            "activities",
        )
    )


def percentage_audit(
    activities: DataFrame, sectors: DataFrame, places: DataFrame
) -> DataFrame:
    """Check whether each activity's sector and place percentages sum to 100, and whether countries alone reach 100."""
    axis_expr = (
        f"CASE WHEN {IS_COUNTRY} THEN 'country' WHEN {IS_REGION} THEN 'region' END"
    )
    weights = (
        places.selectExpr(
            "_link_activity", f"{axis_expr} AS axis", f"{WEIGHT} AS weight"
        )
        .union(
            sectors.selectExpr(
                "_link_activity", f"IF({IN_DEFAULT_VOCABULARY}, 'sector', NULL)", WEIGHT
            )
        )
        .union(activities.selectExpr("_link_activity", "NULL", "NULL"))
    )
    total_exprs = {
        f"{name}_total": round_total(f"sum(weight) FILTER (WHERE axis = '{name}')")
        for name in ("sector", "country", "region")
    }
    return summarise(weights, ["_link_activity"], **total_exprs).selectExpr(
        "*",
        "coalesce(country_total >= 100, false) AS fully_covered",
        "sector_total <=> 100 AS sectors_ok",
        f"{round_total('coalesce(country_total, 0) + coalesce(region_total, 0)')} <=> 100 AS places_ok",
    )


def date_audit(
    activities: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Count each publisher's missing or invalid dates, and the days since its latest transaction up to ``as_of``."""
    as_of_expr = f"DATE '{as_of}'"
    activity_stats = summarise(
        activities,
        ["prefix"],
        activities="count(*)",
        without_start="count_if(plannedstart IS NULL AND actualstart IS NULL)",
        end_before_start="count_if(plannedend < plannedstart OR actualend < actualstart)",
        actual_in_future=f"count_if(date(greatest(actualstart, actualend)) > {as_of_expr})",
    )
    date_expr = "date(transactiondate_isodate)"
    transaction_stats = summarise(
        transactions,
        ["prefix"],
        transactions="count(*)",
        undated=f"count_if({date_expr} IS NULL)",
        dated_in_future=f"count_if({date_expr} > {as_of_expr})",
        days_since_latest=f"datediff({as_of_expr}, max({date_expr}) FILTER (WHERE {date_expr} <= {as_of_expr}))",
    )
    publisher_stats = activity_stats.join(transaction_stats, "prefix", "full")
    return publisher_stats.fillna(0, publisher_stats.columns[1:-1])


def unusual_amounts(converted: DataFrame, ratio: float = OUTLIER_RATIO) -> DataFrame:
    """Return transactions above ``ratio`` times the median for their publisher and transaction type.

    These outliers often indicate a wrong unit or currency.
    """
    columns = ["_link", "prefix", "transactiontype_code", "value_usd"]
    amounts = stage(converted.where("value_usd > 0").select(*columns), "amounts")
    amounts = amounts.selectExpr(
        "*", "concat_ws(' ', length(prefix), prefix, transactiontype_code) AS peers"
    )
    medians = stage_with_size_stats(
        exact_medians(amounts, "peers", "value_usd", "_link"), "medians"
    )
    return (
        join_lookup(amounts, medians, "peers", "_link")
        .selectExpr(
            *columns,
            "median AS median_usd",
            "value_usd / median AS ratio",
            "size AS group_size",
        )
        .where(f"ratio > {ratio} AND round(ratio, 6) > {ratio}")
    )


def type_conflicts(objects: DataFrame) -> DataFrame:
    """Find publishers whose values differ from a field's most common type, forcing the whole column to be a string.

    Type profiling first finds the few fields with a conflict, so only their mismatched values are shuffled.
    """
    field_key = "concat(length(object_type), ' ', object_type, key) AS field"
    non_null_filter = "FILTER (WHERE value_type != 'null')"
    field_types = summarise(
        type_census(objects),
        ["object_type", "key"],
        types=f"count(*) {non_null_filter}",
        usual_type=f"min_by(value_type, struct(-count, value_type)) {non_null_filter}",
    )
    conflicts = stage(field_types.where("types > 1"), "conflicts")
    values = extract_typed_values(objects, "prefix", "dataset", "_link").selectExpr(
        "*", field_key
    )
    joined = join_lookup(
        values,
        conflicts.selectExpr(field_key, "usual_type"),
        "field",
        "_link",
        SIDE_TABLE_BYTES,
    )
    return summarise(
        joined.where("value_type NOT IN (usual_type, 'null')"),
        ["object_type", "key", "prefix", "value_type", "usual_type"],
        odd_values="count(*)",
        datasets="count(DISTINCT dataset)",
        example_link="min(_link)",
    )


def unknown_codes(records: NestedRecords) -> DataFrame:
    """Find codes missing from their path's code list, suggesting a listed code that differs only in case or padding."""
    lookup = records.labels.lookup
    join_key = f"{code_key('path', 'code')} AS code_key"
    values = extract_coded_values(records).selectExpr("*", join_key)
    listed_codes = lookup.selectExpr(join_key, "true AS is_listed")
    unmatched = summarise(
        join_lookup(values, listed_codes, "code_key", "_link", SIDE_TABLE_BYTES).where(
            "is_listed IS NULL"
        ),
        ["path", "code"],
        occurrences="count(*)",
        records="count(DISTINCT filetype, id)",
        publishers="count(DISTINCT prefix)",
    )
    normalised_code = "lower(trim(code)) AS folded"
    suggestions = summarise(
        lookup.selectExpr("*", normalised_code),
        ["path", "folded"],
        suggestion="min(code)",
    )
    return (
        unmatched.selectExpr("*", normalised_code)
        .join(suggestions, ["path", "folded"], "left")
        .drop("folded")
    )


def publisher_scorecard(dump: Dump, standard: Standard) -> DataFrame:
    """Count each publisher's unreadable files, legacy files, invalid records and duplicate activities."""
    dump = dump.with_files(dump.files.selectExpr("*", f"{lineage.prefix()} AS prefix"))
    file_stats = summarise(
        dump.inspect(),
        ["prefix"],
        files="count(*)",
        unreadable_files="count_if(status != 'ok')",
        legacy_files="count_if(legacy)",
        records="sum(records)",
    )
    records = scan_activity_headers(dump, legacy_only=True).selectExpr(
        "prefix", "identifier", "0 AS violations"
    )
    for kind in KINDS:
        identifier = (
            first_text("record", ACTIVITY.identifier_tag)
            if kind is ACTIVITY
            else "NULL"
        )
        validated = checked_records(dump, kind, standard.record(kind))
        records = records.union(
            validated.selectExpr("prefix", identifier, violation_count())
        )
    metrics = {
        "invalid_records": "count_if(violations > 0)",
        "violations": "sum(violations)",
        "repeated_activities": "greatest(count(identifier) - 1, 0)",
    }
    per_identifier = summarise(records, ["prefix", "identifier"], **metrics)
    per_publisher = summarise(
        per_identifier, ["prefix"], **{name: f"sum({name})" for name in metrics}
    )
    return file_stats.join(per_publisher, "prefix", "left").fillna(0)
