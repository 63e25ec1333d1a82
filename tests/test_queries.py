"""Validate each query against DuckDB reference SQL, a brute-force implementation, or its invariants."""

from __future__ import annotations

import inspect
import json
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from aidloom.queries import (
    audits,
    audits_sql,
    cataloguing,
    cataloguing_sql,
    estimates,
    estimates_sql,
    flattening,
    flattening_sql,
    money,
    money_sql,
    networks,
    networks_sql,
    reading,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import expected, xml_model
from tests.support.compare import assert_same_rows, run_sql, table_rows

REFERENCE_SQL = {
    flattening.flatten_structs: flattening_sql.FLAT_TRANSACTIONS,
    cataloguing.type_census: cataloguing_sql.TYPE_CENSUS,
    cataloguing.resolve_types: cataloguing_sql.RESOLVED_TYPES,
    cataloguing.spec_dictionary: cataloguing_sql.STANDARD_DICTIONARY,
    cataloguing.analyse_schema: cataloguing_sql.FIELD_CATALOG,
    cataloguing.table_catalog: cataloguing_sql.TABLE_CATALOG,
    cataloguing.table_hierarchy: cataloguing_sql.TABLE_HIERARCHY,
    cataloguing.foreign_keys: cataloguing_sql.RELATIONS,
    cataloguing.materialize_tables: cataloguing_sql.COLUMN_PROFILES,
    money.monthly_rates: money_sql.MONTHLY_RATES,
    money.convert_currency: money_sql.RECENT_AND_HISTORICAL_DOLLARS,
    money.convert_at_value_date: money_sql.DOLLARS_AT_LAST_KNOWN_RATE,
    money.augment_transactions: money_sql.DOLLARS_AND_DEFAULT_SECTOR,
    money.sector_shares: money_sql.SECTOR_SHARES,
    money.geography_shares: money_sql.GEOGRAPHY_SHARES,
    money.transaction_breakdown: money_sql.TRANSACTION_BREAKDOWN,
    money.register_derived: money_sql.DERIVED_FIELDS,
    reports.usd_by_sector_country: reports_sql.DOLLARS_BY_SECTOR_AND_COUNTRY,
    reports.top_funders_by_country: reports_sql.TOP_FUNDERS,
    reports.commitment_vs_spend: reports_sql.COMMITMENT_AND_SPEND,
    reports.cumulative_spend: reports_sql.CUMULATIVE_SPEND,
    reports.budget_breakdown: reports_sql.BUDGET_BREAKDOWN,
    reports.quarterly_budgets: reports_sql.QUARTERLY_BUDGETS,
    reports.organisation_budget_vs_spend: reports_sql.BUDGETS_AND_SPEND,
    reports.result_achievement: reports_sql.RESULT_ACHIEVEMENT,
    audits.conversion_gaps: audits_sql.CONVERSION_GAPS,
    audits.percentage_audit: audits_sql.PERCENTAGE_AUDIT,
    audits.date_audit: audits_sql.DATE_AUDIT,
    audits.unusual_amounts: audits_sql.UNUSUAL_AMOUNTS,
    audits.type_conflicts: audits_sql.TYPE_CONFLICTS,
    audits.latest_activity_copies: audits_sql.ACTIVITY_COPIES,
    audits.duplicate_transactions: audits_sql.DUPLICATE_TRANSACTIONS,
    audits.match_reported_flows: audits_sql.REPORTED_FLOWS,
    audits.match_receiver_names: audits_sql.RECEIVER_MATCHES,
    streams.stream_daily_updates: streams_sql.DAILY_UPDATES,
    streams.stream_field_types: cataloguing_sql.SEEN_TYPES,
    streams.stream_monthly_spend: streams_sql.MONTHLY_SPEND,
    networks.activity_hierarchy: networks_sql.ACTIVITY_HIERARCHY,
    networks.programme_rollup: networks_sql.PROGRAMME_TOTALS,
    networks.related_activity_groups: networks_sql.RELATED_GROUPS,
    networks.organisation_directory: networks_sql.ORGANISATION_DIRECTORY,
    estimates.frequent_receivers: estimates_sql.FREQUENT_RECEIVERS,
}

# Normalize unspecified details of a result, such as JSON key order, before comparison.
ROW_NORMALIZERS = {
    flattening.flatten_records: lambda row: (
        *row[:4],
        json.dumps(json.loads(row.object), sort_keys=True),
        row.fields,
    ),
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently in separate sessions, since no single query saturates the machine."""

    def run_query(query, allow_broadcast):
        session = spark.newSession()
        if not allow_broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = query(session, data_dir)
        return result_df.columns, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = dict.fromkeys(
        (params["query"], params.get("broadcasts", True)) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {args: pool.submit(run_query, *args) for args in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(results, query):
    return results[query, True].result()[1]


@parametrize_queries(*REFERENCE_SQL)
def test_matches_reference_sql(results, query, data_dir):
    columns, rows = results[query, True].result()
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL[query])
    assert rows and columns == expected_columns
    assert_same_rows(rows, expected_rows)


@parametrize_queries(money.transaction_breakdown)
def test_every_transaction_is_fully_allocated(rows, data_dir):
    fractions = Counter()
    for row in rows:
        fractions[row["_link_transaction"]] += row.percentage_used
    assert fractions == pytest.approx(
        {row["_link"]: 1 for row in table_rows(data_dir, "aid_transactions")}
    )


@parametrize_queries(reading.locate_records)
def test_byte_offsets_locate_every_record(rows, data_dir):
    contents = {
        row["path"]: (row["content"] or "").encode()
        for row in table_rows(data_dir, "dump_files")
    }
    expected_records = {
        (file.path, pos): record
        for file, pos, record in xml_model.records(xml_model.files(data_dir))
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_records)
    headers = {
        row.path: contents[row.path][: row.start].decode()
        for row in rows
        if row.pos == 0
    }
    for row in rows:
        record = expected_records[row[:2]]
        record_xml = contents[row.path][row.start : row.start + row.bytes].decode()
        root = xml_model.ROOT_TAGS[record.tag.removeprefix("aid-")]
        closing_tag = (
            f"</{root}>" if (row.path, row.pos + 1) in expected_records else ""
        )
        assert xml_model.parse(headers[row.path] + record_xml + closing_tag).all(
            record.tag
        ) == [record]
        assert row.identifier == record.first_text(
            "aid-identifier" if "act" in root else "organisation-identifier"
        )


@parametrize_queries(reading.keep_extension_elements)
def test_extensions_become_columns_and_tables(rows, data_dir):
    actual_rows = [
        (row.table_name, row.own_table, row.column_name, row.value)
        for row in rows
        if row.prefix == "0odd"
    ]
    assert set(actual_rows) >= {
        ("activity", False, "ext_Grade", "b"),
        ("activity", False, "ext_internalid", "7"),
        ("ext_review", True, "ext_stage", 'a\n"b'),
        ("ext_review", True, "ext_stage", "2"),
        ("ext_review", True, "ext_note", "kept"),
        ("ext_transaction_remarks", True, "ext_text", "late "),
        ("ext_transaction_remarks", True, "ext_b", "again"),
    }
    schema_nodes = {row["node"] for row in table_rows(data_dir, "schema_nodes")}
    non_legacy_records = list(
        xml_model.records(xml_model.files(data_dir), legacy=False)
    )
    paths = {file.path for file, _, _ in non_legacy_records}
    expected_rows = [
        (file.path, pos, locator, value)
        for file, pos, record in non_legacy_records
        for _, node, locator, value in record.values()
        if node not in schema_nodes and value is not None and "@xmlns" not in node
    ]
    assert_same_rows(
        (
            (row.path, row.pos, row.locator, row.value)
            for row in rows
            if row.path in paths
        ),
        expected_rows,
    )
    assert not [
        row
        for row in rows
        if row.path not in paths and row.locator.startswith("activity-website")
    ]


@parametrize_queries(reading.extension_usage)
def test_counts_usage_of_every_prefixed_extension(rows, data_dir):
    files = [
        *xml_model.files(data_dir),
        *map(xml_model.File, table_rows(data_dir, "extension_files")),
    ]
    occurrences_by_node = defaultdict(list)
    for file, pos, record in xml_model.records(files):
        for _, node, _, value in record.values():
            if "ext:" in node and "@xmlns" not in node:
                occurrences_by_node[node].append(
                    ((file.path, pos), file.path, file.prefix, value is not None)
                )
    expected_rows = []
    for node, occurrences in occurrences_by_node.items():
        *dimensions, non_null_flags = zip(*occurrences)
        expected_rows.append(
            (
                node,
                len(occurrences),
                sum(non_null_flags),
                *(len(set(values)) for values in dimensions),
            )
        )
    assert_same_rows((row for row in rows if "ext:" in row.node), expected_rows)


@parametrize_queries(networks.trace_funds_to_origin)
def test_traced_amounts_match_exact_solution(rows, data_dir):
    columns, transactions = run_sql(
        data_dir,
        f"FROM ({money_sql.CONVERTED_TRANSACTIONS}) WHERE value_usd IS NOT NULL",
    )
    exact = expected.solve_spending_origins(
        [dict(zip(columns, row)) for row in transactions]
    )
    traced = Counter()
    for row in rows:
        traced[row.origin_ref, row.origin_kind] += row.spent_usd
    assert traced.total() == pytest.approx(exact.total())
    assert (None, "untraced") not in traced
    assert {origin: traced[origin] for origin in exact} == pytest.approx(
        exact, rel=1e-9, abs=0.01
    )


@parametrize_queries(estimates.approx_field_cardinality)
def test_cardinality_estimates_are_within_five_percent(rows, data_dir):
    sql = f"""
        SELECT object_type, key, count(*), count(DISTINCT text) FROM ({cataloguing_sql.TYPED_VALUES})
        WHERE value_type IN ('string', 'datetime') GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in run_sql(data_dir, sql)[1]}
    assert {row[:3]: row.distinct_estimate for row in rows} == pytest.approx(
        exact, rel=0.05
    )


@parametrize_queries(estimates.approx_amount_quantiles)
def test_quantile_rank_error_is_within_half_a_percent(rows, data_dir):
    sql = f"""
        SELECT prefix, transactiontype_code, list(value_usd ORDER BY value_usd)
        FROM ({money_sql.CONVERTED_TRANSACTIONS}) WHERE value_usd IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_sql(data_dir, sql)[1]}
    assert_same_rows(
        (row[:5] for row in rows),
        ((*key, len(v), v[0], v[-1]) for key, v in groups.items()),
    )
    for row in rows:
        values, size = groups[row[:2]], row.transactions
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, size) - 1]
            )
