"""Tests for code paths that only large inputs trigger, and for query plan properties that matter at scale."""

from __future__ import annotations

import random
import re
import statistics
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from aidloom.analysis.budgets import extract_payments
from aidloom.operators import hot_keys, skew
from aidloom.operators.augment import augment_and_allocate
from aidloom.operators.graphs import connected_components, nearest_sources, trace_roots
from aidloom.operators.hot_keys import find_hot_keys
from aidloom.operators.quantiles import exact_medians
from aidloom.operators.skew import Lookup, LookupJoin, join_lookup, with_running_totals
from aidloom.queries import (
    flattening,
    money,
    money_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from aidloom.queries.inputs import Inputs
from aidloom.runtime.scratch import Workspace, stage_bucketed
from aidloom.runtime.session import session_settings
from tests.support import expected
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import make_df, get_query_plan

EDGE_SCHEMA = "source STRING, target STRING"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 4001) END AS key"
    return spark.range(40_000).selectExpr(
        "id", key_expr, "double(pmod(hash(id), 5000)) AS value"
    )


def test_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = skewed.groupBy("key").count()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_pdf = (
            join_lookup(skewed, lookup_df, "key", "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert (
        len(result_pdf) == 40_000
        and (result_pdf[result_pdf.key == "hot"]["count"] == 20_000).all()
    )
    assert result_pdf.task.value_counts().max() < 1.2 * 40_000 / 8


def test_join_distributes_lookup_side_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    facts_df = make_df(
        spark,
        "key STRING, wanted BOOLEAN",
        [("hot", True), ("hot", False), ("new", True), (None, True)],
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupJoin(facts_df, "key", "wanted")(
            facts_df, Lookup(skewed, "wanted", counted_in=skewed)
        )
        result_pdf = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
    assert (
        sorted(result_pdf.id.dropna()) == list(range(0, 40_000, 2))
        and result_pdf.id.isna().sum() == 3
    )
    assert result_pdf.task.value_counts().max() < 20_000 / 4


def test_join_keeps_facts_when_all_lookup_rows_for_hot_key_are_filtered_out(
    spark, skewed, as_if_large
):
    facts_df = make_df(spark, "key STRING", [("hot",)])
    lookup = Lookup(skewed.where("key != 'hot'"), counted_in=skewed)
    assert LookupJoin(facts_df, "key", "key")(facts_df, lookup).collect() == [
        ("hot", None, None)
    ]


def test_running_totals_carry_across_slices(skewed, as_if_large):
    rows = with_running_totals(
        skewed, ["key"], ["id"], {"total": "value"}, {"before": "nullif(id % 3, 0)"}
    ).collect()
    assert len(rows) == 40_000
    for key in ("hot", None, "7"):
        group = sorted(row for row in rows if row.key == key)
        assert [row.total for row in group] == list(
            accumulate(row.value for row in group)
        )
        assert [row.before for row in group] == [
            None,
            *(row.id % 3 or None for row in group[:-1]),
        ]


def test_medians_are_exact_for_groups_of_any_size(skewed, as_if_large):
    medium_group_key = "concat('m', int(sqrt(id) / 12))"
    df = skewed.selectExpr(
        "id", f"coalesce(key, {medium_group_key}) AS key", "value + id / 1e6 AS value"
    )
    groups = df.toPandas().groupby("key").value
    expected_rows = [
        (key, len(values), statistics.median(values)) for key, values in groups
    ]
    assert_same_rows(exact_medians(df, "key", "value", "id").collect(), expected_rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (money.transaction_breakdown, money_sql.TRANSACTION_BREAKDOWN),
        (money.convert_at_value_date, money_sql.DOLLARS_AT_LAST_KNOWN_RATE),
        (reports.usd_by_sector_country, reports_sql.DOLLARS_BY_SECTOR_AND_COUNTRY),
        (streams.stream_monthly_spend, streams_sql.MONTHLY_SPEND),
    ],
    ids=["breakdown", "as-of", "report", "stream"],
)
def test_results_match_reference_sql_without_broadcast_joins(
    spark, data_dir, as_if_large, query, sql
):
    assert_same_rows(query(spark, data_dir).collect(), run_sql(data_dir, sql)[1])


def test_trace_roots_resolves_and_aggregates_long_chain(spark):
    nodes_df = spark.range(500).selectExpr(
        "string(id) AS node", "string(nullif(id, 0) - 1) AS parent", "1L AS members"
    )
    assert_same_rows(
        trace_roots(nodes_df, ["members"]).collect(),
        [(str(n), "0", n, 500 - n) for n in range(500)],
    )


def test_connected_components_on_randomly_labelled_chain_and_star(spark):
    nodes = random.Random(1).sample([f"{n:03d}" for n in range(300)], 300)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    actual_rows = connected_components(make_df(spark, EDGE_SCHEMA, edges)).collect()
    assert_same_rows(
        actual_rows,
        [
            (node, min(component))
            for component in (chain, star)
            for node in component
            if node != min(component)
        ],
    )


def test_nearest_sources_on_random_graph_with_long_chain(spark):
    rng = random.Random(2)
    nodes = [f"{n:03d}" for n in range(160)]
    edges = {tuple(rng.sample(nodes[:60], 2)) for _ in range(80)} | set(
        zip(nodes[59:], nodes[60:])
    )
    result_df = nearest_sources(
        make_df(spark, "node STRING", zip(nodes)), make_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(result_df.collect(), expected.find_nearest_sources(nodes, edges))


def test_flattening_prunes_unused_nested_fields(spark, data_dir):
    plan = get_query_plan(flattening.flatten_structs(spark, data_dir))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and "EqualTo(filetype,activity)" in plan
    )
    assert "transaction:" in read_schema and "result:" not in read_schema


def test_extract_payments_prunes_narrative_fields(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    plan = get_query_plan(
        extract_payments(inputs.records(), ["aididentifier"], inputs.conversion())
    )
    (read_schema,) = re.findall("ReadSchema: (.*transaction.*)", plan)
    assert "narrative" not in read_schema


def test_sector_country_report_prunes_columns_pushes_down_filter_and_avoids_cross_joins(
    spark, data_dir
):
    plan = get_query_plan(reports.usd_by_sector_country(spark, data_dir))
    assert (
        "In(transactiontype_code, [3,4])" in plan
        and "description_narrative" not in plan
    )
    assert not re.search("Cartesian|NestedLoop|Window|Python", plan)


def test_breakdown_shuffles_transactions_once_by_link_and_once_by_activity(
    spark, data_dir, as_if_large
):
    inputs = Inputs(spark, data_dir)
    plan = get_query_plan(augment_and_allocate(inputs.linked(), inputs.conversion()))
    assert (
        len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*value_currency", plan))
        == 2
    )
    assert set(re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)) == {
        "_key_hash",
        "_lookup_rate_key",
    }


def test_prefilter_applies_only_within_max_batch_keys(skewed, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BATCH_KEYS", 3)
    assert [
        skew.prefilter_by_keys(
            skewed, skewed.where(f"id < {num_keys}").select("id")
        ).count()
        for num_keys in (3, 4)
    ] == [3, 40_000]


def collect_salted_keys(df) -> list:
    salted_df = find_hot_keys(df, "key", skew.HOT_ROWS).attach(df, "key", "salts")
    return salted_df.where("salts > 1").select("key", "salts").distinct().collect()


def test_low_frequency_key_is_salted_when_it_exceeds_rows_per_task(spark, as_if_large):
    df = spark.range(200_000).selectExpr("id", "IF(id < 100, -1, id) AS key")
    assert collect_salted_keys(df) == []
    for conf in (
        {"spark.sql.shuffle.partitions": "4000"},
        {"spark.sql.files.maxPartitionBytes": "400"},
    ):
        with session_settings(spark, conf):
            assert collect_salted_keys(df) == [(-1, 64)]


def test_many_hot_keys_are_not_collected_to_driver_or_inlined_in_plan(
    spark, as_if_large, monkeypatch
):
    facts_df = spark.range(250_000).selectExpr(
        "id", "concat('activity-', IF(id < 200000, id % 10000, id)) AS key"
    )
    lookup_df = spark.range(0, 250_000, 2).selectExpr(
        "concat('activity-', id) AS key", "id AS number"
    )
    monkeypatch.setattr(hot_keys, "tasks_by_size", lambda _: 2_000)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(facts_df), method_name, lambda *_: pytest.fail("Rows were fetched")
            )
        joined_df = join_lookup(facts_df, lookup_df, "key", "id")
    assert len(collect_salted_keys(facts_df)) == 10_000 and not re.search(
        r"activity-\d", get_query_plan(joined_df)
    )
    is_correct_expr = "number <=> IF(id % 2 = 0, IF(id < 200000, id % 10000, id), NULL)"
    assert (
        joined_df.selectExpr(
            "count(*)", "count(DISTINCT id)", f"count_if({is_correct_expr})"
        ).first()
        == (250_000,) * 3
    )


def test_salt_table_is_bounded_and_keeps_most_frequent_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 10)
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id % 20) AS key")
    assert [row.key for row in collect_salted_keys(df)] == [-1]


def test_salted_join_matches_keys_of_different_types(spark, as_if_large):
    facts_df = spark.range(3_000).selectExpr("id", "int(id % 3) AS key")
    lookup_df = make_df(
        spark, "key BIGINT, name STRING", [(1, "one"), (2**40, "too large")]
    )
    assert join_lookup(facts_df, lookup_df, "key", "id").selectExpr(
        "count(*)", "count(name)"
    ).first() == (3_000, 1_000)


def test_hot_key_counts_are_cached_across_joins_and_jobs(
    spark, data_dir, as_if_large, monkeypatch
):
    counted_files = []
    original_count = hot_keys._count
    monkeypatch.setattr(hot_keys, "_found", {})
    monkeypatch.setattr(
        hot_keys,
        "_count",
        lambda keys_df, *args: counted_files.extend(keys_df.inputFiles())
        or original_count(keys_df, *args),
    )
    for query in (
        money.convert_currency,
        money.augment_transactions,
        money.sector_shares,
        money.transaction_breakdown,
    ):
        query(spark, data_dir)
    assert sorted(Path(file).stem for file in counted_files) == [
        "activity_sectors",
        "aid_transactions",
        "recipient_places",
    ]


def test_breakdown_matches_reference_sql_with_skew_on_both_join_sides(
    spark, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 3)
    rows = money.transaction_breakdown(spark, data_dir).collect()
    assert_same_rows(rows, run_sql(data_dir, money_sql.TRANSACTION_BREAKDOWN)[1])


def test_batch_with_many_keys_does_not_shuffle_bucketed_table(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BATCH_KEYS", 3)
    (filtered_df,) = skew.prefilter_bucketed_tables(
        [stage_bucketed(skewed, "id")], spark.range(20).selectExpr("id % 10 AS id")
    )
    assert filtered_df.count() == 10 and not re.search(
        r"Exchange\nInput [^\n]*value#", get_query_plan(filtered_df)
    )


def test_nearest_sources_on_layered_dag_stages_one_row_per_node(spark, monkeypatch):
    nodes = [f"{level:03d}{side}" for level in range(100) for side in "ab"]
    edges = [
        (source, target)
        for source in nodes
        for target in nodes
        if int(target[:3]) == int(source[:3]) + 1
    ]
    staged_row_counts = []
    original_stage = Workspace.stage

    def spy_stage(workspace, df):
        staged_df = original_stage(workspace, df)
        if "way" in staged_df.columns:
            staged_row_counts.extend(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in staged_df.inputFiles()
            )
        return staged_df

    monkeypatch.setattr(Workspace, "stage", spy_stage)
    result_df = nearest_sources(
        make_df(spark, "node STRING", zip(nodes)), make_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(result_df.collect(), expected.find_nearest_sources(nodes, edges))
    assert sum(staged_row_counts) == len(nodes)
