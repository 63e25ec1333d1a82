"""Graph reports on activities and organisations, based on declared relations and funding flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidloom.analysis.budgets import extract_payments
from aidloom.analysis.spending import IS_DISBURSEMENT, IS_INCOMING
from aidloom.operators.currency import CurrencyConversion
from aidloom.operators.flatten import NestedRecords
from aidloom.operators.graphs import (
    connected_components,
    filter_edges_by_nodes,
    nearest_sources,
    page_rank,
    trace_roots,
)
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup
from aidloom.runtime.scratch import stage

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def _build_activity_nodes(records: NestedRecords) -> DataFrame:
    activities = records.table(
        "activity", {"aididentifier": "string", "prefix": "string"}, keep_empty=True
    )
    return activities.where("aididentifier IS NOT NULL").withColumnRenamed(
        "aididentifier", "node"
    )


def _build_relation_edges(records: NestedRecords, nodes: DataFrame) -> DataFrame:
    relations = records.table(
        "relatedactivity", dict.fromkeys(["aididentifier", "ref", "type"], "string")
    )
    edges = relations.selectExpr(
        "aididentifier AS source", "ref AS target", "type"
    ).where("source != target")
    return filter_edges_by_nodes(edges, nodes, "target", "source")


def _resolve_parents(records: NestedRecords) -> DataFrame:
    nodes = _build_activity_nodes(records).select("node").distinct()
    parent_edges = (
        _build_relation_edges(records, nodes)
        .where("type = '1'")
        .selectExpr("source AS node", "target")
    )
    return summarise(
        parent_edges.union(nodes.selectExpr("node", "NULL")),
        ["node"],
        parent="min(target)",
    )


def activity_hierarchy(records: NestedRecords) -> DataFrame:
    """Return each activity's ``parent``, top-level programme (``root``) and ``depth``.

    If an activity has several parents, the one with the smallest identifier is used.
    """
    parents = stage(_resolve_parents(records), "parents")
    return parents.join(trace_roots(parents), "node").withColumnRenamed(
        "node", "identifier"
    )


def programme_rollup(
    records: NestedRecords, conversion: CurrencyConversion
) -> DataFrame:
    """Return each activity's own spending and its total including all descendants. Parent cycles are excluded."""
    payments = extract_payments(records, ["aididentifier"], conversion)
    own_spending = summarise(payments, ["aididentifier"], own_usd="sum(value_usd)")
    nodes = _resolve_parents(records).join(
        own_spending.withColumnRenamed("aididentifier", "node"), "node", "left"
    )
    nodes = stage(
        nodes.selectExpr("node", "parent", "coalesce(own_usd, 0) AS own_usd"),
        "programmes",
    )
    totals = trace_roots(
        nodes.selectExpr("*", "1L AS members", "own_usd AS total_usd"),
        ["members", "total_usd"],
    )
    return nodes.join(totals.where("root IS NOT NULL"), "node").selectExpr(
        "node AS identifier", "members - 1 AS descendants", "own_usd", "total_usd"
    )


def related_activity_groups(records: NestedRecords) -> DataFrame:
    """Assign each activity to its connected component in the relation graph, labelled by its smallest identifier."""
    activities = stage(_build_activity_nodes(records).distinct(), "activities")
    components = connected_components(
        _build_relation_edges(records, activities.select("node").distinct())
    )
    members = activities.join(components, "node", "left").selectExpr(
        "node AS identifier", "coalesce(component, node) AS group_id", "prefix"
    )
    group_stats = summarise(
        members,
        ["group_id"],
        group_size="count(DISTINCT identifier)",
        publishers="count(DISTINCT prefix)",
    )
    return join_lookup(
        members.drop("prefix").distinct(), group_stats, "group_id", "identifier"
    )


def funding_chain_depth(activities: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each activity's number of direct ``funders`` and the ``hops`` to its nearest ``origin``.

    An origin is an activity with no funders.
    """
    nodes = activities.selectExpr("aididentifier AS node").dropna().distinct()
    edges = transactions.where(IS_INCOMING).selectExpr(
        "providerorg_provideractivityid AS source", "aididentifier AS target"
    )
    edges = filter_edges_by_nodes(
        edges.where("source != target").distinct(), nodes, "source", "target"
    )
    distances = nearest_sources(
        nodes, filter_edges_by_nodes(edges, nodes, "target", "source")
    )
    return distances.withColumnsRenamed({"node": "identifier", "inflows": "funders"})


def organisation_rank(transactions: DataFrame) -> DataFrame:
    """Compute the PageRank of organisations in the disbursement graph, with edges weighted by payment count."""
    payments = transactions.where(
        f"{IS_DISBURSEMENT} AND reportingorg_ref != receiverorg_ref"
    )
    payments = payments.selectExpr(
        "reportingorg_ref AS source", "receiverorg_ref AS target"
    )
    ranked = page_rank(
        summarise(payments, ["source", "target"], weight="count(*)"),
        PAGERANK_ITERATIONS,
        PAGERANK_DAMPING,
    )
    return ranked.toDF("organisation", "payments_out", "payments_in", "score")
