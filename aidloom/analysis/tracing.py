"""Trace spending back through the graph of activity funding to the original funders.

An activity's *final* spending is its total payments minus transfers to other reporting activities, so each amount is
counted only where it leaves the graph. Each activity is modelled as a pool of funds: its outflows are attributed pro
rata to its inflows, and any shortfall is attributed to the activity's own organisation.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from aidloom.analysis.matching import payments_between_activities
from aidloom.analysis.spending import IS_SPENDING
from aidloom.operators.graphs import filter_edges_by_nodes
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import Lookup, LookupJoin, join_lookup
from aidloom.runtime.scratch import stage, steps
from aidloom.runtime.session import map_concurrently

NEGLIGIBLE_USD = 0.005
# A node is eliminated only if the net number of added edges is at most this value times the iteration count. Dense
# cycles are therefore left intact if they converge quickly, and eliminated if they don't.
MAX_ADDED_ROUTES = 16

_ORIGIN_COLUMNS = ["origin_ref", "origin_kind"]
_UNRESOLVED_AMOUNT_EXPR = (
    "coalesce(sum(IF(activity IS NULL AND funder IS NOT NULL, part, 0)), 0)"
)


def trace_funds_to_origin(converted: DataFrame) -> DataFrame:
    """Return final spending per original funder, with the USD-weighted ``mean_hops`` between activities.

    ``origin_kind`` indicates where the path ended:

    - ``own_funds``: at an activity that paid more than it received;
    - ``outside_funder``: at incoming funds from a provider that does not report the funding activity;
    - ``untraced``: in a cycle that no origin funds.

    Paths of any length are followed until at most half a cent in total is unresolved, so the rows sum to the total
    final spending.

    Each iteration propagates all amounts back one edge and eliminates some nodes from the graph. Chains and cycles
    therefore shrink by a constant fraction per iteration, and a cycle reduced to a self-loop is solved exactly, however
    small its outflow.
    """
    pools, inflows = _build_funding_pools(converted)
    # Spending is an edge with a null ``activity`` and a ``part`` in USD. An edge's ``length`` is ``part`` times hops.
    spending = pools.where("final > 0").selectExpr(
        "NULL", "activity", "NULL", "'untraced'", "final", "0"
    )
    initial_edges = (
        _build_funding_routes(pools, inflows)
        .selectExpr("*", "IF(funder IS NULL, 0, part) AS length")
        .union(spending)
    )
    with steps(converted.sparkSession, "trails") as checkpoints:
        edges, unresolved_usd = checkpoints.measure(
            initial_edges, _UNRESOLVED_AMOUNT_EXPR
        )
        for iteration in count():
            if unresolved_usd <= NEGLIGIBLE_USD:
                break
            nodes = checkpoints.stage(_select_nodes_to_eliminate(edges, iteration))
            edges, unresolved_usd = checkpoints.measure(
                _eliminate_nodes(edges, nodes), _UNRESOLVED_AMOUNT_EXPR, replacing=edges
            )
            checkpoints.free(nodes)
    resolved = edges.where("activity IS NULL AND funder IS NULL AND part > 0")
    return summarise(
        resolved,
        _ORIGIN_COLUMNS,
        mean_hops="sum(length) / sum(part)",
        spent_usd="sum(part)",
    )


def _select_nodes_to_eliminate(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each reached node's self-loop length, outgoing weight (``leaves``) and elimination flag (``bypass``).

    A node is eliminated only if its hash is lower than those of all its neighbours, so the selected nodes form an
    independent set.
    """
    endpoints = edges.selectExpr(
        "part",
        "length",
        "stack(2, activity, funder, true, funder, activity, false) AS (own, other, is_out)",
    )
    endpoints = endpoints.where("own IS NOT NULL").selectExpr(
        "*", "own AS activity", "own <=> other AS is_loop"
    )
    node_stats = summarise(
        endpoints,
        ["activity"],
        is_reached="bool_or(NOT is_out AND NOT is_loop)",
        ins="count_if(NOT is_out AND other != own)",
        outs="count_if(is_out AND NOT is_loop)",
        leaves="sum(IF(is_out AND NOT is_loop, part, 0))",
        loop_length="sum(IF(is_out AND is_loop, length, 0))",
        is_lowest=f"coalesce(bool_and(IF(other != own, xxhash64(own, {iteration}) < xxhash64(other, {iteration}), NULL)), false)",
    )
    bypass_expr = f"is_lowest AND double(ins) * outs <= ins + outs + {MAX_ADDED_ROUTES * (iteration + 1)} AS bypass"
    return node_stats.where("is_reached AND leaves > 0").selectExpr(
        "activity", "leaves", "loop_length", bypass_expr
    )


def _eliminate_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remove self-loops, then extend spending edges and edges into eliminated nodes by one hop."""
    normalised = join_lookup(
        edges.where("activity IS NOT NULL"), nodes, "activity", "funder, origin_ref"
    )
    normalised = normalised.where(
        "leaves IS NOT NULL AND NOT funder <=> activity"
    ).selectExpr(
        "activity",
        "funder",
        *_ORIGIN_COLUMNS,
        "part / leaves AS part",
        "(length + part * loop_length / leaves) / leaves AS length",
    )
    current_edges = normalised.union(edges.where("activity IS NULL"))
    unresolved = current_edges.where("funder IS NOT NULL")
    funder_join = LookupJoin(edges.where("funder IS NOT NULL"), "funder", "activity")
    flagged = funder_join(
        unresolved, nodes.selectExpr("activity AS funder", "bypass"), more_to_come=True
    )
    next_hops = normalised.selectExpr(
        "activity AS funder",
        "struct(funder, origin_ref, origin_kind, part, length) AS next",
    )
    extended = funder_join(
        flagged,
        Lookup(
            next_hops,
            "bypass OR activity IS NULL",
            edges.selectExpr("activity AS funder"),
        ),
    )
    extended = extended.selectExpr(
        "activity",
        "IF(next IS NULL AND activity IS NOT NULL, funder, next.funder) AS funder",
        *(
            f"IF(next IS NULL, {name}, next.{name}) AS {name}"
            for name in _ORIGIN_COLUMNS
        ),
        "coalesce(part * next.part, part) AS part",
        "coalesce(length * next.part + part * next.length, length) AS length",
    )
    updated_edges = extended.union(current_edges.where("funder IS NULL"))
    return summarise(
        updated_edges,
        ["activity", "funder", *_ORIGIN_COLUMNS],
        part="sum(part)",
        length="sum(length)",
    )


def _build_funding_routes(pools: DataFrame, inflows: DataFrame) -> DataFrame:
    """Build edges weighted by the fraction (``part``) of each pool from each ``funder``, or from an origin if null."""
    origin_kind_expr = "IF(funder IS NULL, 'outside_funder', 'untraced') AS origin_kind"
    own_funds = pools.where("size > received").selectExpr(
        "activity", "NULL", "owner", "'own_funds'", "size - received"
    )
    sources = inflows.selectExpr(
        "activity", "funder", "origin_ref", origin_kind_expr, "usd"
    ).union(own_funds)
    with_pool_size = join_lookup(
        sources, pools.select("activity", "size"), "activity", "funder, origin_ref"
    )
    return with_pool_size.selectExpr("* EXCEPT (usd, size)", "usd / size AS part")


def _build_funding_pools(converted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the funding pools and their inflows (see `_compute_net_inflows`).

    Each pool row holds an activity's ``owner``, ``final`` spending, USD ``received`` and pool ``size``.
    """
    transactions = converted.where("value_usd IS NOT NULL").selectExpr(
        "* EXCEPT (aididentifier)",
        "coalesce(aididentifier, concat('#', _link_activity)) AS aididentifier",
    )
    activity_totals = summarise(
        transactions.selectExpr("*", "aididentifier AS activity"),
        ["activity"],
        owner="min(reportingorg_ref)",
        paid=f"coalesce(sum(value_usd) FILTER (WHERE {IS_SPENDING}), 0)",
    )
    reported_flows = summarise(
        payments_between_activities(transactions).where(
            "receiver IS NOT NULL AND NOT funder <=> receiver"
        ),
        ["receiver", "funder", "providerorg_ref", "is_sent"],
        usd="sum(value_usd)",
    )
    activity_totals, reported_flows = map_concurrently(
        converted.sparkSession,
        lambda df: stage(df, "flows"),
        [activity_totals, reported_flows],
    )
    inflows = stage(
        _compute_net_inflows(
            reported_flows, activity_totals.selectExpr("activity AS node")
        ),
        "inflows",
    )
    endpoints = inflows.selectExpr(
        "stack(2, activity, usd, 0D, funder, 0D, usd) AS (activity, received, passed_on)"
    )
    transfer_totals = summarise(
        endpoints, ["activity"], received="sum(received)", passed_on="sum(passed_on)"
    )
    pools = activity_totals.join(transfer_totals, "activity", "left").fillna(0)
    size_expr = "greatest(received, paid, passed_on) AS size"
    return (
        pools.selectExpr(
            "activity", "owner", "paid - passed_on AS final", "received", size_expr
        ),
        inflows,
    )


def _compute_net_inflows(reported_flows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each activity's net USD inflow from each ``funder`` activity or external ``origin_ref``.

    A flow reported by both sender and receiver is deduplicated by taking the larger amount.
    """
    incoming = filter_edges_by_nodes(reported_flows, nodes, "receiver", "funder")
    flows = join_lookup(
        incoming,
        nodes.selectExpr("node AS funder", "true AS reports"),
        "funder",
        "receiver",
    )
    flows = flows.selectExpr(
        "receiver AS activity",
        "IF(reports, funder, NULL) AS funder",
        "IF(reports, NULL, providerorg_ref) AS origin_ref",
        "is_sent",
        "usd",
    )
    max_reported_usd = (
        "greatest(sum(usd) FILTER (WHERE is_sent), sum(usd) FILTER (WHERE NOT is_sent))"
    )
    return summarise(
        flows, ["activity", "funder", "origin_ref"], usd=max_reported_usd
    ).where("usd > 0")
