"""Graph algorithms on DataFrames.

Each iteration is checkpointed to the shared folder to truncate lineage, and is deleted once the next one is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from aidloom.operators.grouping import summarise
from aidloom.operators.skew import MAX_BATCH_KEYS, LookupJoin, join_lookup
from aidloom.runtime.scratch import stage, stage_and_observe, steps
from aidloom.runtime.sizing import is_small


def filter_edges_by_nodes(
    edges: DataFrame, nodes: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Return the edges whose ``endpoint`` column matches one of ``nodes``, which must be distinct."""
    node_lookup = nodes.selectExpr(f"node AS {endpoint}", "true AS is_node")
    return (
        join_lookup(edges, node_lookup, endpoint, other_endpoint)
        .where("is_node")
        .drop("is_node")
    )


def trace_roots(nodes: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following ``parent``; both are null in or below a cycle.

    Each column in ``sum_columns`` is summed over the node and all of its descendants.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of a million nodes takes twenty.
    Sums are computed in the same pass: a node pointing ``k`` levels up sends that ancestor its subtotal of the ``k``
    levels below it. Once an iteration resolves no new roots, all remaining nodes are in or below cycles.
    """
    initial_state = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS above",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS done",
        *sum_columns,
    )
    with steps(nodes.sparkSession, "roots") as checkpoints:
        state, pending_count = checkpoints.measure(initial_state, "count_if(NOT done)")
        previous_count = None
        while pending_count not in (0, previous_count):
            previous_count = pending_count
            state, pending_count = checkpoints.measure(
                _jump_pointers(state, sum_columns),
                "count_if(NOT done)",
                replacing=state,
            )
    return state.selectExpr(
        "node",
        "IF(done, above, NULL) AS root",
        "IF(done, depth, NULL) AS depth",
        *sum_columns,
    )


def _jump_pointers(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    pending = state.where("NOT done")
    ancestors = state.selectExpr("node AS above", "struct(above, depth, done) AS next")
    advanced = join_lookup(pending, ancestors, "above", "node").selectExpr(
        "node", "next.above", "depth + next.depth AS depth", "next.done", *sum_columns
    )
    next_state = state.where("done").unionByName(advanced)
    if sum_columns:
        subtotals = summarise(
            pending, ["above"], **{f"_{name}": f"sum({name})" for name in sum_columns}
        )
        next_state = next_state.join(
            subtotals.withColumnRenamed("above", "node"), "node", "left"
        ).selectExpr(
            "node",
            "above",
            "depth",
            "done",
            *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in sum_columns),
        )
    return next_state.hint("rebalance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges (``source``, ``target``) with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    oriented_edges = edges.where("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with steps(edges.sparkSession, "components") as checkpoints:
        oriented_edges, changed_count = checkpoints.measure(oriented_edges.distinct())
        while changed_count:
            min_neighbours = summarise(
                oriented_edges, ["high"], lowest="min(low)"
            ).withColumnRenamed("high", "low")
            large_star = join_lookup(
                oriented_edges, min_neighbours, "low", "high"
            ).selectExpr(
                "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
            )
            small_star = LookupJoin(oriented_edges, "high", "low")(
                large_star, summarise(large_star, ["high"], lowest="min(low)")
            ).selectExpr(
                "IF(low = lowest, high, low) AS high",
                "lowest AS low",
                "moved OR low != lowest AS moved",
            )
            deduplicated = summarise(
                small_star, ["high", "low"], moved="bool_or(moved)"
            )
            oriented_edges, changed_count = checkpoints.measure(
                deduplicated, "count_if(moved)", replacing=oriented_edges
            )
    return oriented_edges.selectExpr("high AS node", "low AS component")


def nearest_sources(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its in-degree (``inflows``), nearest source (``origin``) and distance (``hops``).

    A source is a node with no incoming edges; ties go to the smallest one. ``edges`` (``source``, ``target``) must be
    distinct. Chains of nodes with in-degree 1 are first contracted by `trace_roots`, so the search takes one iteration
    per junction rather than per hop. An iteration writes only the junctions whose path it improves, and while those
    are few it shuffles neither the edges nor the previously found paths.
    """
    edges = stage(edges, "edges")
    in_degrees = summarise(
        edges,
        ["target"],
        inflows="count(*)",
        parent="IF(count(*) = 1, min(source), NULL)",
    )
    nodes = stage(
        nodes.join(
            in_degrees.withColumnRenamed("target", "node"), "node", "left"
        ).fillna(0),
        "nodes",
    )
    chain_roots = trace_roots(nodes)
    contracted_edges = edges.join(
        nodes.where("inflows > 1").selectExpr("node AS target"), "target", "left_semi"
    )
    contracted_edges = LookupJoin(edges, "source", "target")(
        contracted_edges, chain_roots.withColumnRenamed("node", "source")
    )
    contracted_edges = summarise(
        contracted_edges.where("root IS NOT NULL"),
        ["root", "target"],
        length="min(depth) + 1",
    )
    sources = nodes.where("inflows = 0").selectExpr(
        "node AS root", "struct(0 AS hops, node AS origin) AS way"
    )
    shortest_paths = _compute_shortest_paths(sources, contracted_edges)
    distances = join_lookup(chain_roots, shortest_paths, "root", "node").selectExpr(
        "node", "way.hops + depth AS hops", "way.origin"
    )
    return nodes.select("node", "inflows").join(distances, "node")


def _compute_shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest path (``way``) to every reachable ``root``.

    The frontier's total out-degree (``onward``) bounds the size of the next iteration.
    """
    with steps(edges.sparkSession, "sources") as checkpoints:
        staged_edges = checkpoints.stage(edges)
        out_degrees = summarise(staged_edges, ["root"], onward="count(*)")
        edges = checkpoints.stage(
            join_lookup(
                staged_edges,
                out_degrees.withColumnRenamed("root", "target"),
                "target",
                "root",
            )
        )
        frontier, candidate_count = checkpoints.measure(
            sources.join(out_degrees, "root", "left"),
            "sum(onward)",
            replacing=staged_edges,
        )
        join_on_root = LookupJoin(edges, "root", "target")
        frontiers = [frontier]
        while candidate_count:
            can_broadcast = candidate_count <= MAX_BATCH_KEYS
            active, known_paths = frontier.where("onward > 0").drop(
                "onward"
            ), checkpoints.union(frontiers)
            candidates = (
                edges.join(broadcast(active), "root")
                if can_broadcast
                else join_on_root(edges, active)
            )
            candidates = candidates.where("way IS NOT NULL").selectExpr(
                "target AS root",
                "struct(way.hops + length AS hops, way.origin) AS way",
                "onward",
            )
            if can_broadcast and not is_small(known_paths):
                known_paths = known_paths.join(
                    broadcast(candidates.select("root")), "root", "left_semi"
                )
            paths = known_paths.selectExpr("*", "false AS is_new").union(
                candidates.selectExpr("*", "true")
            )
            improved = summarise(
                paths, ["root"], first="min(struct(way, is_new, onward))"
            ).where("first.is_new")
            frontier, candidate_count = checkpoints.measure(
                improved.select("root", "first.way", "first.onward"), "sum(onward)"
            )
            frontiers.append(frontier)
        checkpoints.free(edges)
        return summarise(checkpoints.union(frontiers), ["root"], way="min(way)")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score`` and its total incoming and outgoing weight.

    Runs exactly ``iterations`` iterations. A score is the rank ``received`` along edges plus a uniform share of all
    rank that was not propagated. The propagated total is observed while an iteration is written, so each iteration
    needs only one join and one aggregation.
    """
    edges = stage(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, paid, got)"
    )
    nodes = summarise(endpoints, ["node"], weight_out="sum(paid)", weight_in="sum(got)")
    nodes, node_count = stage_and_observe(nodes, "nodes", "greatest(count(*), 1)")
    join_on_source = LookupJoin(edges, "source", "target")
    weighted_edges = join_on_source(
        edges, nodes.selectExpr("node AS source", "weight_out")
    )
    received = nodes.limit(0).selectExpr("node AS source", "0D AS received")
    base_score = 1 / node_count
    with steps(edges.sparkSession, "scores") as checkpoints:
        transitions = checkpoints.stage(
            weighted_edges.selectExpr(
                "source", "target", f"{damping}D * weight / weight_out AS part"
            )
        )
        for _ in range(iterations):
            score_expr = f"coalesce(received, 0) + {base_score}D"
            contributions = summarise(
                join_on_source(transitions, received),
                ["target"],
                received=f"sum(part * ({score_expr}))",
            )
            received, total_received = checkpoints.measure(
                contributions.toDF("source", "received"),
                "sum(received)",
                replacing=received,
            )
            base_score = (1 - (total_received or 0)) / node_count
        checkpoints.free(transitions)
    ranked = nodes.join(received.toDF("node", "received"), "node", "left")
    return ranked.selectExpr(
        "* EXCEPT (received)", f"coalesce(received, 0) + {base_score}D AS score"
    )
