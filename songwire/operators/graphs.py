"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is checkpointed to shared storage, which truncates the lineage and limits the cost
of a lost executor to one iteration. Every join is salted or broadcast to handle high-degree nodes.
"""

import itertools
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.operators.lookup import KeySalter, join_lookup_table
from songwire.storage.scratch import (
    Measured,
    cached,
    checkpointed,
    iteration_steps,
    checkpoint_with_metrics,
)


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each distinct ``node`` by following ``parent`` pointers.

    ``complete`` is true if the root has no parent, and false if its parent is missing from
    ``nodes``. If the path reaches a cycle, the root and depth are null.
    """
    all_nodes = checkpoint_with_metrics(nodes)
    with iteration_steps(nodes.sparkSession) as checkpoint:
        edges = all_nodes.frame.filter(F.col("parent").isNotNull())
        paths = checkpointed(_find_terminal_nodes(edges, checkpoint))
    node_lookup = all_nodes.select(
        F.col("node").alias("at"), F.lit(True).alias("exists")
    )
    ended = F.col("ended")
    exists = F.col("exists").isNotNull()
    children = join_lookup_table(paths, node_lookup, ["at"]).select(
        "node",
        F.when(ended & exists, F.col("at"))
        .when(ended, F.col("came_from"))
        .alias("root"),
        F.when(ended & exists, F.col("steps"))
        .when(ended, F.col("steps") - 1)
        .alias("depth"),
        (ended & exists).alias("complete"),
    )
    root_nodes = all_nodes.frame.filter(F.col("parent").isNull())
    roots = root_nodes.selectExpr(
        "node", "node AS root", "0 AS depth", "true AS complete"
    )
    return children.unionByName(roots)


def _find_terminal_nodes(
    edges: DataFrame, checkpoint: Callable[..., Measured]
) -> DataFrame:
    """Follow each node's path until ``at`` is an id with no outgoing edge.

    Uses pointer jumping: each iteration extends every active path with the path of the node it has
    reached, doubling its length, and removes finished paths from the active set. The shortest
    active path that can finish always does, so if none finishes, the rest lead into cycles.
    """
    path = F.struct("at", "came_from", "steps", "ended")
    active_count = F.count_if(~F.col("ended"))
    initial_paths = edges.selectExpr(
        "node", "parent AS at", "node AS came_from", "1L AS steps", "false AS ended"
    )
    all_paths = current = checkpoint(initial_paths, open=active_count)
    finished = current.frame.limit(0)
    prev_active_count = 0
    while current.metrics["open"] not in (0, prev_active_count):
        prev_active_count = current.metrics["open"]
        next_paths = all_paths.select(F.col("node").alias("at"), path.alias("onward"))
        extended = join_lookup_table(
            current.frame.filter("NOT ended"), next_paths, ["at"]
        ).selectExpr(
            "node",
            "coalesce(onward.at, at) AS at",
            "coalesce(onward.came_from, came_from) AS came_from",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.ended, true) AS ended",
        )
        if current.rows > prev_active_count:
            finished = finished.union(current.frame.filter("ended"))
        finished_bytes = all_paths.size_bytes if current.rows > prev_active_count else 0
        current = checkpoint(extended, open=active_count)
        all_paths = replace(
            all_paths,
            frame=finished.union(current.frame),
            size_bytes=finished_bytes + current.size_bytes,
        )
    return all_paths.frame


def connected_components(edges: DataFrame) -> Measured:
    """Assign a ``component`` label to each ``node`` of the edges (``a``, ``b``), ignoring self-loops.

    Randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the minimum of
    itself and its neighbours in a pseudo-random order. This removes a constant fraction of the
    nodes in expectation and never adds an edge, so even a long chain takes O(log n) iterations.
    Two out of three iterations order by node id instead, which collapses a star centred on its
    smallest node in one step, whereas a random order would only halve it.
    """
    with iteration_steps(edges.sparkSession) as checkpoint:
        merges, remaining = [], checkpoint(_simplify_edges(edges))
        for seed in itertools.count():
            symmetric_edges = remaining.frame.selectExpr(
                "stack(2, a, b, b, a) AS (node, neighbour)"
            )
            min_key = F.min(
                F.least(
                    _random_order_key("node", seed),
                    _random_order_key("neighbour", seed),
                )
            )
            merges.append(
                checkpoint(
                    symmetric_edges.groupBy("node").agg(
                        min_key["node"].alias("component")
                    )
                )
            )
            contracted = relabel(
                relabel(remaining.frame, "a", merges[-1]), "b", merges[-1]
            )
            remaining = checkpoint(_simplify_edges(contracted))
            if not remaining.rows:
                break
        labels = merges.pop()
        for prev_merge in reversed(merges):
            labels = checkpoint(relabel(prev_merge.frame, "component", labels))
        return checkpoint_with_metrics(labels.frame)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _random_order_key(node_col: str, seed: int) -> Column:
    order = F.xxhash64(F.lit(str(seed)), node_col) if seed % 3 == 2 else F.lit(0)
    return F.struct(order.alias("order"), F.col(node_col).alias("node"))


def relabel(df: DataFrame, column: str, labels: Measured) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, keeping unlabelled ids as is."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_lookup_table(df, label_lookup, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges (``source``, ``target``, ``weight``).

    Returns each ``node`` with its incoming ``weight`` and its ``score``. Dangling nodes distribute
    their score evenly across all nodes. Only the inflow along edges is stored per node; the rest is
    a uniform base score, chosen so that the scores sum to 1.
    """
    edges = checkpoint_with_metrics(edges).frame
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    totals = F.sum("sent").alias("sent"), F.sum("got").alias("weight")
    nodes = checkpoint_with_metrics(endpoints.groupBy("node").agg(*totals))
    outgoing = join_lookup_table(
        edges, nodes.select(F.col("node").alias("source"), "sent"), ["source"]
    )
    transitions = outgoing.selectExpr(
        "source AS node", "target", "weight / sent AS share"
    )
    # If nodes cannot be broadcast, salt and partition the edges once so only scores are shuffled.
    salter = None if nodes.fits_broadcast else KeySalter(transitions, ["node"])
    if salter:
        n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        transitions = salter.spread(transitions).repartition(n_partitions, *salter.keys)

    def compute_score(base_score: float) -> Column:
        return base_score + damping * F.coalesce("inflow", F.lit(0.0))

    inflow = checkpoint_with_metrics(
        nodes.frame.limit(0).select("node", F.lit(0.0).alias("inflow"))
    )
    base_score = 1 / max(nodes.rows, 1)
    with cached(transitions), iteration_steps(edges.sparkSession) as checkpoint:
        for _ in range(iterations if nodes.rows else 0):
            if salter:
                joined = transitions.join(
                    salter.replicate(inflow.frame), salter.keys, "left"
                )
            else:
                joined = transitions.join(inflow.hinted(), "node", "left")
            next_inflow = joined.groupBy(F.col("target").alias("node")).agg(
                F.sum(compute_score(base_score) * F.col("share")).alias("inflow")
            )
            inflow = checkpoint(next_inflow, total=F.sum("inflow"))
            base_score = (1 - damping * inflow.metrics["total"]) / nodes.rows
        inflow = checkpoint_with_metrics(inflow.frame)
    ranked = nodes.frame.join(inflow.hinted(), "node", "left")
    return ranked.select("node", "weight", compute_score(base_score).alias("score"))
