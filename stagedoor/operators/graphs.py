"""Iterative graph algorithms. Each step is checkpointed to shared storage, so executor loss recomputes only that step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from stagedoor.operators.sizing import broadcast_if_small, repartition_for_fanout
from stagedoor.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node connected to it.

    Each task first merges its edges locally. Alternating large-star and small-star operations then converge
    in a logarithmic number of steps, even for long chains (Kiveris et al., SoCC 2014).
    """
    links = edges.toDF("node", "component").filter("node != component")
    links = materialize(links.mapInArrow(_merge_locally, links.schema))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.union(links.select("component", "component").distinct())


def compute_local_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's integer edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``next`` pointers (another node, or null) to find each ``node``'s root and its distance in ``hops``.

    ``root`` is the terminal node of the path, or the smallest node of the cycle that the path enters.
    """
    # Pointer jumping: each join doubles the walk length. Terminal nodes are treated as self-loops.
    successors = materialize(links.selectExpr("node", "coalesce(next, node) AS next"))
    walks = _extend_walks_until_converged(
        successors.selectExpr("node", "next", "next AS reached", "node AS smallest")
    )
    with_roots = walks.join(
        walks.selectExpr("node AS reached", "smallest AS root"), "reached"
    )

    # Break each cycle at its root, then count hops in a second traversal.
    is_root = col("node") == col("root")
    walks = materialize(
        with_roots.select(
            "node",
            "root",
            when(is_root, col("node")).otherwise(col("next")).alias("reached"),
            (~is_root).cast("bigint").alias("hops"),
        )
    )
    while not walks.filter("reached != root").isEmpty():
        walks = materialize(_double_hops(_double_hops(walks)))
    return walks.drop("reached")


def bipartite_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct, undirected edges between ``left`` and ``right`` nodes.

    Returns ``side``, ``node``, ``degree`` and ``score``. Edges stay partitioned by their left node and
    only the right nodes' scores are exchanged, so put the smaller side on the right. A left score
    depends only on the previous iteration's right scores, so tracking the right scores of two
    consecutive iterations lets one pass over the edges advance both by two iterations.
    """
    if iterations <= 0 or iterations % 2:
        raise ValueError("iterations must be a positive, even number")
    cached_edges = repartition_for_fanout(edges, "left").withColumn(
        "left_degree", count("*").over(Window.partitionBy("left"))
    )
    cached_edges.persist()
    try:
        # Scores are scaled to start at 1. The previous iteration's score is null before the first pass.
        degrees = cached_edges.groupBy("right").agg(count("*").alias("degree"))
        right_scores = materialize(
            degrees.selectExpr("*", "double(null) AS earlier", "1D AS score")
        )
        for _ in range(iterations // 2):
            right_scores = materialize(
                _advance_two_iterations(cached_edges, right_scores, damping)
            )
        by_left_node = cached_edges.join(
            broadcast_if_small(right_scores), "right"
        ).groupBy("left", "left_degree")
        left_scores = materialize(
            by_left_node.agg(
                _apply_damping(expr("sum(earlier / degree)"), damping).alias("score")
            )
        )
    finally:
        cached_edges.unpersist()

    nodes = left_scores.selectExpr(
        "'left' AS side", "left AS node", "left_degree AS degree", "score"
    ).union(right_scores.selectExpr("'right'", "right", "degree", "score"))
    return nodes.withColumn("score", col("score") / max(1, nodes.count()))


def _advance_two_iterations(
    edges: DataFrame, right_scores: DataFrame, damping: float
) -> DataFrame:
    """Propagate the right nodes' previous and current scores to the left nodes and back."""

    def propagate_to_left(score_col: str) -> Column:
        contribution_sum = F.sum(col(score_col) / col("degree")).over(
            Window.partitionBy("left")
        )
        return coalesce(_apply_damping(contribution_sum, damping), lit(1.0)).alias(
            score_col
        )

    def propagate_to_right(score_col: str) -> Column:
        return _apply_damping(
            F.sum(col(score_col) / col("left_degree")), damping
        ).alias(score_col)

    joined = edges.join(broadcast_if_small(right_scores), "right")
    propagated = joined.select(
        "right",
        "degree",
        "left_degree",
        propagate_to_left("earlier"),
        propagate_to_left("score"),
    )
    return propagated.groupBy("right", "degree").agg(
        propagate_to_right("earlier"), propagate_to_right("score")
    )


def _apply_damping(contribution_sum: Column, damping: float) -> Column:
    return 1 - damping + damping * contribution_sum


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with a star forest that has the same connected components."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        stars = compute_local_stars(
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns)
        )
        yield pa.record_batch(
            [nodes.take(endpoints) for endpoints in stars], schema=batch.schema
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node is either a leaf with one edge to a smaller node or a root with only incoming edges."""
    endpoints = links.selectExpr(
        "inline(array(struct(node, 1 AS out), struct(component AS node, 0 AS out)))"
    )
    node_checks = endpoints.groupBy("node").agg(
        ((F.max("out") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_checks.filter("tangled").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("smallest")
    )
    target = coalesce("smallest", "component").alias("component")
    return links.join(min_neighbours, "component", "left").select("node", target)


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("component").alias("smallest"))
    source = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    return (
        links.join(min_neighbours, "node")
        .select(source.alias("node"), col("smallest").alias("component"))
        .distinct()
    )


def _extend_walks_until_converged(walks: DataFrame) -> DataFrame:
    """Extend walks until all end on a cycle and those that start on a cycle have fully traversed it.

    All endpoints are on cycles once no two of them reach the same node. A cycle is fully traversed
    once each of its nodes has seen the same minimum node as its successor.
    """
    while True:
        walks = materialize(_double_walks(_double_walks(walks)))
        endpoints = walks.join(
            walks.select(col("reached").alias("node")).distinct(), "node", "left_semi"
        )
        with_successors = endpoints.join(
            walks.selectExpr("node AS next", "smallest AS smallest_of_next"), "next"
        )
        checks = with_successors.selectExpr(
            "count(DISTINCT reached) = count(*)",
            "count_if(smallest != smallest_of_next) = 0",
        )
        if all(checks.first()):
            return walks


def _double_walks(walks: DataFrame) -> DataFrame:
    next_segments = walks.selectExpr(
        "node AS reached", "reached AS further", "smallest AS smallest_further"
    )
    return walks.join(next_segments, "reached").selectExpr(
        "node",
        "next",
        "further AS reached",
        "least(smallest, smallest_further) AS smallest",
    )


def _double_hops(walks: DataFrame) -> DataFrame:
    next_segments = walks.selectExpr(
        "node AS reached", "reached AS further", "hops AS hops_further"
    )
    return walks.join(next_segments, "reached").selectExpr(
        "node", "root", "further AS reached", "hops + hops_further AS hops"
    )
