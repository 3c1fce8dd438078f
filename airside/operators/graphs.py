"""Graph algorithms that run on many graphs at once.

Edges go from ``origin`` to ``dest``, and the non-null ``graph`` columns identify their graph. Each iteration is a join
and an aggregation, with intermediate results checkpointed to shared storage. This keeps query plans short and limits
recomputation after an executor failure to a few iterations.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from airside.sources.scratch import Step, materialize, create_scratch_folder, steps
from airside.sources.tables import Table


def connected_components(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component, ignoring edge direction.

    Each iteration contracts every node into the neighbour with the smallest hash. The edge count shrinks geometrically,
    so even long paths take a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    both_directions = expr("stack(2, origin, dest, dest, origin) AS (label, neighbour)")
    adjacency = Step(edges.select(*graph, both_directions).distinct())
    labels = Step(
        adjacency.rows.select(*graph, col("label").alias("node"), "label").distinct()
    )
    seeds = count()
    endpoint_cols = ("label", "neighbour")
    while adjacency.count:
        seed = lit(next(seeds))
        hashed_nodes = [
            struct(xxhash64(seed, c).alias("lot"), col(c).alias("name"))
            for c in endpoint_cols
        ]
        merges = Step(
            adjacency.rows.groupBy(*graph, "label").agg(
                F.min(least(*hashed_nodes))["name"].alias("merged")
            )
        )
        labels = labels.followed_by(
            _remap_merged_nodes(labels.rows, graph, "label", merges.rows)
        )
        contracted = _remap_merged_nodes(
            _remap_merged_nodes(adjacency.rows, graph, "label", merges.rows),
            graph,
            "neighbour",
            merges.rows,
        )
        adjacency = adjacency.followed_by(
            contracted.filter(col("label") != col("neighbour")).distinct()
        )
        merges.discard()
    adjacency.discard()
    return labels.rows


def _remap_merged_nodes(
    df: DataFrame, graph: Sequence[str], node_col: str, merges: DataFrame
) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("label", node_col), [*graph, node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("merged", node_col)).drop("merged")


def all_pairs_shortest_paths(edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Find the minimum ``hops`` for each reachable ordered node pair, and the minimum ``length`` at that hop count.

    ``edges`` has one row with a ``length`` per ordered pair of distinct nodes. A breadth-first search runs from
    all nodes at once, extending only the pairs found in the previous iteration.
    """
    spark = edges.sparkSession
    pair_key = [*graph, "origin", "dest"]
    new_paths = edges.select(*pair_key, "length", lit(1).alias("hops"))
    paths_table = Table(
        create_scratch_folder(spark, "paths"), new_paths.schema, ("hops",)
    )
    for hops in count(1):
        if not paths_table.append(new_paths)["rows"]:
            return paths_table.read(spark)
        visited = paths_table.read(spark)
        frontier = visited.filter(col("hops") == hops).selectExpr(
            *graph, "origin", "dest AS via", "length AS so_far"
        )
        next_edges = visited.filter(col("hops") == 1).selectExpr(
            *graph, "origin AS via", "dest", "length"
        )
        new_paths = (
            frontier.join(next_edges, [*graph, "via"])
            .filter(col("origin") != col("dest"))
            .groupBy(*pair_key)
            .agg(F.min(col("so_far") + col("length")).alias("length"))
            .join(visited.select(*pair_key), pair_key, "left_anti")
            .withColumn("hops", lit(hops + 1))
        )


def pagerank(
    edges: DataFrame,
    graph: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_write: int = 10,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given one edge with a positive ``weight`` per ordered pair.

    Dangling nodes distribute their score uniformly over their graph. This matches the teleport distribution, so it
    only scales all scores equally and is accounted for by normalising at the end. Iteration stops once the change
    in scores is small enough to bound each graph's L1 error below ``tolerance``.
    """
    graph, node_key = list(graph), [*graph, "node"]
    contraction = damping**steps_per_write
    max_relative_change = F.max(F.abs(col("earlier") / col("score") - 1))
    with steps() as checkpoint:
        transitions = checkpoint(
            _transition_probabilities(checkpoint(edges).rows, graph, damping)
        ).rows
        scores = Step(
            transitions.filter("stays").select(*node_key, lit(1.0).alias("score")),
            moved=F.max("score"),
        )
        while scores.count and 2 * scores.metrics["moved"] * contraction > tolerance * (
            1 - contraction
        ):
            next_scores = scores.rows.withColumn("earlier", col("score"))
            for _ in range(steps_per_write):
                next_scores = (
                    next_scores.join(transitions, node_key)
                    .groupBy(*graph, col("dest").alias("node"))
                    .agg(
                        (1 - damping + F.sum(col("score") * col("share"))).alias(
                            "score"
                        ),
                        F.max(when(col("stays"), col("earlier"))).alias("earlier"),
                    )
                )
            scores = scores.followed_by(next_scores, moved=max_relative_change)

    totals = scores.rows.groupBy(*graph).agg(F.sum("score").alias("total"))
    ranks = materialize(
        scores.rows.join(totals, graph).select(
            *node_key, (col("score") / col("total")).alias("score")
        )
    )
    scores.discard()
    return ranks


def _transition_probabilities(
    edges: DataFrame, graph: Sequence[str], damping: float
) -> DataFrame:
    """Compute the damped transition probability (``share``) from each ``node`` to each ``dest``.

    Every node also gets a zero-weight self-loop, flagged by ``stays``. It keeps the node and its earlier score in
    the result, so each iteration reads the previous one only once.
    """
    endpoints = edges.select(
        *graph, expr("stack(2, origin, weight, dest, NULL) AS (node, weight)")
    )
    nodes = endpoints.groupBy(*graph, "node").agg(F.sum("weight").alias("outgoing"))
    out_edges = edges.withColumnRenamed("origin", "node").join(nodes, [*graph, "node"])
    return out_edges.selectExpr(
        *graph,
        "node",
        "dest",
        f"{damping}D * weight / outgoing AS share",
        "false AS stays",
    ).union(nodes.selectExpr(*graph, "node", "node", "0D", "true"))
