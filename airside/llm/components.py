"""Connected components for skewed graphs, where high-degree nodes may account for a large fraction of the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, when

from airside.operators.skew import deterministic_salt
from airside.sources.scratch import Step


def connected_components(edges_df: DataFrame) -> Step:
    """Map each ``node`` to the smallest node in its component (``parent``), given edges as two integer columns.

    Root nodes are omitted from the result. Edges are directed from the larger node to the smaller. Each iteration
    shortcuts the edge to a node's smallest parent so that it points to the grandparent, and replaces the endpoints
    of the node's other edges with their parents (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). The edge count never grows, long paths halve, and iteration stops when every component is a
    star.
    """
    salt = deterministic_salt(edges_df.sparkSession, "node", "parent").alias("salt")
    forest = Step(_normalize_edges(edges_df))
    while (
        min_parents := Step(_min_parents_by_salt(forest.rows.select("*", salt)))
    ).count:
        joined_df = (
            forest.rows.select("*", salt)
            .join(
                min_parents.rows.toDF("node", "best", "salt"), ["node", "salt"], "left"
            )
            .join(
                min_parents.rows.toDF("parent", "grandparent", "salt"),
                ["parent", "salt"],
                "left",
            )
        )
        updated_edges_df = joined_df.select(
            when(col("best") < col("parent"), col("best")).otherwise(col("node")),
            coalesce("grandparent", "parent"),
        )
        forest = forest.followed_by(_normalize_edges(updated_edges_df))
        min_parents.discard()
    min_parents.discard()
    return forest


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.toDF("one", "other").filter("one != other")
    return non_loop_edges_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    ).distinct()


def _min_parents_by_salt(edges_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node that has multiple parents, or both a parent and children.

    The result has one row per node and distinct salt among its edges.
    """
    return (
        edges_df.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)", "salt"
        )
        .groupBy("node")
        .agg(
            F.min("parent").alias("best"),
            count("*").alias("links"),
            collect_set("salt").alias("salts"),
        )
        .filter("best IS NOT NULL AND links > 1")
        .select("node", "best", explode("salts").alias("salt"))
    )
