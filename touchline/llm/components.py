"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with map-side combine and a join that is broadcast or can be split, so the edges of
a high-degree node are never collected in one task. The number of steps is polylogarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from touchline.llm.tables import store_compacted, materialize_for_join


def _min_root_per_node(edges_df: DataFrame, join_key: str) -> DataFrame:
    return materialize_for_join(
        edges_df.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("lowest")
        ),
        "lowest-roots",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return edges_df.join(
        _min_root_per_node(edges_df, "root"), "root", "left"
    ).selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(_min_root_per_node(edges_df, "node"), "node")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, leaves, arrives)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(expr("sum(leaves) + max(arrives) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest ID in its component. Roots themselves are omitted.

    ``edges_df`` has the same two columns. Edges may point in either direction and may be duplicated.
    """
    oriented_df = edges_df.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges_df = store_compacted(oriented_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = store_compacted(_small_star(_large_star(edges_df)), "links")
    return edges_df
