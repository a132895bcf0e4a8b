"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from quayside.operators.skew import lookup_join
from quayside.sources.scratch import Materialiser, materialise


def connected_components(
    pairs_df: DataFrame, materialiser: Materialiser = materialise
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node in its component.

    Each step aggregates to find every node's minimum neighbour and propagates it with a join that Spark can
    split, so no single task collects all neighbours of a high-degree node. The edge count never increases.
    ``materialiser`` stores the result of each iteration.
    """
    endpoint_cols = [col(name) for name in pairs_df.columns]
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = materialiser(edges_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialiser(_small_star_step(_large_star_step(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), ["node"], "inner")
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another node."""
    roles_df = edges_df.select(
        expr("stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)")
    )
    return (
        roles_df.groupBy("id")
        .agg((F.sum("roots") + F.max("is_root")).alias("ties"))
        .filter("ties > 1")
        .isEmpty()
    )
