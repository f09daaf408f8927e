"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains.

Each iteration is materialized to shared scratch storage. This truncates the lineage, and losing
an executor only requires recomputing the current iteration.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name
from daybook.operators.skew import salted_left_join
from daybook.storage.scratch import (
    Workspace,
    materialize,
    materialize_with_metric,
    coalesce_for_write,
)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a forest with one ``node, parent`` row per non-root node.

    Uses pointer jumping: each iteration links a node to its ancestor's ancestor, halving the
    remaining distance to the root.
    """
    is_active = F.col("climbing")
    initial_paths = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(True).alias("climbing"),
    )
    paths, active_count = materialize_with_metric(initial_paths, F.count_if(is_active))
    while active_count:
        ancestor_paths = paths.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "climbing").alias("onward"),
        )
        extended_paths = salted_left_join(
            paths.where(is_active), ancestor_paths, ["root"], "node"
        ).select(
            "node",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
            F.coalesce("onward.climbing", F.lit(False)).alias("climbing"),
        )
        previous_active_count = active_count
        paths, active_count = materialize_with_metric(
            union_by_name([paths.where(~is_active), extended_paths]),
            F.count_if(is_active),
        )
        if active_count == previous_active_count:
            raise ValueError("the links contain a cycle")
    return paths.drop("climbing")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for an undirected graph of ``node, neighbour`` edges.

    A component's ID is its smallest node, which is omitted from the output. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star centred on that node.

    Each step looks up only the nodes that are not yet part of a star. Both sides of that join are
    materialized, so adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    downward = edges.where(node != neighbour).select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("neighbour"),
    )
    with Workspace(edges.sparkSession) as workspace:
        # No step adds edges, so the initial count is an upper bound for all later tables.
        stars, edge_count = workspace.store_measuring(downward.distinct(), F.count("*"))
        for step in cycle((_large_star, _small_star)):
            non_star_nodes = coalesce_for_write(_find_non_star_nodes(stars), edge_count)
            inner, non_star_count = workspace.store_measuring(
                non_star_nodes, F.count("*")
            )
            if not non_star_count:
                break
            stars = workspace.store(
                coalesce_for_write(step(stars, inner).distinct(), edge_count)
            )
        return materialize(
            coalesce_for_write(
                stars.select(node, neighbour.alias("component")), edge_count
            )
        )


def _find_non_star_nodes(downward: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their ``lowest`` neighbour."""
    return (
        union_by_name([downward, downward.select(F.col("neighbour").alias("node"))])
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
        .where("lowest IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _large_star(downward: DataFrame, inner: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges = downward.join(
        inner.withColumnRenamed("node", "neighbour"), "neighbour", "left"
    )
    return edges.select("node", F.coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(downward: DataFrame, inner: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbour = F.coalesce("lowest", "neighbour")
    return downward.join(inner, "node", "left").select(
        F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
        min_neighbour.alias("neighbour"),
    )
