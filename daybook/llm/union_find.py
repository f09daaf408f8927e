"""Distributed union-find on DataFrames: union links set roots, and find is a single join.

Every step reads and writes a materialised table. An executor failure therefore only reruns one
step, and adaptive query execution can split skewed joins on a root that has many nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name
from daybook.storage.scratch import Workspace, coalesce_for_write


class DisjointSets:
    """Disjoint sets, each identified by its smallest node. Every node starts as a singleton."""

    def __init__(self, workspace: Workspace):
        self._work = workspace
        self._forest: DataFrame | None = None

    def find(self, df: DataFrame, node_col: str, root_col: str) -> DataFrame:
        """Set ``root_col`` to the root of the set containing the node in ``node_col``."""
        return _lookup_roots(df, self._forest, node_col, root_col)

    def union(self, edges: DataFrame) -> None:
        """Merge the two sets connected by each ``node, neighbour`` edge.

        Each root is attached to its smallest adjacent root. Every two iterations at least halve
        the number of sets that still have edges. Iterations process only roots; their descendants
        are updated once, at the end.
        """
        levels = [] if self._forest is None else [self._forest]
        contracted = _contract_edges(edges, self._forest)
        edges, num_edges = self._work.store_measuring(contracted, F.count("*"))
        while num_edges:
            parents = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
            levels.append(self._compressed(coalesce_for_write(parents, num_edges)))
            contracted = coalesce_for_write(
                _contract_edges(edges, levels[-1]), num_edges
            )
            edges, num_edges = self._work.store_measuring(contracted, F.count("*"))
        self._forest = levels.pop() if levels else None
        for level in reversed(levels):
            resolved = self.find(level, "parent", "parent")
            self._forest = self._work.store(union_by_name([self._forest, resolved]))

    def _compressed(self, parents: DataFrame) -> DataFrame:
        """Apply pointer jumping until every node points to its root, skipping resolved nodes."""
        pending = self._work.store(parents)
        resolved = []
        num_changed = True
        has_changed = F.col("above") != F.col("parent")
        while num_changed:
            jumped, num_changed = self._work.store_measuring(
                _lookup_roots(
                    pending, union_by_name([pending, *resolved]), "parent", "above"
                ),
                F.count_if(has_changed),
            )
            resolved.append(jumped.where(~has_changed).select("node", "parent"))
            pending = jumped.where(has_changed).select(
                "node", F.col("above").alias("parent")
            )
        return union_by_name(resolved)


def _lookup_roots(
    df: DataFrame, forest: DataFrame | None, node_col: str, root_col: str
) -> DataFrame:
    if forest is None:
        return df.withColumn(root_col, F.col(node_col))
    parents = forest.select(
        F.col("node").alias(node_col), F.col("parent").alias("_found")
    )
    joined = df.join(parents, node_col, "left")
    return joined.withColumn(root_col, F.coalesce("_found", node_col)).drop("_found")


def _contract_edges(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    endpoints = ("node", "neighbour")
    for endpoint in endpoints:
        edges = _lookup_roots(edges, forest, endpoint, endpoint)
    cross_edges = edges.where(F.col("node") != F.col("neighbour"))
    return (
        cross_edges.select(F.greatest(*endpoints), F.least(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )
