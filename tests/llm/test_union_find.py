"""Each set's root is its smallest node, and the cost of a union scales with the new edges."""

from unittest import mock

from daybook.llm.union_find import DisjointSets
from daybook.storage.scratch import Workspace
from tests.support import create_df, collect_sorted


def test_union_rewrites_large_set_once_regardless_of_chain_length(spark):
    num_leaves, stored_row_counts = 5_000, []
    path = [0, 20, 1, 21, *range(2, 12), 100]
    chain_edges_df = create_df(
        spark, "node bigint, neighbour bigint", list(zip(path, path[1:]))
    )
    star_edges_df = spark.range(101, 101 + num_leaves).selectExpr(
        "id AS node", "100L AS neighbour"
    )
    with Workspace(spark) as workspace:
        disjoint_sets = DisjointSets(workspace)
        original_store = workspace.store
        disjoint_sets.union(star_edges_df)

        def store_spy(df):
            stored_df = original_store(df)
            stored_row_counts.append(stored_df.count())
            return stored_df

        with mock.patch.object(workspace, "store", store_spy):
            disjoint_sets.union(chain_edges_df)
        roots_df = disjoint_sets.find(
            spark.range(101 + num_leaves), "id", "root"
        ).where("id != root")
        assert collect_sorted(roots_df.groupBy("root").count()) == [
            (0, num_leaves + len(path) - 1)
        ]
    assert sum(stored_row_counts) < 2 * num_leaves
