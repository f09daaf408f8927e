"""Connect similar members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded size, and a task processes one tile (a pair of blocks)
at a time. The first pass compares every block with block 0. Members that join the largest
component of block 0 are marked ``settled``, as they are already connected to each other. The second
pass compares only blocks of unsettled members with all blocks. A group of near duplicates
therefore takes linear work, and no connection is missed.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.operators.skew import flag_candidates
from daybook.storage.scratch import Workspace

# Takes a member index and an array of other indices, and returns a mask of the similar ones.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

MAX_BLOCK_MEMBERS = 512
_BLOCK_BYTES = 2**22
_OUTPUT_BATCH_SIZE = 256


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[list], SimilarityPredicate],
    workspace: Workspace,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``node, neighbour`` edges spanning the components of each group's similarity graph.

    ``members`` has columns ``group``, ``node`` and ``bytes``, the size of the node's payload.
    ``payloads`` has one ``node, payload`` row per node. ``compare`` builds a similarity predicate
    from a list of payloads.
    """
    block = F.col("block")
    num_blocks = F.col("blocks")
    is_settled = F.col("settled")

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.col("bytes")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_members, total_bytes / _BLOCK_BYTES
            )
        )

    def assign_block(block_count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), block_count)

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), count_blocks(F.lit(True)).alias("blocks")
    )
    groups = workspace.store(group_sizes.where("size > 1"))
    blocked_members = (
        flag_candidates(members, groups, "group", "shared")
        .where("shared")
        .join(groups, "group")
        .join(payloads, "node")
        .withColumns(
            {"block": F.when(num_blocks > 2, assign_block(num_blocks)).otherwise(0)}
        )
        .withColumns({"settled": F.lit(False)})
    )
    partner_blocks = F.when(
        (num_blocks > 2) & (block == 0), F.sequence(F.lit(1), num_blocks - 1)
    )
    first_pass, unsettled_count = workspace.store_measuring(
        _compare_blocks(
            blocked_members,
            partner_blocks.otherwise(F.array(F.lit(0))),
            compare,
            _compare_first_pass,
        ),
        F.count_if(F.isnotnull("payload") & ~is_settled),
    )
    edges = first_pass.select("node", "neighbour")
    if unsettled_count:
        remaining = first_pass.where(F.isnotnull("payload"))
        unsettled_blocks = F.col("loose")
        settled_blocks = F.col("tied")
        block_counts = remaining.groupBy("group").agg(
            count_blocks(~is_settled).alias("loose"),
            count_blocks(is_settled).alias("tied"),
        )
        reblocked = remaining.join(
            workspace.store(block_counts.where(unsettled_blocks > 0)), "group"
        ).withColumn(
            "block",
            F.when(
                is_settled, unsettled_blocks + assign_block(settled_blocks)
            ).otherwise(assign_block(unsettled_blocks)),
        )
        partner_blocks = F.sequence(
            F.lit(0),
            F.when(is_settled, unsettled_blocks).otherwise(
                unsettled_blocks + settled_blocks
            )
            - 1,
        )
        second_pass = _compare_blocks(
            reblocked, partner_blocks, compare, _compare_second_pass
        )
        edges = edges.union(workspace.store(second_pass.select("node", "neighbour")))
    return edges.where("node != neighbour")


def _compare_blocks(
    members: DataFrame, partner_blocks: Column, compare: Callable, meeting: Callable
) -> DataFrame:
    """Pair each block with its partner blocks and apply the ``meeting`` callback to each tile."""
    pair_columns = ("block", "partner")
    tile_key = F.struct(
        "group",
        F.least(*pair_columns).alias("low"),
        F.greatest(*pair_columns).alias("high"),
    )
    passthrough_columns = ("group", "node", "bytes", "payload", "settled")
    schema = members.select(
        *passthrough_columns, F.col("node").alias("neighbour")
    ).schema.toNullable()
    return (
        members.withColumn("partner", F.explode(partner_blocks))
        .select(tile_key.cast("string").alias("tile"), "block", *passthrough_columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "block", "node")
        .mapInArrow(
            partial(_process_tile_batches, meeting, compare, to_arrow_schema(schema)),
            schema,
        )
    )


def _process_tile_batches(
    meeting: Callable,
    compare: Callable,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter("tile")))
    results = chain.from_iterable(
        meeting(tile, compare([row["payload"] for row in tile])) for tile in tiles
    )
    while output_rows := list(islice(results, _OUTPUT_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def _compare_first_pass(tile: list[dict], alike: SimilarityPredicate) -> Iterator[dict]:
    """Yield the tile's edges. Members outside block 0 keep their payload for the second pass."""
    first_block_size = sum(row["block"] == 0 for row in tile)
    largest_component = []
    if 0 < first_block_size < len(tile):
        first_block_roots = _find_component_roots(alike, first_block_size, [])
        [(largest_root, _)] = Counter(first_block_roots).most_common(1)
        largest_component = [
            member
            for member, root in enumerate(first_block_roots)
            if root == largest_root
        ]
    for member, (row, root) in enumerate(
        zip(
            tile,
            _find_component_roots(alike, len(tile), largest_component),
            strict=True,
        )
    ):
        edge = row | {
            "neighbour": tile[root]["node"],
            "settled": root in largest_component[:1],
        }
        if member >= first_block_size:
            yield edge
        elif root != member:
            yield edge | {"payload": None}


def _compare_second_pass(
    tile: list[dict], alike: SimilarityPredicate
) -> Iterator[dict]:
    """Yield edges for the tile's unsettled members."""
    settled_members = [member for member, row in enumerate(tile) if row["settled"]]
    for member, (row, root) in enumerate(
        zip(tile, _find_component_roots(alike, len(tile), settled_members), strict=True)
    ):
        if root != member and not row["settled"]:
            yield {"node": row["node"], "neighbour": tile[root]["node"]}


def _find_component_roots(
    alike: SimilarityPredicate, size: int, connected: Sequence[int]
) -> list[int]:
    """Return the root of each member's component. Visited members are not compared again."""
    roots = list(range(size))
    unvisited = np.delete(np.arange(size), connected)
    frontier = list(connected)
    while frontier or len(unvisited):
        if not frontier:
            frontier = [int(unvisited[0])]
            unvisited = unvisited[1:]
        root = frontier[0]
        while frontier:
            member = frontier.pop()
            roots[member] = root
            if len(unvisited):
                is_similar = alike(member, unvisited)
                frontier += unvisited[is_similar].tolist()
                unvisited = unvisited[~is_similar]
    return roots
