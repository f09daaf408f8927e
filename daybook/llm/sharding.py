"""Assign rows to shards by weighted rendezvous hashing over a region, rack and shard hierarchy.

At each level, every child gets a straw2 score from the row's key and its own name and weight, and
the highest score is selected (Weil et al., "CRUSH", 2006). Scores are independent of siblings, so
changing weights never moves a row between two unchanged subtrees.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import deterministic_uniform, unique_column_name

_TOPOLOGY_LEVELS = ("region", "rack", "number")

# Approximate total number of blocks used to number slots. Only the block offsets are broadcast.
_SLOT_BLOCKS = 2**16


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree that receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Return equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def add_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout with a new shard in its own region, so rows move only to that shard.

    Adding it to an existing rack would also move some rows to other shards in that region.
    """
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null keys are hashed like any other value."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("shard weights must be finite and not negative")
    active_shards = [shard for shard in layout if shard.weight]
    if not active_shards:
        raise ValueError("at least one shard needs a weight above 0")
    return _select_shard(F.xxhash64(key), active_shards, path=())


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by a hash of ``key`` and the ``order_by`` columns. For skewed keys, pass
    tie-breaker columns in ``order_by`` to make the order deterministic and spread rows over tasks.

    Rows with a null key share one shard, and duplicate rows get adjacent slots. Empty input
    produces empty output. Existing ``shard`` and ``slot`` columns are overwritten; all other
    columns pass through.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "offset")
    sort_hash = F.xxhash64(F.lit("slot"), key, *order_by)
    block_bits = max(1, (_SLOT_BLOCKS // len(layout)).bit_length() - 1)
    with_block = df.withColumn(
        block_col,
        F.struct(
            shard_for_key(F.col(key), layout).alias("shard"),
            F.shiftright(sort_hash, 64 - block_bits).alias("range"),
        ),
    )
    shard = F.col(block_col)["shard"]
    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy(block_col))
    block_counts = with_block.groupBy(block_col).count()
    offsets = block_counts.select(
        block_col, (running_count - F.col("count")).alias(offset_col)
    )
    row_num = F.row_number().over(
        Window.partitionBy(block_col).orderBy(sort_hash, key, *order_by)
    )
    return (
        with_block.join(F.broadcast(offsets), block_col, "left")
        .withColumns({"shard": shard, "slot": F.col(offset_col) + row_num - 1})
        .drop(block_col, offset_col)
    )


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<number>`` partitions.

    Each file holds a sorted range of up to ``rows_per_file`` slots, so a large shard can be
    written by multiple tasks.
    """
    repartitioned = assigned.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    )
    writer = repartitioned.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(
        output_dir
    )


def _select_shard(key_hash: Column, shards: Sequence[Shard], path: tuple) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[(*path, getattr(shard, _TOPOLOGY_LEVELS[len(path)]))].append(shard)
    scores = [
        F.struct(
            _straw2_score(key_hash, child, leaves).alias("length"),
            F.lit(index).alias("child"),
        )
        for index, (child, leaves) in enumerate(children.items(), start=1)
    ]
    best_child = F.array_max(F.array(*scores))["child"]
    # ``elt`` evaluates only the selected branch, so each row is scored along a single path.
    subtrees = (
        _select_shard(key_hash, leaves, child) for child, leaves in children.items()
    )
    return F.elt(best_child, *(subtree.cast("string") for subtree in subtrees)).cast(
        "int"
    )


def _straw2_score(key_hash: Column, path: tuple, shards: Sequence[Shard]) -> Column:
    weight = math.fsum(shard.weight for shard in shards)
    return F.log(deterministic_uniform(key_hash, F.lit(repr(path)))) / weight
