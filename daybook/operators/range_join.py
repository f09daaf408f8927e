"""Time-range join that matches events to later events without a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import integer_divide

_BLOCKS_PER_INTERVAL = 1440


def forward_range_join(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap_micros: int,
) -> DataFrame:
    """Return ``key, start_col, end_col`` where the end is 1 to ``max_gap_micros`` after the start.

    Timestamps are bucketed into blocks. Each key's non-empty blocks are paired first, and events
    are joined only to the pairs that can match. This spreads a hot key across tasks and limits
    wasted comparisons to the blocks at either end of the range. Null keys and timestamps never
    match.
    """
    block_micros = max(-(-max_gap_micros // _BLOCKS_PER_INTERVAL), 1)

    def assign_blocks(events: DataFrame, time_col: str, block_col: str) -> DataFrame:
        micros = F.unix_micros(time_col)
        block_id = integer_divide(
            micros - F.pmod(micros, F.lit(block_micros)), block_micros
        )
        return events.select(key, time_col, block_id.alias(block_col)).dropna()

    starts = assign_blocks(earlier, start_col, "_from")
    ends = assign_blocks(later, end_col, "_to")
    from_slot, to_slot = (
        F.floor(F.col(block_col) / _BLOCKS_PER_INTERVAL)
        for block_col in ("_from", "_to")
    )
    end_blocks = ends.select(key, "_to").distinct().withColumn("_slot", to_slot)
    block_pairs = (
        starts.select(key, "_from")
        .distinct()
        .withColumn("_slot", F.explode(F.array(from_slot, from_slot + 1)))
        .join(end_blocks, [key, "_slot"])
        .where((F.col("_to") - F.col("_from")).between(0, _BLOCKS_PER_INTERVAL))
    )
    return (
        block_pairs.join(starts, [key, "_from"])
        .join(ends, [key, "_to"])
        .where(
            (F.unix_micros(end_col) - F.unix_micros(start_col)).between(
                1, max_gap_micros
            )
        )
        .select(key, start_col, end_col)
    )
