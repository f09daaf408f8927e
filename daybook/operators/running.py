"""Running aggregates and as-of joins for keys with too many rows for a single task.

A standard window sorts all rows of a key in one task. These operators instead split each key's
history into blocks, for example of a few seconds each. One carrier row per block passes the block
total to a small cross-block window and receives the carry, the aggregate of the preceding (or
following) blocks. All other work happens within a block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.numbers import add_skipping_nulls
from daybook.operators.frames import union_by_name
from daybook.operators.skew import SALT_COLUMN, CombineFn, salt

_BLOCK = "_block"
_IS_CARRIER = "_carrier"
_BLOCK_SECONDS = 8

# Maps each supported aggregate to the function that merges two of its partial results.
_MERGE_FUNCTIONS = {F.sum: add_skipping_nulls, F.max: F.greatest, F.min: F.least}


@dataclass(frozen=True)
class Scan:
    """A running aggregate of ``value`` over the preceding or following rows.

    ``combine`` must be ``sum``, ``max`` or ``min``.
    """

    combine: CombineFn
    value: Column
    inclusive: bool = False
    backwards: bool = False


def inclusive_scan(combine: CombineFn, value: Column) -> Scan:
    """Aggregate the current row and all preceding rows."""
    return Scan(combine, value, inclusive=True)


def before(combine: CombineFn, value: Column) -> Scan:
    """Aggregate all preceding rows."""
    return Scan(combine, value)


def after(combine: CombineFn, value: Column) -> Scan:
    """Aggregate all following rows."""
    return Scan(combine, value, backwards=True)


def time_block(timestamp: Column | str) -> Column:
    """Return the block ID of a timestamp, for histories with one row per timestamp.

    Fixed-width blocks bound both window sizes regardless of skew: a block holds at most eight
    million distinct timestamps, and a year has about four million blocks.
    """
    return F.floor(F.unix_seconds(timestamp) / _BLOCK_SECONDS)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one running aggregate per scan, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    A scan returns null if its frame contains no values.
    """
    is_carrier = F.col(_IS_CARRIER)
    carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
    block_window = Window.partitionBy(*keys, _BLOCK)
    full_block_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A key's carrier rows share one window partition; all other rows stay partitioned by block.
    cross_block_window = Window.partitionBy(*keys, F.when(~is_carrier, F.col(_BLOCK)))

    with_block_totals = rows.withColumn(_BLOCK, block).withColumns(
        {_IS_CARRIER: F.row_number().over(block_window.orderBy(*order_by)) == 1}
        | {
            carry_col: scan.combine(scan.value).over(full_block_window)
            for carry_col, scan in carry_scans.items()
        }
    )
    with_carries = with_block_totals.withColumns(
        {
            carry_col: F.when(
                is_carrier,
                scan.combine(F.col(carry_col)).over(
                    _scan_window(cross_block_window, [_BLOCK], scan.backwards)
                ),
            )
            for carry_col, scan in carry_scans.items()
        }
    )
    result_df = with_carries.withColumns(
        {
            name: _MERGE_FUNCTIONS[scan.combine](
                F.max(f"_carry_{name}").over(full_block_window),
                scan.combine(scan.value).over(
                    _scan_window(block_window, order_by, scan.backwards, scan.inclusive)
                ),
            )
            for name, scan in scans.items()
        }
    )
    return result_df.drop(_BLOCK, _IS_CARRIER, *carry_scans)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    salt_by: str,
    **aggregates: CombineFn,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events at or before its timestamp.

    Both inputs must contain ``keys`` and ``time_col``. Each aggregate is named after a column of
    ``events``. Probes are never joined to individual events, and probes with the same key and
    timestamp are salted by the ``salt_by`` column. Null keys and timestamps never match.
    """
    join_keys = [*keys, time_col, SALT_COLUMN]
    salted_probes = probes.withColumn(SALT_COLUMN, salt(salt_by))
    timeline_df = (
        union_by_name(
            [
                events.select(*keys, time_col, *aggregates),
                salted_probes.select(*join_keys),
            ]
        )
        .dropna(subset=[*keys, time_col])
        .groupBy(*join_keys)
        .agg(
            *(combine(F.col(name)).alias(name) for name, combine in aggregates.items())
        )
    )
    # Events have a null salt, so they sort before probes with the same timestamp.
    scans = {
        name: inclusive_scan(combine, F.col(name))
        for name, combine in aggregates.items()
    }
    running_df = add_running_aggregates(
        timeline_df, keys, [time_col, SALT_COLUMN], time_block(time_col), **scans
    )
    return salted_probes.join(running_df, join_keys, "left").drop(SALT_COLUMN)


def _scan_window(
    window: WindowSpec,
    order_by: Sequence[str],
    backwards: bool,
    inclusive: bool = False,
) -> WindowSpec:
    # Backward scans reverse the sort, because Spark recomputes a shrinking frame for every row.
    ordered_window = window.orderBy(*map(F.desc if backwards else F.asc, order_by))
    return ordered_window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
