"""Sets of days encoded as bitmaps: one bit per day, one integer per 32-day block.

Aggregating with ``bit_or`` reduces about a month of an entity's rows to a single row before the
shuffle. Merging bitmaps is idempotent, so duplicate days do not affect the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 32
_FULL_BLOCK_MASK = (1 << BLOCK_DAYS) - 1


def day_block(day: Column | str) -> Column:
    """Return the index of the block that contains ``day``."""
    return F.floor(F.unix_date(day) / BLOCK_DAYS).cast("int")


def day_bit(day: Column | str) -> Column:
    """Return a bitmap with only the bit for ``day`` set, relative to its block."""
    return _bit_mask(F.pmod(F.unix_date(day), F.lit(BLOCK_DAYS)))


def day_range_mask(day: Column | str, skip_days: Column, length: int) -> Column:
    """Return a bitmap of the ``length`` days starting at ``day``, minus the first ``skip_days``.

    The bitmap may overflow the day's block, in which case it needs ``carry_overflow``.
    """
    _validate_span_length(length)
    return day_bit(day) * (_bit_mask(F.lit(length)) - _bit_mask(skip_days))


def days_from_mask(start_day: Column | str) -> Column:
    """Return a bitmap of the days in a row's ``block`` that are on or after ``start_day``."""
    offset = F.unix_date(start_day) - F.col("block") * BLOCK_DAYS
    return (
        _FULL_BLOCK_MASK
        + 1
        - _bit_mask(F.least(F.greatest(offset, F.lit(0)), F.lit(BLOCK_DAYS)))
    )


def dilate_days(bitmap_col: str, length: int) -> Column:
    """Extend each day in ``bitmap_col`` to the ``length`` consecutive days starting on that day.

    The bitmap may overflow its block, in which case it needs ``carry_overflow``.
    """
    _validate_span_length(length)
    return F.expr(
        " | ".join(f"shiftleft({bitmap_col}, {shift})" for shift in range(length))
    )


def pack_spans(spans: DataFrame) -> DataFrame:
    """Return one row per span and overlapping ``block``, with the overlap as a ``days`` bitmap."""
    blocks = F.sequence(day_block("valid_from"), day_block(F.date_sub("valid_to", 1)))
    bitmap = days_from_mask("valid_from") - days_from_mask("valid_to")
    return spans.withColumn("block", F.explode(blocks)).withColumn("days", bitmap)


def pack_days(rows: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate ``day`` into a ``days`` bitmap per key and ``block``, along with ``extra_aggs``."""
    return rows.groupBy(*keys, day_block("day").alias("block")).agg(
        F.bit_or(day_bit("day")).alias("days"), *extra_aggs
    )


def unpack_days(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per ``day`` whose bit is set."""
    return (
        _explode_block_days(bitmaps)
        .where(F.bit_get("days", "_position") == 1)
        .drop("block", "days", "_position")
    )


def extend_days(
    bitmaps: DataFrame, keys: Sequence[str], window_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one bitmap per key, block and named window, marking days with recent activity.

    Each day in ``days`` is extended forward to cover a window of the given length.
    """
    dilated_df = bitmaps.withColumns(
        {name: dilate_days("days", length) for name, length in window_lengths.items()}
    )
    return carry_overflow(dilated_df, keys, list(window_lengths))


def carry_overflow(
    bitmaps: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Carry overflow bits into the next block, then merge the bitmaps per key and block."""
    current_block_bits = (
        F.col(name).bitwiseAND(_FULL_BLOCK_MASK).alias(name) for name in columns
    )
    next_block_bits = (F.shiftright(name, BLOCK_DAYS).alias(name) for name in columns)
    split_blocks = F.array(
        F.struct("block", *current_block_bits),
        F.struct((F.col("block") + 1).alias("block"), *next_block_bits),
    )
    return (
        bitmaps.select(*keys, F.inline(split_blocks))
        .groupBy(*keys, "block")
        .agg(*(F.bit_or(name).alias(name) for name in columns))
    )


def count_by_day(
    bitmaps: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the set bits in each column per key and ``day``, omitting days with no bits set."""
    count_exprs = (F.sum(F.bit_get(name, "_position")).alias(name) for name in columns)
    counts = _explode_block_days(bitmaps).groupBy(*keys, "day").agg(*count_exprs)
    return counts.where(F.greatest(F.lit(0), *columns) > 0)


def has_repeated_days(rows: DataFrame, keys: Sequence[str], day: str) -> bool:
    """Return whether any key has multiple rows for the same day, using null-safe equality."""
    block_counts = rows.groupBy(*keys, day_block(day)).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(day_bit(day))).alias("days")
    )
    return block_counts.where(F.col("rows") > F.coalesce("days", F.lit(1))).count() > 0


def _explode_block_days(bitmaps: DataFrame) -> DataFrame:
    positions = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    day = F.date_from_unix_date(F.col("block") * BLOCK_DAYS + F.col("_position"))
    return bitmaps.withColumn("_position", positions).withColumn("day", day)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def _validate_span_length(length: int) -> None:
    if not 1 <= length <= BLOCK_DAYS:
        raise ValueError(f"a span must have 1 through {BLOCK_DAYS} days, not {length}")
