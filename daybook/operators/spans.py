"""Daily time series stored as spans: date ranges over which the values are constant.

A span covers the half-open interval ``[valid_from, valid_to)``. Jobs sort, join and aggregate
spans, and expand them to one row per day only as the last step, so daily rows are never shuffled.

A *level* applies to every day of its span. An *amount* applies only to the span's first day.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import total


def date_sequence(first_day: Column, last_day: Column) -> Column:
    """Return an array of the dates from ``first_day`` through ``last_day``, or null if empty."""
    return F.when(
        first_day <= last_day, F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))
    )


def expand_days(
    spans: DataFrame, amounts: Sequence[str] = (), other_days: int | None = None
) -> DataFrame:
    """Explode each span into one row per ``date_day``.

    A span without dates produces one row with a null ``date_day``. The ``amounts`` columns keep
    their value on the first day and are set to ``other_days`` on the remaining days.
    """
    dates = date_sequence(F.col("valid_from"), F.date_sub("valid_to", 1))
    is_first_day = F.col("date_day") == F.col("valid_from")
    return (
        spans.select(F.explode_outer(dates).alias("date_day"), "*")
        .withColumns(
            {
                name: F.when(is_first_day, F.col(name)).otherwise(other_days)
                for name in amounts
            }
        )
        .drop("valid_from", "valid_to")
    )


def clip_spans(
    spans: DataFrame, first_day: Column, last_day: Column, amounts: Sequence[str] = ()
) -> DataFrame:
    """Clip spans to ``first_day`` through ``last_day``. Spans with null dates are kept."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    return spans.where(
        start.isNull() | ((start <= last_day) & (end > first_day))
    ).withColumns(
        {
            "valid_from": F.when(start < first_day, first_day).otherwise(start),
            "valid_to": F.when(end > last_day, F.date_add(last_day, 1)).otherwise(end),
        }
        | {name: F.when(start >= first_day, F.col(name)) for name in amounts}
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], levels: Sequence[str], last_day: date
) -> DataFrame:
    """Merge adjacent spans with equal ``levels``.

    Each key's spans must be contiguous and non-overlapping through ``last_day``.
    """
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    change_flags = [
        ~F.col(name).eqNullSafe(F.lag(name).over(key_window)) for name in levels
    ]
    is_run_start = reduce(
        operator.or_, change_flags, F.lag("valid_from").over(key_window).isNull()
    )
    end = F.coalesce(
        F.lead("valid_from").over(key_window), F.date_add(F.lit(last_day), 1)
    )
    return (
        spans.select(*keys, "valid_from", *levels, is_run_start.alias("_starts_run"))
        .where(F.col("_starts_run") & F.col("valid_from").isNotNull())
        .select(*keys, "valid_from", end.alias("valid_to"), *levels)
    )


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Column],
    amounts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum overlapping spans per key, returning the longest spans over which every sum is constant.

    ``members`` is the number of overlapping input spans, or 0 in a gap. Uses a sweep line: each
    span adds its levels at ``valid_from`` and subtracts them at ``valid_to``. These deltas are
    pre-aggregated before the shuffle, so the window processes at most one row per key and day.
    """
    levels = {"members": F.lit(1), **levels}
    amounts = amounts or {}
    start_delta = F.struct(
        F.col("valid_from"),
        *(value.alias(name) for name, value in (levels | amounts).items()),
    )
    end_delta = F.struct(
        F.col("valid_to").alias("valid_from"),
        *((-value).alias(name) for name, value in levels.items()),
        *(F.lit(0).alias(name) for name in amounts),
    )
    deltas_df = (
        spans.where(F.col("valid_from").isNotNull())
        .select(*keys, F.inline(F.array(start_delta, end_delta)))
        .groupBy(*keys, "valid_from")
        .agg(*(total(name).alias(name) for name in [*levels, *amounts]))
        .where(reduce(operator.or_, (F.col(name) != 0 for name in [*levels, *amounts])))
    )
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas_df.select(
        *keys,
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in levels),
        *amounts,
    ).where(F.col("valid_to").isNotNull())


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], last_day: date | None = None
) -> DataFrame:
    """Fill date gaps with null-valued rows in a report with one row per key and ``date_day``.

    Each key is filled from its first date through ``last_day``, which defaults to the key's own
    last date. A key has at most one row per day, so even a report without keys fits in one task.
    """
    value_cols = [name for name in daily_df.columns if name not in (*keys, "date_day")]
    next_day = F.lead("date_day").over(Window.partitionBy(*keys).orderBy("date_day"))
    end = F.date_add(F.lit(last_day) if last_day else F.col("date_day"), 1)
    spans = daily_df.select(
        *keys,
        F.col("date_day").alias("valid_from"),
        F.coalesce(next_day, end).alias("valid_to"),
        *value_cols,
    )
    return expand_days(spans, value_cols)
