"""Approximate distinct user counts over long windows, using daily or monthly sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.engagement.users import account_active_months, build_account_day_bitmaps
from daybook.functions.numbers import zero_if_null
from daybook.operators.day_sets import unpack_days
from daybook.operators.spans import fill_missing_days
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize

# 2^14 registers or samples per sketch give a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14


def daily_user_sketches(staged: StagedSources, as_of: date) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``date_day``, at most 16 KB each."""
    return (
        unpack_days(build_account_day_bitmaps(staged, as_of))
        .groupBy(F.col("day").alias("date_day"))
        .agg(F.hll_sketch_agg(_user_hash(), LOG_SKETCH_SIZE).alias("sketch"))
    )


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the daily sketches in an inclusive date range and return ``estimated_users``."""
    filtered_df = sketches.where(
        F.col("date_day").between(F.lit(start_date), F.lit(end_date))
    )
    return filtered_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_users")
    )


def estimate_rolling_users(
    sketches: DataFrame, window_sizes: Sequence[int], as_of: date
) -> DataFrame:
    """Return ``estimated_users`` active in the trailing window for each day and window size.

    Starting from its first day, the calendar is split into tiles of the window size. Every window
    is then a suffix of one tile plus a prefix of the next, so each estimate costs three merges
    regardless of window size.
    """
    window_size = F.col("span_days")
    day_offset = F.datediff(
        "date_day", F.min("date_day").over(Window.partitionBy(window_size))
    )
    tiled_df = (
        fill_missing_days(sketches, [], as_of)
        .withColumn("span_days", F.explode(F.lit(list(window_sizes))))
        .withColumn("tile", F.floor(day_offset / window_size))
    )
    tile_window = Window.partitionBy(window_size, "tile")
    prefix_sketch, suffix_sketch = (
        F.when(
            F.count("sketch").over(window) > 0, F.hll_union_agg("sketch").over(window)
        )
        for window in (
            tile_window.orderBy("date_day"),
            tile_window.orderBy(F.desc("date_day")),
        )
    )
    partial_sketches = F.array(
        F.struct("date_day", F.col("head").alias("sketch")),
        F.struct(
            F.date_add("date_day", window_size - 1).alias("date_day"),
            F.col("tail").alias("sketch"),
        ),
    )
    return (
        tiled_df.withColumns({"head": prefix_sketch, "tail": suffix_sketch})
        .select(window_size.cast("bigint"), F.inline(partial_sketches))
        .where(F.col("date_day") <= F.lit(as_of))
        .groupBy("date_day", "span_days")
        .agg(
            zero_if_null(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).alias(
                "estimated_users"
            )
        )
    )


def estimate_returning_users(staged: StagedSources, as_of: date) -> DataFrame:
    """For each pair of months, estimate the users active in each month and in both.

    Uses Theta sketches because they support intersection. With one sketch per month, the number
    of pairs depends only on the date range, not on data volume.
    """
    monthly_df = materialize(
        account_active_months(staged, as_of)
        .groupBy("month")
        .agg(F.theta_sketch_agg(_user_hash(), LOG_SKETCH_SIZE).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    first_df, second_df = (
        monthly_df.toDF(*(f"{prefix}_{name}" for name in monthly_df.columns))
        for prefix in ("first", "second")
    )
    month_range = F.sequence("first_month", F.lit(as_of), F.expr("INTERVAL 1 MONTH"))
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("first_sketch", "second_sketch")
    )
    return (
        first_df.withColumn("second_month", F.explode(month_range))
        .where(F.col("first_month") < F.col("second_month"))
        .join(second_df, "second_month")
        .select(
            "first_month",
            "second_month",
            "first_users",
            "second_users",
            F.least(overlap_estimate, "first_users", "second_users").alias(
                "users_in_both"
            ),
        )
    )


def _user_hash() -> Column:
    """Hash ``user_id``, because sketches ignore empty strings, which are valid IDs."""
    return F.xxhash64("user_id")
