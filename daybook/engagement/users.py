"""User-level activity analytics.

A user is active on a day if any of their accounts has a positive transaction count for that day,
regardless of the account's status.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import indicator, zero_if_null
from daybook.functions.times import (
    days_until,
    month_number,
    month_start,
    utc_date,
    week_start,
)
from daybook.operators.day_sets import count_by_day, extend_days, pack_days, unpack_days
from daybook.operators.ranks import compute_quantile_boundaries
from daybook.operators.spans import fill_missing_days
from daybook.settings import CALENDAR_START
from daybook.staging.daily import get_positive_counts
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize


def build_account_day_bitmaps(staged: StagedSources, as_of: date) -> DataFrame:
    """Build a bitmap of active days per block for each account that has a user.

    Each row also includes the block's total ``transactions`` and its ``last_day`` of activity.
    """
    bitmaps = pack_days(
        get_positive_counts(staged.transactions, CALENDAR_START, as_of),
        ["account_id"],
        F.sum("transactions").alias("transactions"),
        F.max("day").alias("last_day"),
    )
    return _join_user_id(bitmaps, staged)


def account_active_months(staged: StagedSources, as_of: date) -> DataFrame:
    """Return one row per account and active ``month``, for accounts that have a user."""
    positive_counts = get_positive_counts(staged.transactions, CALENDAR_START, as_of)
    months = positive_counts.select(
        "account_id", month_start("day").alias("month")
    ).distinct()
    return _join_user_id(months, staged)


def build_user_day_bitmaps(staged: StagedSources, as_of: date) -> DataFrame:
    """Merge the output of ``build_account_day_bitmaps`` into one row per user and 32-day block."""
    return (
        build_account_day_bitmaps(staged, as_of)
        .groupBy("user_id", "block")
        .agg(
            F.bit_or("days").alias("days"),
            F.sum("transactions").alias("transactions"),
            F.max("last_day").alias("last_day"),
        )
    )


def stickiness(staged: StagedSources, as_of: date) -> DataFrame:
    """Compute exact daily counts of users active in the trailing 1, 7 and 28 days."""
    window_days = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
    rolling_bitmaps = extend_days(
        build_account_day_bitmaps(staged, as_of), ["user_id"], window_days
    )
    counts = count_by_day(rolling_bitmaps, list(window_days)).where(
        F.col("day") <= F.lit(as_of)
    )
    return (
        fill_missing_days(counts.withColumnRenamed("day", "date_day"), [], as_of)
        .fillna(0, list(window_days))
        .withColumn("stickiness", F.try_divide("users_1d", "users_28d"))
    )


def cohort_retention(staged: StagedSources, as_of: date) -> DataFrame:
    """Compute the share of each monthly signup cohort that was active, by months since signup."""
    signups = (
        staged.accounts.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(utc_date(F.min("created_at")).alias("signed_up_on"))
        .where(F.col("signed_up_on").between(F.lit(CALENDAR_START), F.lit(as_of)))
    )
    active_months = (
        account_active_months(staged, as_of).select("user_id", "month").distinct()
    )
    cohort = month_start("signed_up_on").alias("signup_month")
    months_since_signup = month_number("month") - month_number("signed_up_on")
    active_counts = (
        active_months.join(signups, "user_id")
        .groupBy(cohort, months_since_signup.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
    )
    month_offsets = F.sequence(
        F.lit(0), month_number(F.lit(as_of)) - month_number("signup_month")
    )
    cohort_grid = (
        signups.groupBy(cohort)
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("months_since", F.explode(month_offsets))
    )
    return cohort_grid.join(
        active_counts, ["signup_month", "months_since"], "left"
    ).select(
        "signup_month",
        F.col("months_since").cast("bigint"),
        "cohort_users",
        zero_if_null("active_users").alias("active_users"),
        (zero_if_null("active_users") / F.col("cohort_users")).alias("retention"),
    )


def growth_accounting(staged: StagedSources, as_of: date) -> DataFrame:
    """Count weekly active users, split into new, retained and returned, plus lapsed users."""
    user_weeks = (
        unpack_days(build_user_day_bitmaps(staged, as_of).repartition("user_id"))
        .select("user_id", week_start("day").alias("date_day"))
        .distinct()
    )
    previous_active_week = F.lag("date_day").over(
        Window.partitionBy("user_id").orderBy("date_day")
    )
    gap = F.col("gap")
    weekly_counts = (
        user_weeks.withColumn("gap", F.datediff("date_day", previous_active_week))
        .groupBy("date_day")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == 7).alias("retained_users"),
            F.count_if(gap > 7).alias("returned_users"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar week.
    previous_active_users = F.lag("active_users", 1, 0).over(
        Window.orderBy("week_start")
    )
    return (
        fill_missing_days(weekly_counts, [], as_of)
        .where(F.weekday("date_day") == 0)
        .fillna(0)
        .withColumnRenamed("date_day", "week_start")
        .withColumn("lapsed_users", previous_active_users - F.col("retained_users"))
    )


def compute_rfm_scores(
    staged: StagedSources, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each active user from 1 to ``num_buckets`` on recency, frequency and volume.

    A score reflects the share of users with a strictly worse value, so ties get the same score.
    Only the quantile boundaries are computed, which avoids a global ranking of users.
    """
    users = materialize(
        build_user_day_bitmaps(staged, as_of)
        .groupBy("user_id")
        .agg(
            days_until(F.max("last_day"), as_of).alias("recency_days"),
            F.sum(F.bit_count("days")).alias("active_days"),
            F.sum("transactions").alias("transactions"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("active_days"),
        "volume_score": F.col("transactions"),
    }
    boundaries = compute_quantile_boundaries(users, metrics, num_buckets)
    min_score = F.lit(1).cast("bigint")
    return users.withColumns(
        {
            name: sum(
                (indicator(metric >= boundary) for boundary in boundaries[name]),
                min_score,
            )
            for name, metric in metrics.items()
        }
    )


def _join_user_id(df: DataFrame, staged: StagedSources) -> DataFrame:
    account_users = staged.accounts.where(F.isnotnull("user_id")).select(
        "account_id", "user_id"
    )
    return df.join(account_users, "account_id")
