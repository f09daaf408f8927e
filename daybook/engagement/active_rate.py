"""Active-user rate: the share of users with an open account who were recently active.

The results match the wide table's flags. Each flag is stored as day bitmaps, and a user's bitmap
is the union of their accounts' bitmaps, which avoids a distinct count over dense rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import month_start, utc_date
from daybook.marts.fact import IS_ACTIVE, IS_OPEN, build_flag_spans, get_latest_flags
from daybook.marts.rules import FactRules
from daybook.marts.timeline import build_account_timeline
from daybook.operators.day_sets import (
    carry_overflow,
    count_by_day,
    days_from_mask,
    pack_days,
    pack_spans,
    dilate_days,
)
from daybook.operators.frames import union_by_name
from daybook.operators.skew import with_group_aggregates
from daybook.settings import JOINT, POT, PRODUCT_TYPES, RETAIL
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources

_USER_COUNT_COLUMNS = ("users_with_open_account", "active_users")


def active_user_rate(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Compute the daily share of users with an open account who also have an active account."""
    status_bitmaps = _build_status_bitmaps(staged, rules, staged.accounts)
    return _add_active_rate(
        _count_users(status_bitmaps, []).select("date_day", *_USER_COUNT_COLUMNS)
    )


def active_user_rate_by_segment(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Compute the daily rate by account type and signup month, with subtotals and a grand total.

    A user can hold several account types, so totals across types are counted separately. Each
    user has one signup month, so totals across months are additive.
    """
    creation_month = month_start(utc_date("created_at"))
    accounts_with_signup = with_group_aggregates(
        staged.accounts, ["user_id"], "account_id", signup_month=(F.min, creation_month)
    )
    status_bitmaps = _build_status_bitmaps(staged, rules, accounts_with_signup)
    segment_cols = ["account_type", "signup_month"]
    counts_by_month = _count_users(
        _add_subtotal_rows(status_bitmaps, "account_type"), segment_cols
    )
    counts = (
        _add_subtotal_rows(counts_by_month, "signup_month")
        .groupBy("date_day", *segment_cols)
        .agg(*(F.sum(name).alias(name) for name in _USER_COUNT_COLUMNS))
    )
    has_type = F.isnotnull("account_type")
    has_month = F.isnotnull("signup_month")
    breakdown = (
        F.when(has_type & has_month, "type_and_month")
        .when(has_type, "type")
        .when(has_month, "month")
        .otherwise("all")
    )
    return _add_active_rate(
        counts.select(
            "date_day",
            breakdown.alias("breakdown"),
            *segment_cols,
            *_USER_COUNT_COLUMNS,
        )
    )


def count_users_by_type_combination(
    staged: StagedSources, rules: FactRules
) -> DataFrame:
    """Count users by the combination of account types they have open on the last day."""
    account_type = F.col("account_type")
    type_flags = {
        "has_retail": account_type == RETAIL,
        "has_pot": account_type == POT,
        "has_joint": account_type == JOINT,
        "has_other": ~account_type.isin(*PRODUCT_TYPES),
    }
    users = (
        staged.accounts.join(get_latest_flags(staged, rules), "account_id")
        .where(F.col(IS_OPEN) & F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in type_flags.items()
            ),
            F.count("*").alias("open_accounts"),
            F.bool_or(IS_ACTIVE).alias("is_active"),
        )
    )
    combinations = users.groupBy(*type_flags).agg(
        F.count("*").alias("users"),
        F.sum("open_accounts").alias("open_accounts"),
        F.count_if("is_active").alias("active_users"),
    )
    # An unpartitioned window is safe here: four flags yield at most 15 combinations.
    total_users = F.sum("users").over(Window.partitionBy())
    return combinations.withColumn("user_share", F.col("users") / total_users)


def _build_status_bitmaps(
    staged: StagedSources, rules: FactRules, accounts: DataFrame
) -> DataFrame:
    """Return the columns of ``accounts`` with ``existed``, ``open`` and ``active`` day bitmaps.

    An account may have several rows per block, and its active days may overflow into the next.
    """

    def days_if(flag: str) -> Column:
        return F.when(F.col(flag), F.col("days"))

    status_columns = {"existed": F.col("days"), "open": days_if(IS_OPEN)}
    if rules.exact:
        spans = build_flag_spans(staged, rules).join(accounts, "account_id", "left")
        return pack_spans(spans).withColumns(
            status_columns | {"active": days_if(IS_ACTIVE)}
        )

    # Classic rules only check whether a count exists, so the counts need no sorting or summing.
    spans = build_account_timeline(staged, rules).join(accounts, "account_id", "left")
    activity_bitmaps = (
        pack_days(
            get_dated_counts(staged.transactions, last=rules.last_day), ["account_id"]
        )
        .join(accounts.where(rules.first_day().isNotNull()), "account_id")
        .withColumn("days", F.col("days").bitwiseAND(days_from_mask(rules.first_day())))
        .withColumn("active", dilate_days("days", rules.span_days))
    )
    return union_by_name(
        [pack_spans(spans).withColumns(status_columns), activity_bitmaps]
    )


def _count_users(status_bitmaps: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    flags = ["existed", "open", "active"]
    account_bitmaps = status_bitmaps.where(F.isnotnull("user_id")).fillna(0, flags)
    user_bitmaps = carry_overflow(
        account_bitmaps, ["user_id", *segment_cols], flags
    ).withColumns(
        {
            "users_with_open_account": F.col("open"),
            "active_users": F.col("open").bitwiseAND(F.col("active")),
        }
    )
    counts = count_by_day(user_bitmaps, ["existed", *_USER_COUNT_COLUMNS], segment_cols)
    return counts.withColumnRenamed("day", "date_day")


def _add_subtotal_rows(df: DataFrame, segment_col: str) -> DataFrame:
    """Duplicate each row with ``segment_col`` set to null, for the total across all segments."""
    return df.withColumn(segment_col, F.explode(F.array(segment_col, F.lit(None))))


def _add_active_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "active_rate", F.try_divide("active_users", "users_with_open_account")
    )
