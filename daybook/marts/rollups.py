"""Rollups of the fact table: daily per user, user history and monthly per account.

All are computed from date spans, so none generates or shuffles daily account rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import indicator, total
from daybook.functions.times import month_start
from daybook.marts.dimensions import (
    ACTIVE_ACCOUNTS,
    OPEN_ACCOUNTS,
    OPENED_ACCOUNTS,
    USER_COUNT_COLUMNS,
)
from daybook.marts.fact import (
    IS_ACTIVE,
    DAILY_COUNT,
    IS_OPEN,
    build_fact_spans,
    build_flag_spans,
)
from daybook.marts.rules import FactRules
from daybook.marts.timeline import build_account_timeline
from daybook.operators.spans import clip_spans, expand_days, sum_spans
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources


def user_days(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return one row per user and day, with account counts and that day's transaction count."""
    user_spans = _aggregate_user_spans(
        build_fact_spans(staged, rules), {DAILY_COUNT: F.col(DAILY_COUNT)}
    )
    daily_df = expand_days(user_spans, [DAILY_COUNT], other_days=0)
    return daily_df.select("date_day", "user_id", *USER_COUNT_COLUMNS, DAILY_COUNT)


def build_user_history(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Build the user dimension as an SCD Type 2 table. Current versions have null ``valid_to``."""
    account_users = staged.accounts.select("account_id", "user_id")
    versions = _aggregate_user_spans(
        build_flag_spans(staged, rules).join(account_users, "account_id", "left"), {}
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    valid_to = F.col("valid_to")
    return versions.select(
        "user_id",
        F.row_number().over(user_window).cast("bigint").alias("version_number"),
        "valid_from",
        F.when(valid_to <= F.lit(rules.last_day), valid_to).alias("valid_to"),
        *USER_COUNT_COLUMNS,
    )


def build_monthly_account_rollup(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return one row per account and calendar month, with raw counts and the month-end state."""
    counts = get_dated_counts(staged.transactions, last=rules.last_day)
    timeline = build_account_timeline(staged, rules, counts)
    months = F.sequence(
        month_start("valid_from"), F.date_sub("valid_to", 1), F.expr("INTERVAL 1 MONTH")
    )
    monthly_spans = clip_spans(
        timeline.withColumn("month_start", F.explode(months)),
        F.col("month_start"),
        F.last_day("month_start"),
        ["transactions"],
    )
    num_days = F.datediff("valid_to", "valid_from")
    monthly_df = monthly_spans.groupBy("account_id", "month_start").agg(
        F.sum(num_days).alias("days_covered"),
        total(F.when(F.col(IS_OPEN), num_days)).alias("open_days"),
        F.count_if(F.col("transactions") > 0).alias("transacting_days"),
        total("transactions").alias(DAILY_COUNT),
        F.max_by(IS_OPEN, "valid_from").alias("ends_open"),
    )
    previous_count = F.lag(DAILY_COUNT).over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    state = (
        F.when(~F.col("ends_open"), "closed")
        .when(F.col("transacting_days") > 0, "active")
        .otherwise("idle")
    )
    return monthly_df.withColumns(
        {
            "change_from_previous_month": F.col(DAILY_COUNT) - previous_count,
            "month_end_state": state,
        }
    ).drop("ends_open")


def _aggregate_user_spans(
    account_spans: DataFrame, flow_measures: dict[str, Column]
) -> DataFrame:
    state_measures = {
        OPEN_ACCOUNTS: indicator(F.col(IS_OPEN)),
        ACTIVE_ACCOUNTS: indicator(F.col(IS_ACTIVE)),
    }
    user_spans = sum_spans(
        account_spans.where(F.isnotnull("user_id")),
        ["user_id"],
        state_measures,
        flow_measures,
    )
    return user_spans.withColumnRenamed("members", OPENED_ACCOUNTS)
