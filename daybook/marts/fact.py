"""The daily account fact table: account state with cumulative and rolling activity measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_open
from daybook.marts.rules import FactRules
from daybook.marts.timeline import build_account_timeline
from daybook.operators.spans import expand_days, merge_spans
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources

LAST_CLOSED = "account_last_closed_at"
LAST_REOPENED = "account_last_reopened_at"
DAILY_COUNT = "number_of_transactions"
CUMULATIVE_COUNT = "number_of_account_transactions_to_date"
ROLLING_COUNT = "number_of_account_transactions_last_7_days"
IS_OPEN = "is_account_open"
IS_ACTIVE = "is_account_active_last_7_days"

FACT_KEY = ("date_day", "account_id")
FACT_VALUE_COLUMNS = (
    "account_created_at",
    LAST_CLOSED,
    LAST_REOPENED,
    DAILY_COUNT,
    CUMULATIVE_COUNT,
    ROLLING_COUNT,
    IS_OPEN,
    IS_ACTIVE,
)
FACT_COLUMNS = (*FACT_KEY, "user_id", *FACT_VALUE_COLUMNS)


def activity_measures(rules: FactRules) -> dict[str, Column]:
    """Return the daily, cumulative and rolling count expressions for an account timeline."""
    count_sql = "transactions" if rules.exact else "transactions * inflation"
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    rolling_count = F.expr(
        f"sum({count_sql}) OVER (PARTITION BY account_id ORDER BY valid_from"
        f" RANGE BETWEEN {rules.span_days - 1} PRECEDING AND CURRENT ROW)"
    )
    return {
        DAILY_COUNT: F.expr(count_sql),
        CUMULATIVE_COUNT: F.sum(F.expr(count_sql)).over(
            account_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        ROLLING_COUNT: rolling_count,
    }


def is_active(rolling_count: Column, rules: FactRules) -> Column:
    """Return whether an account is active given its rolling count. The result is never null."""
    return (
        F.coalesce(rolling_count > 0, F.lit(False))
        if rules.exact
        else rolling_count.isNotNull()
    )


def build_fact_spans(
    staged: StagedSources, rules: FactRules, counts: DataFrame | None = None
) -> DataFrame:
    """Build the fact table as date spans.

    Uses ``counts`` (rows from ``get_dated_counts``) if given, otherwise all transactions.
    """
    return _join_account_attributes(
        _build_spans_with_measures(staged, rules, counts), staged
    )


def expand_fact_spans(spans: DataFrame) -> DataFrame:
    """Expand the output of ``build_fact_spans`` to one row per account and day."""
    return expand_days(spans, [DAILY_COUNT]).select(*FACT_COLUMNS)


def snapshot_fact(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return one row per registered account and calendar day since its creation."""
    return expand_fact_spans(build_fact_spans(staged, rules))


def get_latest_fact_rows(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return each account's most recent fact row without generating rows for earlier days."""
    counts = get_dated_counts(staged.transactions, last=rules.last_day)
    return _join_account_attributes(
        _get_latest_values(staged, rules, counts), staged
    ).select(*FACT_COLUMNS)


def get_latest_flags(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return each account's latest open and active flags, using only the last window's counts."""
    recent_counts = get_dated_counts(
        staged.transactions, rules.last_span_start, rules.last_day
    )
    return _get_latest_values(staged, rules, recent_counts).select(
        "account_id", IS_OPEN, IS_ACTIVE
    )


def build_flag_spans(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Return the maximal spans over which an account's open and active flags are unchanged."""
    spans = _build_spans_with_measures(staged, rules, None)
    return merge_spans(spans, ["account_id"], [IS_OPEN, IS_ACTIVE], rules.last_day)


def _build_spans_with_measures(
    staged: StagedSources, rules: FactRules, counts: DataFrame | None
) -> DataFrame:
    if counts is None:
        counts = get_dated_counts(staged.transactions, last=rules.last_day)
    return (
        build_account_timeline(staged, rules, counts, [rules.span_days])
        .withColumns(activity_measures(rules))
        .withColumn(IS_ACTIVE, is_active(F.col(ROLLING_COUNT), rules))
        .drop("transactions", "inflation")
    )


def _get_latest_values(
    staged: StagedSources, rules: FactRules, counts: DataFrame
) -> DataFrame:
    day = F.col("valid_from")
    last_day = F.lit(rules.last_day)
    daily_count = activity_measures(rules)[DAILY_COUNT]
    rolling_count = F.sum(F.when(day >= F.lit(rules.last_span_start), daily_count))
    return (
        build_account_timeline(staged, rules, counts)
        .groupBy("account_id")
        .agg(
            F.when(F.count(day) > 0, last_day).alias("date_day"),
            F.max(LAST_CLOSED).alias(LAST_CLOSED),
            F.max(LAST_REOPENED).alias(LAST_REOPENED),
            F.sum(F.when(day == last_day, daily_count)).alias(DAILY_COUNT),
            F.sum(daily_count).alias(CUMULATIVE_COUNT),
            rolling_count.alias(ROLLING_COUNT),
            is_open(F.max(LAST_CLOSED), F.max(LAST_REOPENED)).alias(IS_OPEN),
            is_active(rolling_count, rules).alias(IS_ACTIVE),
        )
    )


def _join_account_attributes(df: DataFrame, staged: StagedSources) -> DataFrame:
    """Add user ID and creation time. Both sides are partitioned by account, avoiding a shuffle."""
    attributes = staged.accounts.select(
        "account_id", "user_id", F.col("created_at").alias("account_created_at")
    )
    return df.join(attributes, "account_id", "left")
