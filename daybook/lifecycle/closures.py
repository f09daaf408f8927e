"""Account closure analytics: daily flows, survival, reopens, pre-closure activity and dormancy."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import indicator, total
from daybook.functions.rules import is_open
from daybook.functions.times import MICROS_PER_HOUR, days_until, month_start, utc_date
from daybook.marts.fact import IS_OPEN
from daybook.marts.rules import FactRules
from daybook.marts.timeline import build_account_timeline
from daybook.operators.frames import union_by_name
from daybook.operators.ranks import exact_median
from daybook.operators.skew import flag_candidates, with_group_aggregates
from daybook.operators.spans import expand_days, merge_spans, sum_spans
from daybook.settings import CALENDAR_START
from daybook.staging.daily import daily_totals, get_positive_counts
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize


def account_flows(staged: StagedSources, rules: FactRules) -> DataFrame:
    """Count accounts per day and type: open at start, new, reopened, closed and open at end."""
    status_spans = merge_spans(
        build_account_timeline(staged, rules), ["account_id"], [IS_OPEN], rules.last_day
    )
    is_new = F.col("valid_from") == rules.first_day()
    is_open_now = F.col(IS_OPEN)
    flows = {
        "new_accounts": indicator(is_new),
        "reopened_accounts": indicator(is_open_now & ~is_new),
        "closed_accounts": indicator(~is_open_now),
    }
    spans_with_type = status_spans.join(staged.accounts, "account_id", "left")
    totals_by_type = sum_spans(
        spans_with_type,
        ["account_type"],
        {"open_at_end": indicator(is_open_now)},
        flows,
    )
    net_change = (
        F.col("new_accounts") + F.col("reopened_accounts") - F.col("closed_accounts")
    )
    return expand_days(totals_by_type, list(flows), other_days=0).select(
        "date_day",
        "account_type",
        (F.col("open_at_end") - net_change).alias("open_at_start"),
        *flows,
        "open_at_end",
    )


def get_first_closure_dates(staged: StagedSources) -> DataFrame:
    """Return each account's ``created_on`` and first ``closed_on`` since creation (null if none)."""
    daily_closures = staged.closed.groupBy(
        "account_id", utc_date("closed_at").alias("day")
    ).agg(F.max("closed_at").alias("closed_at"))
    valid_closure_date = F.when(F.col("closed_at") >= F.col("created_at"), F.col("day"))
    return (
        staged.accounts.join(daily_closures, "account_id", "left")
        .groupBy(
            "account_id", "account_type", utc_date("created_at").alias("created_on")
        )
        .agg(F.min(valid_closure_date).alias("closed_on"))
    )


def survival_curve(staged: StagedSources, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate, per type, of the share of accounts not closed by each age.

    Accounts that have not closed by ``as_of`` are right-censored at their age on that date.
    """
    last_day = F.lit(as_of)
    age = F.datediff(F.least("closed_on", last_day), "created_on").cast("bigint")
    counts_by_age = (
        get_first_closure_dates(staged)
        .where(F.col("created_on").between(F.lit(CALENDAR_START), last_day))
        .groupBy("account_type", age.alias("age_days"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("closed_on") <= last_day).alias("closed_accounts"),
        )
    )
    type_window = Window.partitionBy("account_type")
    conditional_survival = 1 - F.col("closed_accounts") / F.col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("leaving").over(type_window.orderBy(F.desc("age_days")))
        )
        .where(F.col("closed_accounts") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(type_window.orderBy("age_days")),
        )
        .select("account_type", "age_days", "at_risk", "closed_accounts", "survival")
    )


def compute_time_to_reopen(periods: DataFrame) -> DataFrame:
    """Compute reopen counts and times per closure month and type from ``build_status_periods``."""
    keys = ["closure_month", "account_type"]
    closures = materialize(
        periods.where(~F.col(IS_OPEN)).select(
            month_start(utc_date("valid_from")).alias("closure_month"),
            "account_type",
            (F.unix_micros("valid_to") - F.unix_micros("valid_from")).alias("micros"),
        )
    )
    reopen_counts = closures.groupBy(*keys).agg(
        F.count("*").alias("closures"),
        F.count("micros").alias("reopened"),
        *(
            F.count_if(F.col("micros") <= days * 24 * MICROS_PER_HOUR).alias(
                f"within_{days}_days"
            )
            for days in (7, 30)
        ),
    )
    medians = exact_median(closures, keys, "micros").select(
        *keys, (F.col("median") / MICROS_PER_HOUR).alias("median_hours_closed")
    )
    return reopen_counts.join(medians, keys, "left")


def activity_before_closure(staged: StagedSources, weeks: int = 12) -> DataFrame:
    """Compute transacting accounts and mean volume per type and week before the first closure.

    An account is counted only in weeks for which it existed the entire time.
    """
    full_weeks = F.floor(F.datediff("closed_on", "created_on") / 7)
    closed_accounts = (
        get_first_closure_dates(staged)
        .where(full_weeks >= 1)
        .withColumn("weeks", F.least(full_weeks, F.lit(weeks)))
    )
    eligible_weeks = closed_accounts.select(
        "account_type", F.explode(F.sequence(F.lit(1), "weeks")).alias("weeks_before")
    )
    flagged_counts = flag_candidates(
        get_positive_counts(staged.transactions),
        staged.closed,
        "account_id",
        "may_close",
    )
    weekly_activity = (
        daily_totals(flagged_counts.where("may_close"))
        .join(closed_accounts, "account_id")
        .withColumn("weeks_before", F.ceil(F.datediff("closed_on", "day") / 7))
        .where(F.col("weeks_before").between(1, F.col("weeks")))
        .groupBy("account_id", "account_type", "weeks_before")
        .agg(F.sum("transactions").alias("transactions"))
    )
    account_count = F.count_if(F.isnull("transactions"))
    return (
        union_by_name([eligible_weeks, weekly_activity])
        .groupBy("account_type", "weeks_before")
        .agg(
            account_count.alias("accounts"),
            F.count("transactions").alias("transacting_accounts"),
            (total("transactions") / account_count).alias("mean_transactions"),
        )
    )


def find_dormant_accounts(
    staged: StagedSources, as_of: date, min_idle_days: int = 90
) -> DataFrame:
    """Find open accounts idle for at least ``min_idle_days``, flagging users active elsewhere.

    Creating or reopening an account resets its idle time.
    """
    last_used_dates = (
        get_positive_counts(staged.transactions, last=as_of)
        .groupBy("account_id")
        .agg(F.max("day").alias("last_used_date"))
    )
    latest_events = (
        union_by_name([staged.closed, staged.reopened])
        .where(utc_date(F.coalesce("closed_at", "reopened_at")) <= F.lit(as_of))
        .groupBy("account_id")
        .agg(
            F.max("closed_at").alias("closed_at"),
            F.max("reopened_at").alias("reopened_at"),
        )
    )
    idle_since = F.greatest(
        utc_date("created_at"), "last_used_date", utc_date("reopened_at")
    )
    accounts = staged.accounts.join(last_used_dates, "account_id", "left")
    # A dormant account is never active itself, so any activity by its user is on another account.
    is_active = days_until("last_used_date", as_of) < min_idle_days
    return (
        with_group_aggregates(
            accounts, ["user_id"], "account_id", user_is_active=(F.max, is_active)
        )
        .join(latest_events, "account_id", "left")
        .withColumn("idle_days", days_until(idle_since, as_of))
        .where(F.isnotnull("created_at") & (F.col("idle_days") >= min_idle_days))
        .where(is_open(F.col("closed_at"), F.col("reopened_at")))
        .select(
            "account_id",
            "user_id",
            "account_type",
            "last_used_date",
            "idle_days",
            F.coalesce("user_is_active", F.lit(False)).alias("user_active_elsewhere"),
        )
    )
