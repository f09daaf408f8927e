"""Account lifecycle queries over a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.casts import text_sql
from daybook.functions.times import as_timestamp
from daybook.lifecycle import closures, history, links
from daybook.lifecycle.projection import project_states
from daybook.marts.rollups import build_monthly_account_rollup
from daybook.marts.rules import FactRules
from daybook.settings import AS_OF
from daybook.sources.schemas import RAW_ACCOUNT_ID, STATUS_REQUESTS
from daybook.staging.staged import stage_folder
from daybook.storage.tables import resolve_table


def account_status_history(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish each account's open and closed periods, a compact alternative to daily snapshots."""
    periods = history.build_status_periods(stage_folder(spark, source_dir)).select(
        "account_id", "period_number", "valid_from", "valid_to", "is_account_open"
    )
    return resolve_table(spark, target, "account_status_history").replace(periods)


def account_status_at_instant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the point-in-time account status for every audit request."""
    staged = stage_folder(spark, source_dir)
    raw_requests = staged.sources[STATUS_REQUESTS]
    requests = raw_requests.select(
        "request_id",
        F.expr(text_sql(raw_requests.schema[RAW_ACCOUNT_ID])).alias("account_id"),
        as_timestamp(raw_requests, "status_at").alias("status_at"),
    )
    return history.lookup_point_in_time_status(staged, requests)


def user_open_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods in which each user had an open account, showing churn and reactivation."""
    return history.build_user_open_intervals(stage_folder(spark, source_dir))


def daily_account_flows(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile daily open account counts by type against new, reopened and closed accounts."""
    return closures.account_flows(
        stage_folder(spark, source_dir), FactRules(as_of, exact=True)
    )


def reopen_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the reopen rate and time to reopen by closure month and account type."""
    return closures.compute_time_to_reopen(
        history.build_status_periods(stage_folder(spark, source_dir))
    )


def account_survival_curve(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of accounts not yet closed by type and age, allowing for censoring."""
    return closures.survival_curve(stage_folder(spark, source_dir), as_of)


def pre_closure_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize activity in the twelve weeks before an account's first closure, by type."""
    return closures.activity_before_closure(stage_folder(spark, source_dir))


def dormant_accounts(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find open accounts inactive for 90+ days and flag whether the holder uses another account."""
    return closures.find_dormant_accounts(stage_folder(spark, source_dir), as_of)


def linked_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users who are connected through shared accounts, directly or transitively."""
    return links.find_connected_users(stage_folder(spark, source_dir).created)


def account_replacement_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace replacement accounts to their original, so quick replacements do not count as churn."""
    return links.build_replacement_chains(stage_folder(spark, source_dir))


def account_state_projection(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast how many current accounts will be active, idle or closed over the next 12 months."""
    staged = stage_folder(spark, source_dir)
    monthly_rollup = build_monthly_account_rollup(staged, FactRules(as_of, exact=True))
    return project_states(
        monthly_rollup.join(staged.accounts, "account_id", "left"), as_of
    )
