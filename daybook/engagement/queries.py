"""Built-in engagement queries over a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.engagement import accounts, active_rate, users
from daybook.marts.rules import FactRules
from daybook.settings import AS_OF
from daybook.staging.staged import stage_folder


def active_users_7d(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the headline metric: the daily active share of users with an open account."""
    return active_rate.active_user_rate(
        stage_folder(spark, source_dir), FactRules(as_of)
    )


def active_users_7d_exact(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the headline metric under exact rules, to compare with classic before migrating."""
    rules = FactRules(as_of, exact=True)
    return active_rate.active_user_rate(stage_folder(spark, source_dir), rules)


def active_users_7d_by_segment(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the daily active-user rate by account type and signup month, with subtotals."""
    staged = stage_folder(spark, source_dir)
    return active_rate.active_user_rate_by_segment(staged, FactRules(as_of))


def account_type_holdings(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count total and active users by combination of account types held on the report date."""
    return active_rate.count_users_by_type_combination(
        stage_folder(spark, source_dir), FactRules(as_of, exact=True)
    )


def user_stickiness(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute 1-, 7- and 28-day transacting users and the stickiness ratio (DAU/MAU)."""
    return users.stickiness(stage_folder(spark, source_dir), as_of)


def signup_cohort_retention(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the retention triangle: the share of each signup cohort active in later months."""
    return users.cohort_retention(stage_folder(spark, source_dir), as_of)


def user_growth_accounting(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Split the weekly change in transacting users into new, retained, returned and lapsed."""
    return users.growth_accounting(stage_folder(spark, source_dir), as_of)


def recency_frequency_segments(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Score each transacting user from 1 to 5 on recency, frequency and volume, for targeting."""
    return users.compute_rfm_scores(stage_folder(spark, source_dir), as_of)


def activation_funnel(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Track new accounts from creation to first use, repeated use and second-month use."""
    return accounts.activation(stage_folder(spark, source_dir), as_of)


def activity_streaks(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each account's streaks of consecutive transacting days to measure regular use."""
    return accounts.streaks(stage_folder(spark, source_dir).transactions, as_of)


def top_accounts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten accounts by transactions per type and month, with their volume share."""
    return accounts.rank_top_accounts(stage_folder(spark, source_dir))


def transaction_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect days when an account's transactions far exceed its trailing four-week baseline."""
    return accounts.detect_spikes(stage_folder(spark, source_dir).transactions)
