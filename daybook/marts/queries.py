"""Job entry points that each build one warehouse table from a directory of Parquet sources.

Jobs that accept ``target`` publish their table to that directory, fully overwriting the previous
version, and return the stored rows. If ``target`` is omitted, they use a new scratch directory.
See ``FactRules`` for the differences between the classic and exact tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.marts import calendar, dimensions, fact, rollups
from daybook.marts.rules import FactRules
from daybook.marts.stored import day_partition_expr
from daybook.marts.wide import wide_table
from daybook.quality.checks import blocking_audit, warning_audit
from daybook.quality.declared import DECLARED_TESTS, ACCOUNT_DAY_GRAIN_TEST
from daybook.settings import AS_OF, CALENDAR_START
from daybook.staging.staged import stage_folder
from daybook.storage.tables import resolve_table


def fct_accounts_snapshot_day(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    start: date = CALENDAR_START,
    target: str | None = None,
) -> DataFrame:
    """Publish the classic daily account fact table: state plus cumulative and rolling activity."""
    rules = FactRules(as_of, start)
    df = fact.snapshot_fact(stage_folder(spark, source_dir), rules)
    return _publish_account_days(df, "fct_accounts_snapshot_day", rules, target)


def fct_accounts_snapshot_day_exact(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    start: date = CALENDAR_START,
    rolling_days: int = 7,
    target: str | None = None,
) -> DataFrame:
    """Publish the exact daily account fact table.

    Counts have no join fan-out, the window is exactly ``rolling_days`` and ``as_of`` is included.
    """
    rules = FactRules(as_of, start, exact=True, rolling_days=rolling_days)
    df = fact.snapshot_fact(stage_folder(spark, source_dir), rules)
    table_name = "fct_accounts_snapshot_day_exact"
    table = resolve_table(spark, target, table_name, day_partition_expr(rules))
    return table.replace(df, rules.to_notes(), in_waves=True)


def accounts_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """The wide self-serve table: the classic fact with account type and user signup time."""
    rules = FactRules(as_of)
    df = wide_table(stage_folder(spark, source_dir), rules)
    return _publish_account_days(df, "accounts_daily", rules, target)


def accounts_daily_exact(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """The wide self-serve table on the exact fact, whose counts can be summed safely."""
    rules = FactRules(as_of, exact=True)
    df = wide_table(stage_folder(spark, source_dir), rules)
    return _publish_account_days(df, "accounts_daily_exact", rules, target)


def dim_accounts(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the classic account dimension: latest events, total transactions, current state."""
    df = dimensions.build_account_dimension(stage_folder(spark, source_dir))
    audit = blocking_audit(DECLARED_TESTS["dim_accounts"])
    return resolve_table(spark, target, "dim_accounts").replace(df, audit=audit)


def dim_accounts_exact(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the account dimension with totals that are not inflated by closures and reopens."""
    df = dimensions.build_account_dimension(stage_folder(spark, source_dir), exact=True)
    return resolve_table(spark, target, "dim_accounts_exact").replace(df)


def dim_users(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the classic user dimension. Duplicate or null user IDs are logged as warnings."""
    df = _build_users(spark, source_dir, FactRules(as_of))
    audit = warning_audit(DECLARED_TESTS["dim_users"])
    return resolve_table(spark, target, "dim_users").replace(df, audit=audit)


def dim_users_exact(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the user dimension using the state on ``as_of`` and an exact seven-day window."""
    df = _build_users(spark, source_dir, FactRules(as_of, exact=True))
    return resolve_table(spark, target, "dim_users_exact").replace(df)


def dim_users_history(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the SCD Type 2 history of each user's account counts, with validity dates."""
    df = rollups.build_user_history(
        stage_folder(spark, source_dir), FactRules(as_of, exact=True)
    )
    return resolve_table(spark, target, "dim_users_history").replace(df)


def users_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish a dense daily snapshot of the user dimension's counts over the full history."""
    rules = FactRules(as_of, exact=True)
    df = rollups.user_days(stage_folder(spark, source_dir), rules)
    return resolve_table(
        spark, target, "users_daily", day_partition_expr(rules)
    ).replace(df)


def accounts_monthly(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish a month-end snapshot per account, for reports that do not need daily grain."""
    df = rollups.build_monthly_account_rollup(
        stage_folder(spark, source_dir), FactRules(as_of, exact=True)
    )
    return resolve_table(spark, target, "accounts_monthly").replace(df)


def latest_account_record(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's latest classic fact row, with its current state and activity."""
    return fact.get_latest_fact_rows(stage_folder(spark, source_dir), FactRules(as_of))


def date_spine(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the dates the classic fact table covers, for reports that must show empty days."""
    return calendar.build_date_spine(
        stage_folder(spark, source_dir).accounts, FactRules(as_of)
    )


def account_days(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return a per-account date spine to which additional daily measures can be joined."""
    return calendar.build_account_date_spine(
        stage_folder(spark, source_dir).accounts, FactRules(as_of)
    )


def account_day_last_actions(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest closure and reopen to date and the classic count per account and day."""
    return account_day_activity(spark, source_dir, as_of=as_of).drop(
        fact.CUMULATIVE_COUNT, fact.ROLLING_COUNT
    )


def account_day_activity(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the classic events and counts per account and day without persisting them."""
    df = fact.snapshot_fact(stage_folder(spark, source_dir), FactRules(as_of))
    return df.drop("user_id", fact.IS_OPEN, fact.IS_ACTIVE)


def user_first_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's first account creation time, including secondary joint account holders."""
    created = stage_folder(spark, source_dir).created
    return created.groupBy("user_id").agg(
        F.min("created_at").alias("first_account_created_at")
    )


def user_account_counts(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return opened, open and active account counts per non-null user without persisting them."""
    users = _build_users(spark, source_dir, FactRules(as_of))
    return users.where(F.isnotnull("user_id")).select(
        "user_id", *dimensions.USER_COUNT_COLUMNS
    )


def _build_users(spark: SparkSession, source_dir: str, rules: FactRules) -> DataFrame:
    staged = stage_folder(spark, source_dir)
    return dimensions.build_user_dimension(
        staged.accounts, fact.get_latest_flags(staged, rules)
    )


def _publish_account_days(
    df: DataFrame, table_name: str, rules: FactRules, target: str | None
) -> DataFrame:
    """Publish a table only if it has one row per account and day."""
    table = resolve_table(
        df.sparkSession, target, table_name, day_partition_expr(rules)
    )
    audit = blocking_audit([ACCOUNT_DAY_GRAIN_TEST])
    return table.replace(df, rules.to_notes(), audit, in_waves=True)
