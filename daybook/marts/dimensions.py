"""The account and user dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import is_open, join_fanout_factor
from daybook.marts.fact import IS_ACTIVE, LAST_CLOSED, LAST_REOPENED, IS_OPEN
from daybook.staging.staged import StagedSources

LAST_TRANSACTION = "account_last_transaction_date"
TOTAL_TRANSACTIONS = "total_account_transactions"
ACCOUNT_COLUMNS = (
    "account_id",
    "user_id",
    "account_type",
    "account_created_at",
    LAST_CLOSED,
    LAST_REOPENED,
    LAST_TRANSACTION,
    TOTAL_TRANSACTIONS,
    IS_OPEN,
)

OPENED_ACCOUNTS = "total_accounts_opened"
OPEN_ACCOUNTS = "total_open_accounts"
ACTIVE_ACCOUNTS = "total_active_accounts_last_7_days"
USER_COUNT_COLUMNS = (OPENED_ACCOUNTS, OPEN_ACCOUNTS, ACTIVE_ACCOUNTS)


def summarize_events(staged: StagedSources) -> list[DataFrame]:
    """Aggregate each event source to one row per account ID, without filtering by date."""
    return [
        staged.closed.groupBy("account_id").agg(
            F.max("closed_at").alias(LAST_CLOSED), F.count("*").alias("closures")
        ),
        staged.reopened.groupBy("account_id").agg(
            F.max("reopened_at").alias(LAST_REOPENED), F.count("*").alias("reopens")
        ),
        staged.transactions.groupBy("account_id").agg(
            F.max("transaction_date").alias(LAST_TRANSACTION),
            F.sum("number_of_transactions").alias(TOTAL_TRANSACTIONS),
        ),
    ]


def summarize_accounts(staged: StagedSources) -> DataFrame:
    """Return each account with its latest events, state, raw total and join fan-out factor.

    The factor, used by the classic rules, is in the ``inflation`` column. The joins reuse the
    shuffles that aggregated each source to one row per account.
    """
    accounts = staged.accounts.withColumnRenamed("created_at", "account_created_at")
    for summary in summarize_events(staged):
        accounts = accounts.join(summary, "account_id", "left")
    return accounts.withColumns(
        {
            IS_OPEN: is_open(F.col(LAST_CLOSED), F.col(LAST_REOPENED)),
            "inflation": join_fanout_factor(F.col("closures"), F.col("reopens")),
        }
    )


def build_account_dimension(staged: StagedSources, exact: bool = False) -> DataFrame:
    """Return one row per account with its latest events, total transactions and current state.

    The classic total is multiplied by the account's closure and reopen counts (join fan-out).
    With ``exact``, it is the raw sum.
    """
    reported_total = (
        F.col(TOTAL_TRANSACTIONS)
        if exact
        else F.col(TOTAL_TRANSACTIONS) * F.col("inflation")
    )
    return (
        summarize_accounts(staged)
        .withColumn(TOTAL_TRANSACTIONS, reported_total)
        .select(*ACCOUNT_COLUMNS)
    )


def build_user_dimension(accounts: DataFrame, latest_fact: DataFrame) -> DataFrame:
    """Return one row per user with the first creation time and opened, open and active counts.

    ``latest_fact`` holds each account's most recent fact row. The account counts are null for
    users with no account in it, and for the single row that groups accounts with a null user ID.
    """
    accounts_with_flags = accounts.join(
        latest_fact.select("account_id", IS_OPEN, IS_ACTIVE), "account_id", "left"
    )
    users = accounts_with_flags.groupBy("user_id").agg(
        F.min("created_at").alias("first_account_created_at"),
        F.count(IS_OPEN).alias(OPENED_ACCOUNTS),
        F.count_if(IS_OPEN).alias(OPEN_ACCOUNTS),
        F.count_if(IS_ACTIVE).alias(ACTIVE_ACCOUNTS),
    )
    has_counts = F.isnotnull("user_id") & (F.col(OPENED_ACCOUNTS) > 0)
    return users.withColumns(
        {name: F.when(has_counts, F.col(name)) for name in USER_COUNT_COLUMNS}
    )
