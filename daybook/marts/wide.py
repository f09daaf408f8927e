"""The wide self-serve table: the fact with the dimension columns that analysts slice by."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.marts.dimensions import build_account_dimension, build_user_dimension
from daybook.marts.fact import (
    DAILY_COUNT,
    FACT_VALUE_COLUMNS,
    build_fact_spans,
    get_latest_flags,
)
from daybook.marts.rules import FactRules
from daybook.operators.skew import salted_left_join
from daybook.operators.spans import expand_days
from daybook.staging.staged import StagedSources

WIDE_COLUMNS = (
    "date_day",
    "account_type",
    "account_id",
    "user_id",
    "user_first_account_created_at",
    *FACT_VALUE_COLUMNS,
)

# Columns present in both the fact table and the account dimension.
_FACT_ACCOUNT_ATTRIBUTES = ("user_id", "account_created_at")


def build_wide_rows(
    spans: DataFrame, dim_accounts: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Expand fact spans to daily rows with the account type and the user's first creation time.

    Both columns are constant per account. They are looked up once per account and joined to the
    spans, which are already partitioned by account, before the spans are expanded.
    """
    return expand_days(
        _join_dimension_attributes(spans, dim_accounts, dim_users), [DAILY_COUNT]
    ).select(*WIDE_COLUMNS)


def denormalize_fact(
    fact: DataFrame, dim_accounts: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Build the same rows as ``build_wide_rows`` from daily facts when spans are unavailable."""
    return _join_dimension_attributes(fact, dim_accounts, dim_users).select(
        *WIDE_COLUMNS
    )


def _join_dimension_attributes(
    df: DataFrame, dim_accounts: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Join the account and user attributes that ``df`` does not already have."""
    first_accounts = dim_users.select(
        "user_id",
        F.col("first_account_created_at").alias("user_first_account_created_at"),
    )
    accounts = dim_accounts.select(
        "account_id", "account_type", *_FACT_ACCOUNT_ATTRIBUTES
    )
    attributes = salted_left_join(accounts, first_accounts, ["user_id"], "account_id")
    existing_columns = (name for name in _FACT_ACCOUNT_ATTRIBUTES if name in df.columns)
    return df.join(attributes.drop(*existing_columns), "account_id", "left")


def wide_table(
    staged: StagedSources, rules: FactRules, spans: DataFrame | None = None
) -> DataFrame:
    """Build the fact spans and both dimensions, then join them into the wide table.

    Pass ``spans`` to build from a subset of the fact table instead of all of it.
    """
    if spans is None:
        # Taking all attributes from the dimensions eliminates one of the two joins on the spans.
        spans = build_fact_spans(staged, rules).drop(*_FACT_ACCOUNT_ATTRIBUTES)
    return build_wide_rows(
        spans,
        build_account_dimension(staged, rules.exact),
        build_user_dimension(staged.accounts, get_latest_flags(staged, rules)),
    )
