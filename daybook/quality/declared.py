"""Data tests declared for each warehouse model."""

from daybook.quality.checks import (
    AcceptedValues,
    DailyGrain,
    DataTest,
    NotNull,
    Unique,
    UniqueCombination,
)
from daybook.settings import ACCEPTED_TYPES

ACCOUNT_DAY_GRAIN_TEST = DailyGrain("date_day", "account_id")

DECLARED_TESTS: dict[str, tuple[DataTest, ...]] = {
    "stg_account_created": (
        Unique("account_id"),
        NotNull("account_id"),
        AcceptedValues("account_type", ACCEPTED_TYPES),
    ),
    "stg_account_closed": (
        UniqueCombination("account_id", "closed_at"),
        NotNull("account_id"),
        NotNull("closed_at"),
    ),
    "stg_account_reopened": (
        UniqueCombination("account_id", "reopened_at"),
        NotNull("account_id"),
        NotNull("reopened_at"),
    ),
    "stg_account_transactions": (
        UniqueCombination("account_id", "transaction_date"),
        NotNull("account_id"),
        NotNull("transaction_date"),
        Unique("account_transaction_id"),
        NotNull("account_transaction_id"),
    ),
    "fct_accounts_snapshot_day": (ACCOUNT_DAY_GRAIN_TEST,),
    "dim_accounts": (Unique("account_id"), NotNull("account_id")),
    "dim_users": (Unique("user_id"), NotNull("user_id")),
    "accounts_daily": (ACCOUNT_DAY_GRAIN_TEST,),
}
