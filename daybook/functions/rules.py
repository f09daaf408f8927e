"""Business rules shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_open(last_closed_at: Column, last_reopened_at: Column) -> Column:
    """Return whether an account was never closed, or was reopened strictly after its last closure.

    If the closure and reopen timestamps are equal, the account is closed. The result is never null.
    """
    return last_closed_at.isNull() | F.coalesce(
        last_reopened_at > last_closed_at, F.lit(False)
    )


def join_fanout_factor(closure_count: Column, reopen_count: Column) -> Column:
    """Return how many times the classic reports count each of an account's transactions.

    Those reports sum counts after joining every closure with every reopen. Multiplying by this
    factor reproduces their results without running the fan-out join.
    """
    return F.greatest(closure_count, F.lit(1)) * F.greatest(reopen_count, F.lit(1))
