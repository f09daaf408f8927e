"""Detect well-formed events that are inconsistent with their account's lifecycle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_open
from daybook.functions.times import utc_date
from daybook.lifecycle.history import build_lifecycle_timeline
from daybook.operators.frames import union_by_name
from daybook.operators.running import after
from daybook.staging.daily import (
    aggregate_daily_lifecycle,
    daily_totals,
    get_positive_counts,
)
from daybook.staging.staged import StagedSources


def find_invalid_transitions(staged: StagedSources) -> DataFrame:
    """Return close and reopen events that are invalid given the account's previous state.

    When timestamps tie, the reopen is ordered before the closure.
    """
    timeline = build_lifecycle_timeline(
        staged, created_later=after(F.min, F.col("created_at"))
    )
    is_close = F.isnotnull("closed_at")
    is_reopen = F.isnotnull("reopened_at")
    was_open = F.col("was_open")
    fault = (
        F.when(F.isnotnull("created_later"), "before_creation")
        .when(is_close & is_reopen, "same_instant")
        .when(is_close & ~was_open, "closed_twice")
        .when(is_reopen & was_open, "reopened_while_open")
    )
    event_types = F.array_compact(
        F.array(F.when(is_reopen, "reopened"), F.when(is_close, "closed"))
    )
    previous_event_at = F.greatest(
        "closed_before",
        "reopened_before",
        F.when(F.col("event_type") == "closed", F.col("reopened_at")),
    )
    return (
        timeline.withColumn("fault", fault)
        .where(F.col("is_registered") & F.isnotnull("fault"))
        .withColumn("event_type", F.explode(event_types))
        .select(
            "account_id",
            "event_type",
            F.col("at").alias("event_at"),
            "fault",
            previous_event_at.alias("previous_event_at"),
        )
    )


def classify_transaction_days(staged: StagedSources) -> DataFrame:
    """Return positive daily ``transactions`` per account, with a ``reason`` on invalid days.

    The reason is 'before_creation', or 'while_closed' if the account was closed for the whole
    day (since ``last_closed_at``). Accounts without a creation timestamp are never flagged.
    """
    creations = staged.accounts.select(
        "account_id", utc_date("created_at").alias("created_on")
    )
    events = union_by_name(
        [
            creations,
            aggregate_daily_lifecycle(staged.closed, staged.reopened),
            daily_totals(get_positive_counts(staged.transactions)),
        ]
    )
    # The creation row has a null day, so it sorts first and is in every frame for the account.
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    through_current_day = account_window.rangeBetween(Window.unboundedPreceding, 0)
    through_previous_day = account_window.rangeBetween(Window.unboundedPreceding, -1)
    daily_state = events.withColumn("day_number", F.unix_date("day")).select(
        "account_id",
        "day",
        "transactions",
        F.max("created_on").over(through_current_day).alias("created_on"),
        F.max("closed_at").over(through_previous_day).alias("closed_at"),
        F.max("reopened_at").over(through_current_day).alias("reopened_at"),
    )
    is_before_creation = F.col("day") < F.col("created_on")
    was_closed = ~is_before_creation & ~is_open(
        F.col("closed_at"), F.col("reopened_at")
    )
    return daily_state.where(F.isnotnull("transactions")).select(
        "account_id",
        F.col("day").alias("transaction_date"),
        F.when(is_before_creation, "before_creation")
        .when(was_closed, "while_closed")
        .alias("reason"),
        "transactions",
        F.when(was_closed, F.col("closed_at")).alias("last_closed_at"),
    )
