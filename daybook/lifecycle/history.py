"""Account and user status history at microsecond precision.

Unlike the daily grain, the timestamp grain does not bound the rows per account or user. Every
ordered step therefore uses ``add_running_aggregates``, which splits a history into time blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.functions.rules import is_open
from daybook.functions.times import utc_date, utc_midnight
from daybook.operators.frames import union_by_name
from daybook.operators.running import (
    Scan,
    after,
    as_of_join,
    before,
    add_running_aggregates,
    inclusive_scan,
    time_block,
)
from daybook.operators.sizing import aggregate_high_cardinality
from daybook.operators.skew import salted_left_join
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize

# Sentinel timestamp, far earlier than any value a source can contain.
_MIN_TIMESTAMP_MICROS = -(2**62)


def build_lifecycle_timeline(staged: StagedSources, **scans: Scan) -> DataFrame:
    """Build one row per account and timestamp (``at``) of a create, close or reopen event.

    ``created_at``, ``closed_at`` and ``reopened_at`` are set for the events at that timestamp.
    ``was_open`` and ``is_account_open`` are the states immediately before and after. ``user_id``
    and ``account_type`` come from ``staged.accounts``. ``scans`` adds extra running aggregates.
    """
    timestamp_columns = ("created_at", "closed_at", "reopened_at")
    creations = staged.accounts.select("account_id", "created_at")
    events = (
        union_by_name([creations, staged.closed, staged.reopened])
        .withColumn("at", F.coalesce(*timestamp_columns))
        .dropna(subset=["account_id", "at"])
        .groupBy("account_id", "at")
        .agg(*(F.max(name).alias(name) for name in timestamp_columns))
    )
    # Attribute rows have a null timestamp, so they sort first and forward-fill to all other rows.
    account_attributes = staged.accounts.select(
        "account_id", "user_id", "account_type", F.lit(True).alias("is_registered")
    )
    timeline = add_running_aggregates(
        union_by_name([events, account_attributes]),
        ["account_id"],
        ["at"],
        time_block("at"),
        created_before=before(F.max, F.col("created_at")),
        closed_before=before(F.max, F.col("closed_at")),
        reopened_before=before(F.max, F.col("reopened_at")),
        **{name: before(F.max, F.col(name)) for name in account_attributes.columns[1:]},
        **scans,
    )
    return timeline.where(F.isnotnull("at")).withColumns(
        {
            "was_open": is_open(F.col("closed_before"), F.col("reopened_before")),
            "is_account_open": is_open(
                F.coalesce("closed_at", "closed_before"),
                F.coalesce("reopened_at", "reopened_before"),
            ),
        }
    )


def build_status_periods(staged: StagedSources) -> DataFrame:
    """Build each account's alternating open and closed periods, starting at its creation.

    ``valid_to`` is exclusive, and null for the current period.
    """
    is_status_change = F.isnotnull("created_before") & (
        F.col("is_account_open") != F.col("was_open")
    )
    period_starts = (
        build_lifecycle_timeline(staged)
        .where(F.isnotnull("created_at") | is_status_change)
        .withColumnRenamed("at", "valid_from")
        .select(
            "account_id", "user_id", "account_type", "valid_from", "is_account_open"
        )
    )
    return add_running_aggregates(
        period_starts,
        ["account_id"],
        ["valid_from"],
        time_block("valid_from"),
        period_number=inclusive_scan(F.sum, F.lit(1)),
        valid_to=after(F.min, F.col("valid_from")),
    )


def build_user_open_intervals(staged: StagedSources) -> DataFrame:
    """Build the intervals during which each user had at least one open account."""
    open_periods = materialize(
        build_status_periods(staged)
        .where(F.col("is_account_open") & F.isnotnull("user_id"))
        .select("user_id", "account_id", F.col("valid_from").alias("at"), "valid_to")
    )
    boundaries = F.array(
        F.struct("at", F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")),
    )
    event_time = F.col("at")
    delta = F.col("step")
    open_count = F.col("open_accounts")
    deltas = (
        open_periods.select("user_id", F.inline(boundaries))
        .where(event_time.isNotNull())
        .groupBy("user_id", "at")
        .agg(F.sum(delta).alias("step"))
    )
    running_counts = add_running_aggregates(
        deltas,
        ["user_id"],
        ["at"],
        time_block(event_time),
        open_accounts=inclusive_scan(F.sum, delta),
    )
    intervals = add_running_aggregates(
        running_counts,
        ["user_id"],
        ["at"],
        time_block(event_time),
        open_from=inclusive_scan(F.max, F.when(open_count == delta, event_time)),
        open_to=after(F.min, F.when(open_count == 0, event_time)),
    )
    # The open account count peaks at the start of a period, so joining on start times is enough.
    return (
        salted_left_join(open_periods, intervals, ["user_id", "at"], "account_id")
        .groupBy("user_id", "open_from", "open_to")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.max(open_count).alias("peak_open_accounts"),
        )
    )


def lookup_point_in_time_status(
    staged: StagedSources, requests: DataFrame
) -> DataFrame:
    """For each ``request_id``, look up the status of its ``account_id`` as of ``status_at``."""
    # Backdate creation events so that requests from before the creation also match them.
    creations = staged.accounts.select(
        "account_id",
        "created_at",
        F.timestamp_micros(F.lit(_MIN_TIMESTAMP_MICROS)).alias("status_at"),
    )
    events = union_by_name(
        [
            creations,
            staged.closed.withColumn("status_at", F.col("closed_at")),
            staged.reopened.withColumn("status_at", F.col("reopened_at")),
            _counts_between_requests(staged.transactions, requests),
        ]
    )
    joined = as_of_join(
        requests,
        events,
        ["account_id"],
        "status_at",
        "request_id",
        created_at=F.max,
        closed_at=F.max,
        reopened_at=F.max,
        transactions=F.sum,
    )
    account_existed = F.col("status_at") >= F.col("created_at")
    status = (
        F.when(account_existed.isNull(), "unknown")
        .when(~account_existed, "not_created")
        .when(is_open(F.col("closed_at"), F.col("reopened_at")), "open")
        .otherwise("closed")
    )
    return joined.select(
        "request_id",
        "account_id",
        "status_at",
        status.alias("status"),
        F.when(account_existed, F.col("closed_at")).alias("last_closed_at"),
        F.when(account_existed, F.col("reopened_at")).alias("last_reopened_at"),
        F.when(account_existed, zero_if_null("transactions")).alias(
            "transactions_before"
        ),
    )


def _counts_between_requests(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Sum each account's transactions up to the start of each requested day, since the previous one.

    This pre-aggregates the largest source to at most one row per request before the as-of join.
    """
    requested_days = requests.dropna(subset=["account_id", "status_at"]).select(
        "account_id", utc_date("status_at").alias("day"), F.lit(True).alias("is_asked")
    )
    daily_counts = aggregate_high_cardinality(
        union_by_name([get_dated_counts(transactions), requested_days]),
        ["account_id", "day"],
        together=["account_id"],
        transactions=(F.sum, F.col("transactions")),
        is_asked=(F.max, F.col("is_asked")),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    prior_total = F.sum("transactions").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_counts.withColumn("earlier", zero_if_null(prior_total))
        .where("is_asked")
        .select(
            "account_id",
            utc_midnight("day").alias("status_at"),
            (F.col("earlier") - F.lag("earlier", 1, 0).over(account_window)).alias(
                "transactions"
            ),
        )
    )
