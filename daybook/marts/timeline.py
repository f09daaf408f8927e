"""Account history as date spans of unchanged state: the compact form of the daily fact table.

An account's fact row changes only when the account is created, closed or reopened, when it has
transactions, or when a transaction leaves the rolling window. The timeline has one row for each of
those days. Events are sorted once per account and never joined to the calendar or to each other.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.rules import is_open, join_fanout_factor
from daybook.marts.rules import FactRules
from daybook.operators.frames import union_by_name
from daybook.staging.daily import aggregate_daily_lifecycle, daily_totals
from daybook.staging.staged import StagedSources


def build_account_timeline(
    staged: StagedSources,
    rules: FactRules,
    counts: DataFrame | None = None,
    window_lengths: Collection[int] = (),
) -> DataFrame:
    """Build contiguous, non-overlapping spans that cover each registered account's days.

    Under the classic rules, an account with no days in the calendar gets one span with null dates.

    ``account_last_closed_at``, ``account_last_reopened_at``, ``is_account_open`` and the classic
    fan-out factor ``inflation`` apply to the whole span. ``transactions`` is the raw sum of
    ``counts`` (rows from ``get_dated_counts``) on the span's first day. For each length in
    ``window_lengths``, a new span also starts that many days after every count.
    """
    last_day = F.lit(rules.last_day)
    change_points = _collect_event_days(staged, rules, counts).repartition("account_id")
    if window_lengths:
        change_points = _add_window_expiry_points(change_points, window_lengths)

    # The row with the count sorts last within its day, and only the last row gets a non-empty span.
    account_window = Window.partitionBy("account_id").orderBy("day", "transactions")
    cumulative_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = change_points.where(F.isnull("day") | (F.col("day") <= last_day)).select(
        "account_id",
        "day",
        F.coalesce(F.lead("day").over(account_window), F.date_add(last_day, 1)).alias(
            "valid_to"
        ),
        "transactions",
        *(
            F.max(name).over(cumulative_window).alias(name)
            for name in ("entered", "closed_at", "reopened_at")
        ),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("closures", "reopens")
        ),
    )
    return spans.where("day IS NULL OR entered AND day < valid_to").select(
        "account_id",
        F.col("day").alias("valid_from"),
        "valid_to",
        F.col("closed_at").alias("account_last_closed_at"),
        F.col("reopened_at").alias("account_last_reopened_at"),
        is_open(F.col("closed_at"), F.col("reopened_at")).alias("is_account_open"),
        join_fanout_factor(F.col("closures"), F.col("reopens")).alias("inflation"),
        "transactions",
    )


def _collect_event_days(
    staged: StagedSources, rules: FactRules, counts: DataFrame | None
) -> DataFrame:
    """Union each account's first calendar day, flagged as ``entered``, with its event days."""
    first_day = rules.first_day()
    account_starts = staged.accounts.select(
        "account_id",
        first_day.alias("day"),
        first_day.isNotNull().alias("entered"),
        F.lit(None).cast("bigint").alias("transactions"),
    )
    if rules.exact:
        account_starts = account_starts.where("entered")
    lifecycle_events = aggregate_daily_lifecycle(staged.closed, staged.reopened)
    return union_by_name(
        [
            account_starts,
            lifecycle_events,
            *([] if counts is None else [daily_totals(counts)]),
        ]
    )


def _add_window_expiry_points(
    change_points: DataFrame, window_lengths: Collection[int]
) -> DataFrame:
    """Add a change point with null ``transactions`` on each day a count leaves a rolling window."""
    delay = F.col("delay")
    delays = F.when(F.isnull("transactions"), F.lit([0])).otherwise(
        F.lit([0, *window_lengths])
    )
    return change_points.withColumn("delay", F.explode(delays)).withColumns(
        {
            "day": F.date_add("day", delay),
            "transactions": F.when(delay == 0, F.col("transactions")),
        }
    )
