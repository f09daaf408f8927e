"""Streaming metrics and alerts computed from transaction counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.numbers import zero_if_null, total
from daybook.operators.day_sets import count_by_day, extend_days, pack_days
from daybook.operators.skew import split_candidates
from daybook.sources.readers import Sources
from daybook.sources.schemas import TRANSACTIONS
from daybook.staging.daily import get_positive_counts
from daybook.staging.models import STG_TRANSACTIONS
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table
from daybook.streaming.sinks import StreamTarget, increment_idempotently

DAILY_TOTALS = "daily_totals"
ACTIVE_COUNTS = "active_counts"
ACTIVE_DAYS = "active_days"
INACTIVITY_ALERTS = "inactivity_alerts"


def start_daily_totals(
    streams: Sources, accounts: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Maintain totals per day and account type, grouping unknown accounts under a null type.

    Each micro-batch is pre-aggregated by account and day before the join to ``accounts``, which a
    stream-static join could not do. This prevents a pooled account from skewing one task.
    """
    account_types_df = materialize(accounts.select("account_id", "account_type"))
    keys = ["transaction_date", "account_type"]
    metrics = {
        "source_rows": F.count("*"),
        "missing_counts": F.count_if(F.isnull("number_of_transactions")),
        "transactions": total("number_of_transactions"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            batch_df.where(F.isnotnull("transaction_date"))
            .groupBy("account_id", "transaction_date")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .join(account_types_df, "account_id", "left")
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        increment_idempotently(
            target.table(DAILY_TOTALS), increments_df, keys, batch_id
        )

    transactions_df = STG_TRANSACTIONS.convert(streams[TRANSACTIONS]).drop(
        "account_transaction_id"
    )
    return [target.each_batch(transactions_df, DAILY_TOTALS, process_batch)]


def start_active_counts(
    streams: Sources, accounts: DataFrame, target: StreamTarget, span_days: int = 7
) -> list[StreamingQuery]:
    """Maintain exact counts of active accounts and users over a rolling ``span_days`` window.

    The state table holds bitmaps of the days on which each account and user is already counted.
    A micro-batch increments the counts only for days not yet set in those bitmaps.
    """
    account_users_df = materialize(accounts.select("account_id", "user_id"))
    metric_id_cols = {"active_accounts": "account_id", "active_users": "user_id"}
    keys = ["figure", "member", "block"]

    def merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
        return bitmaps_df.groupBy(*keys).agg(F.bit_or("days").alias("days"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        member_days_df = (
            pack_days(batch_df, ["account_id"])
            .join(account_users_df, "account_id")
            .select(
                "block",
                "days",
                *(F.col(id_col).alias(name) for name, id_col in metric_id_cols.items())
            )
            .unpivot(["block", "days"], list(metric_id_cols), "figure", "member")
            .where(F.isnotnull("member"))
        )
        incoming_df = materialize(
            extend_days(member_days_df, ["figure", "member"], {"days": span_days})
        )
        state_table = target.table(ACTIVE_DAYS, "block")
        new_days_df = _exclude_stored_days(incoming_df, state_table, keys).withColumns(
            {
                name: F.when(F.col("figure") == name, F.col("days")).otherwise(0)
                for name in metric_id_cols
            }
        )
        increments_df = count_by_day(
            new_days_df, list(metric_id_cols)
        ).withColumnRenamed("day", "date_day")
        # Commit counts first: a replay skips them by batch ID, and the bitmap merge is idempotent.
        increment_idempotently(
            target.table(ACTIVE_COUNTS), increments_df, ["date_day"], batch_id
        )
        state_table.merge(incoming_df, merge_bitmaps, keys=keys)

    activity_df = get_positive_counts(
        STG_TRANSACTIONS.convert(streams[TRANSACTIONS])
    ).select("account_id", "day")
    return [target.each_batch(activity_df, ACTIVE_COUNTS, process_batch)]


def _exclude_stored_days(
    incoming_df: DataFrame, state_table: Table, keys: list[str]
) -> DataFrame:
    """Clear the days in the incoming bitmaps that are already set in the state table."""
    if not state_table.exists:
        return incoming_df
    candidates_df, _ = split_candidates(
        state_table.read(state_table.partitions_of(incoming_df)), incoming_df, keys
    )
    known_days_df = candidates_df.withColumnRenamed("days", "known_days")
    new_days = F.col("days").bitwiseAND(F.bitwise_not(zero_if_null("known_days")))
    return incoming_df.join(known_days_df, keys, "left").withColumn("days", new_days)


def start_silences(
    streams: Sources, target: StreamTarget, silent_days: int = 30
) -> list[StreamingQuery]:
    """Maintain an inactivity alert for each active day with no more activity in ``silent_days``.

    An account's state is its set of active days, bounded at one entry per date. When it changes,
    all the account's alerts are replaced, so late data can update or retract one. The alert after
    its latest activity is stored in advance and becomes due without further input; see
    ``get_alerts_as_of``.
    """
    active_days = F.col("used_days")
    next_active_days = F.slice(active_days, 2, F.size(active_days))
    gaps = F.arrays_zip(
        active_days.alias("last_used_date"), next_active_days.alias("resumed_date")
    )
    alert_date = F.date_add("last_used_date", silent_days)
    resumed_date = F.col("resumed_date")
    alerts_df = (
        get_positive_counts(STG_TRANSACTIONS.convert(streams[TRANSACTIONS]))
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_set("day")).alias("used_days"))
        .select("account_id", F.inline(gaps))
        .where(resumed_date.isNull() | (resumed_date > alert_date))
        .select(
            "account_id", "last_used_date", alert_date.alias("alert_date"), resumed_date
        )
    )
    return [target.upsert(alerts_df, INACTIVITY_ALERTS, ["account_id"])]


def get_alerts_as_of(alerts_df: DataFrame, as_of: date) -> DataFrame:
    """Return the alerts due on or before ``as_of``, setting any later ``resumed_date`` to null."""
    resumed_date = F.col("resumed_date")
    return alerts_df.where(F.col("alert_date") <= F.lit(as_of)).withColumn(
        "resumed_date", F.when(resumed_date <= F.lit(as_of), resumed_date)
    )
