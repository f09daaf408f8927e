"""Streaming jobs for account closures, reopens and current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.numbers import integer_divide
from daybook.functions.rules import is_open
from daybook.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from daybook.operators.frames import union_by_name
from daybook.operators.range_join import forward_range_join
from daybook.operators.skew import split_candidates
from daybook.sources.readers import Sources
from daybook.sources.schemas import CLOSED, CREATED, REOPENED, TRANSACTIONS
from daybook.staging.models import (
    STG_CLOSED,
    STG_CREATED,
    STG_REOPENED,
    STG_TRANSACTIONS,
)
from daybook.storage.scratch import Workspace
from daybook.streaming.sinks import StreamTarget, append_idempotently

CLOSURES = "closures"
INVALID_CLOSURES = "closures_unusable"
QUICK_REOPENS = "quick_reopens"
SEEN_EVENTS = "quick_reopen_events"
ACCOUNT_STATES = "account_states"

CLOSURE_SCHEMA = "account_id string, closed_at timestamp"


def start_closure_dedup(streams: Sources, target: StreamTarget) -> list[StreamingQuery]:
    """Append closures deduplicated on their parsed values, and quarantine invalid raw rows."""
    raw_df = streams[CLOSED]
    staged_cols = STG_CLOSED.columns(raw_df)
    invalid_df = raw_df.where(
        staged_cols["account_id"].isNull() | staged_cols["closed_at"].isNull()
    )
    return [
        target.append(_deduplicate_events(STG_CLOSED.convert(raw_df)), CLOSURES),
        target.append(invalid_df, INVALID_CLOSURES),
    ]


def start_quick_reopens(
    streams: Sources, target: StreamTarget, within_hours: int = 24
) -> list[StreamingQuery]:
    """Append an alert for each closure and reopen of one account at most ``within_hours`` apart.

    Deduplicated events are stored in a table, so arbitrarily late events still match. Each
    micro-batch is joined only to the stored events of its own accounts, using a range join that
    buckets hot keys by time.
    """
    max_gap_micros = within_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    gap_micros = F.unix_micros("reopened_at") - F.unix_micros("closed_at")

    def build_alerts(closures_df: DataFrame, reopens_df: DataFrame) -> DataFrame:
        pairs_df = forward_range_join(
            closures_df,
            reopens_df,
            "account_id",
            "closed_at",
            "reopened_at",
            max_gap_micros,
        )
        return pairs_df.withColumn(
            "seconds_closed", integer_divide(gap_micros, MICROS_PER_SECOND)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = target.table(SEEN_EVENTS)
        with Workspace(target.spark) as workspace:
            new_df = workspace.store(batch_df)
            if seen_table.exists:
                existing_df = workspace.store(
                    split_candidates(seen_table.read(), new_df, ["account_id"])[0]
                )
                alerts_df = build_alerts(new_df, new_df.union(existing_df)).union(
                    build_alerts(existing_df, new_df)
                )
            else:
                alerts_df = build_alerts(new_df, new_df)
            # Commit alerts first, so a replay never treats this batch's events as previously seen.
            append_idempotently(
                target.table(QUICK_REOPENS), alerts_df, batch_id, target.compact_after
            )
            append_idempotently(seen_table, new_df, batch_id, target.compact_after)

    event_streams = (
        STG_CLOSED.convert(streams[CLOSED]),
        STG_REOPENED.convert(streams[REOPENED]),
    )
    return [
        target.each_batch(
            union_by_name(map(_deduplicate_events, event_streams)),
            QUICK_REOPENS,
            process_batch,
        )
    ]


def start_account_states(
    streams: Sources, target: StreamTarget
) -> list[StreamingQuery]:
    """Upsert each account's current state. Its status is 'pending' until a creation event arrives.

    The state uses only min, max, count and sum aggregates, so event order does not matter.
    """
    events_df = union_by_name(
        [
            STG_CREATED.convert(streams[CREATED], F.lit(True).alias("is_created")),
            STG_CLOSED.convert(streams[CLOSED]),
            STG_REOPENED.convert(streams[REOPENED]),
            STG_TRANSACTIONS.convert(streams[TRANSACTIONS]),
        ]
    )
    status = (
        F.when(F.count("is_created") == 0, "pending")
        .when(is_open(F.max("closed_at"), F.max("reopened_at")), "open")
        .otherwise("closed")
    )
    states_df = (
        events_df.where(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            status.alias("status"),
            F.min("created_at").alias("created_at"),
            F.max("closed_at").alias("last_closed_at"),
            F.max("reopened_at").alias("last_reopened_at"),
            F.max("transaction_date").alias("last_transaction_date"),
            F.sum("number_of_transactions").alias("total_transactions"),
        )
    )
    return [target.upsert(states_df, ACCOUNT_STATES, ["account_id"])]


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop events with null fields and keep the first occurrence of each remaining event.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task. To avoid skew, rows are
    first deduplicated per input partition, which spreads a burst of redeliveries across tasks.
    """
    partition_deduped_df = (
        events.dropna().withColumn("split", F.spark_partition_id()).dropDuplicates()
    )
    return partition_deduped_df.drop("split").dropDuplicates()
