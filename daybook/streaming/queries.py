"""Predefined streaming queries over a directory of Parquet sources.

Each query processes the available files, stops, and returns its output table. Rerunning with the
same ``target`` resumes from the checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.settings import AS_OF
from daybook.sources.readers import stream_sources
from daybook.staging.staged import stage_folder
from daybook.storage.scratch import new_scratch_dir
from daybook.streaming import activity, feed, lifecycle
from daybook.streaming.sinks import StreamTarget, await_all


def stream_closure_dedup(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Emit each account closure exactly once, even if its duplicates are formatted differently."""
    sink = _create_stream_target(spark, target)
    await_all(lifecycle.start_closure_dedup(stream_sources(spark, source_dir), sink))
    return sink.appended(lifecycle.CLOSURES, lifecycle.CLOSURE_SCHEMA)


def stream_quick_reopens(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Alert when an account is reopened within a day of being closed."""
    sink = _create_stream_target(spark, target)
    await_all(lifecycle.start_quick_reopens(stream_sources(spark, source_dir), sink))
    return sink.table(lifecycle.QUICK_REOPENS).read()


def stream_account_state(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain the current state of each account, handling out-of-order events."""
    sink = _create_stream_target(spark, target)
    await_all(lifecycle.start_account_states(stream_sources(spark, source_dir), sink))
    return sink.upserted(lifecycle.ACCOUNT_STATES)


def stream_daily_totals(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain transaction totals per day and account type, including late-arriving data."""
    sink = _create_stream_target(spark, target)
    accounts = stage_folder(spark, source_dir).accounts
    await_all(
        activity.start_daily_totals(stream_sources(spark, source_dir), accounts, sink)
    )
    return sink.table(activity.DAILY_TOTALS).read()


def stream_active_users_7d(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain rolling seven-day counts of users and accounts with transactions."""
    sink = _create_stream_target(spark, target)
    accounts = stage_folder(spark, source_dir).accounts
    await_all(
        activity.start_active_counts(stream_sources(spark, source_dir), accounts, sink)
    )
    return sink.table(activity.ACTIVE_COUNTS).read()


def stream_inactivity_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None
) -> DataFrame:
    """Alert when an active account has no transactions for 30 days, and record when they resume."""
    sink = _create_stream_target(spark, target)
    await_all(activity.start_silences(stream_sources(spark, source_dir), sink))
    return activity.get_alerts_as_of(sink.upserted(activity.INACTIVITY_ALERTS), as_of)


def stream_feed_health(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Monitor the message feed per hour and alert when too many messages fail validation."""
    sink = _create_stream_target(spark, target)
    await_all(feed.start_feed_health(stream_sources(spark, source_dir), sink))
    return feed.with_alert_flag(sink.table(feed.FEED_HEALTH).read())


def _create_stream_target(spark: SparkSession, target: str | None) -> StreamTarget:
    return StreamTarget(spark, target or new_scratch_dir(spark))
