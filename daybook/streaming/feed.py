"""Hourly health metrics for the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.feed.messages import ACCEPTED, validate_messages
from daybook.functions.times import as_timestamp, utc_hour
from daybook.operators.frames import union_by_name
from daybook.sources.readers import Sources
from daybook.sources.schemas import FEED
from daybook.streaming.sinks import StreamTarget, increment_idempotently

FEED_HEALTH = "feed_health"


def start_feed_health(streams: Sources, target: StreamTarget) -> list[StreamingQuery]:
    """Maintain hourly counts of deliveries, distinct messages and rejected messages.

    A message is new if all its deliveries so far arrived in one micro-batch. Unlike
    ``dropDuplicates``, this check is an aggregation, so bursts of redeliveries are combined
    map-side before the shuffle. Validation runs first, so no payload is shuffled or kept in state.
    """
    feed_df = streams[FEED]
    deliveries_df = feed_df.withColumn(
        "hour_start", utc_hour(as_timestamp(feed_df, "sent_at"))
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    new_messages_df = (
        validate_messages(deliveries_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "message_id",
            "hour_start",
            (F.col("status") != ACCEPTED).alias("is_rejected"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("hour_start").agg(
            F.count_if(F.isnull("is_new")).alias("deliveries"),
            F.count("is_new").alias("messages"),
            F.count_if("is_rejected").alias("rejected"),
        )
        increment_idempotently(
            target.table(FEED_HEALTH), increments_df, ["hour_start"], batch_id
        )

    combined_df = union_by_name([new_messages_df, deliveries_df.select("hour_start")])
    return [target.each_batch(combined_df, FEED_HEALTH, process_batch)]


def with_alert_flag(hourly_df: DataFrame, alert_percent: int = 5) -> DataFrame:
    """Flag the hours in which the message rejection rate exceeds ``alert_percent``."""
    return hourly_df.withColumn(
        "is_alert", F.col("rejected") * 100 > F.col("messages") * alert_percent
    )
