"""Union feed events with the staged sources so they are available before the next batch load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feed.messages import (
    ACCEPTED,
    EVENT_COLUMNS,
    deduplicate_messages,
    validate_messages,
)
from daybook.functions.times import utc_date
from daybook.sources.readers import Sources
from daybook.sources.schemas import FEED
from daybook.staging.models import STG_TRANSACTIONS, StagingModel
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize


class StagedWithFeed(StagedSources):
    """Staged sources unioned with the feed's deduplicated, accepted messages.

    A drop-in replacement for ``StagedSources`` in any job. The feed is read and validated once.
    """

    def __init__(self, sources: Sources):
        super().__init__(sources)
        messages = validate_messages(deduplicate_messages(sources[FEED]))
        accepted = messages.where(F.col("status") == ACCEPTED)
        self._events = materialize(accepted.select("source_name", *EVENT_COLUMNS))

    def rows(self, model: StagingModel) -> DataFrame:
        """Return a staging model's source rows unioned with the feed events for that source."""
        event_time = (
            utc_date("event_at") if model is STG_TRANSACTIONS else F.col("event_at")
        )
        source_events = self._events.where(F.col("source_name") == model.source)
        events = source_events.withColumn(model.time, event_time)
        typed_source = events.select(
            *(F.col(c.name).alias(c.raw) for c in model.conversions)
        )
        return super().rows(model).unionByName(model.stage(typed_source))
