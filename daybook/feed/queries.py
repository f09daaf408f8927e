"""Job entry points for the message feed in a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from daybook.feed.landing import ingest_new_files, read_landed_messages
from daybook.feed.merging import StagedWithFeed
from daybook.feed.messages import profile_payload_fields
from daybook.marts.dimensions import build_account_dimension
from daybook.sources.readers import folder_sources
from daybook.sources.schemas import FEED
from daybook.storage.scratch import new_scratch_dir


def ingest_account_feed(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Ingest valid messages exactly once, quarantine the rest and return each message's status."""
    target = target or new_scratch_dir(spark)
    ingest_new_files(folder_sources(spark, source_dir)[FEED], target)
    return read_landed_messages(spark, target)


def feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each source's fields, JSON types and first-seen times to detect schema drift."""
    return profile_payload_fields(folder_sources(spark, source_dir)[FEED])


def dim_accounts_with_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the exact account dimension, including feed events not yet in a batch load."""
    return build_account_dimension(
        StagedWithFeed(folder_sources(spark, source_dir)), exact=True
    )
