"""Ingest valid feed messages into one typed table per source, and quarantine invalid ones."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feed.messages import (
    ACCEPTED,
    EVENT_COLUMNS,
    deduplicate_messages,
    validate_messages,
)
from daybook.operators.concurrency import parallel_map
from daybook.operators.frames import union_by_name
from daybook.sources.schemas import CLOSED, CREATED, REOPENED, TRANSACTIONS
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table

QUARANTINE = "quarantine"

# Columns stored in each table in addition to message_id and sent_at.
LANDED_COLUMNS = {
    CREATED: ("account_id", "event_at", "user_id", "account_type"),
    CLOSED: ("account_id", "event_at"),
    REOPENED: ("account_id", "event_at"),
    TRANSACTIONS: ("account_id", "event_at", "number_of_transactions"),
    QUARANTINE: ("source_name", "payload", "status"),
}

_SENT_WEEK_PARTITION_EXPR = "floor(unix_seconds(sent_at) / 604800)"


def ingest_messages(feed: DataFrame, target: str) -> None:
    """Append messages that have not been ingested yet to the tables under ``target``.

    Each append is atomic and the input is deduplicated against the stored rows, so reruns and
    restarts are idempotent. A redelivered message keeps its ``sent_at``, so only the week
    partitions present in the input are scanned for duplicates.
    """
    spark = feed.sparkSession
    tables = _get_landing_tables(spark, target)
    messages = deduplicate_messages(feed)
    if existing_tables := [table for table in tables.values() if table.exists]:
        week_partitions = existing_tables[0].partitions_of(messages)
        ingested_ids = union_by_name(
            table.read(week_partitions).select("message_id")
            for table in existing_tables
        )
        messages = messages.join(ingested_ids, "message_id", "left_anti")
    destination = F.when(F.col("status") == ACCEPTED, F.col("source_name")).otherwise(
        QUARANTINE
    )
    validated = materialize(
        validate_messages(messages).withColumns(
            {
                "destination": destination,
                "payload": F.when(F.col("status") != ACCEPTED, F.col("payload")),
            }
        )
    )

    def append_to_table(name: str) -> None:
        rows = validated.where(F.col("destination") == name)
        tables[name].append(rows.select("message_id", "sent_at", *LANDED_COLUMNS[name]))

    parallel_map(spark, append_to_table, tables, threads=len(tables))


def ingest_new_files(feed: DataFrame, target: str) -> None:
    """Run ``ingest_messages`` on the unprocessed files of ``feed``, which must be unfiltered.

    Files are fingerprinted by path, size and modification time, so a rewritten file is read
    again. Files are recorded after their messages are written, so a failure in between only
    causes a re-read. A feed without file metadata, such as a view, is read in full.
    """
    try:
        metadata = feed.metadataColumn("_metadata")
        fingerprint = F.xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        new_messages = feed.withColumn("stamp", fingerprint)
    except AnalysisException:
        ingest_messages(feed, target)
        return
    file_log = Table(feed.sparkSession, f"{target}/landed_files")
    # Safe to collect: one hash per file is smaller than Spark's own file listing. Inlining the
    # hashes as literals lets Spark prune that listing.
    if file_log.exists and (ingested_files := file_log.read().collect()):
        new_messages = new_messages.where(
            f"stamp NOT IN ({', '.join(str(row.stamp) for row in ingested_files)})"
        )
    ingest_messages(new_messages.drop("stamp"), target)
    file_log.merge(
        new_messages.select("stamp").distinct(),
        lambda fingerprints: fingerprints.distinct(),
    )


def read_landed_messages(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per message stored under ``target``, with its status and event columns."""
    tables = _get_landing_tables(spark, target)
    quarantined = tables.pop(QUARANTINE).read()
    accepted = (
        table.read().withColumns(
            {"source_name": F.lit(name), "status": F.lit(ACCEPTED)}
        )
        for name, table in tables.items()
    )
    messages = union_by_name([*accepted, quarantined])
    return messages.select("message_id", "source_name", "status", *EVENT_COLUMNS)


def _get_landing_tables(spark: SparkSession, target: str) -> dict[str, Table]:
    return {
        name: Table(spark, f"{target}/{name}", _SENT_WEEK_PARTITION_EXPR)
        for name in LANDED_COLUMNS
    }
