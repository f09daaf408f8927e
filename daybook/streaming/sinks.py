"""Exactly-once sinks and checkpoint locations for streaming jobs.

Events can arrive months late and must still be counted, so these jobs do not use watermarks.
Their state is therefore unbounded and is stored in RocksDB or in tables, never on the heap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.session import preferring
from daybook.storage.tables import Table

_BATCH_ID = "batch_id"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """A shared output directory for streaming jobs. A restarted job resumes from its checkpoint.

    With a trigger ``interval`` such as "1 minute", a job keeps running. Otherwise it processes the
    available data and stops. Upserted tables are compacted after ``compact_after`` batches.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    compact_after: int = 50

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table that micro-batches are merged into."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Start appending to a Parquet directory. Spark's file sink commits each batch once."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        return self._start(writer, name)

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the rows committed by ``append``."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str]) -> StreamingQuery:
        """Start upserting aggregation updates. Each batch replaces all existing rows for its keys.

        This is merge-on-read: a batch writes only its own rows, so write cost is independent of
        table size. Superseded rows are filtered out by ``upserted`` and dropped on compaction.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = self.table(name)
            if _is_batch_committed(table, batch_id):
                _compute_and_discard(batch_df)
            else:
                metadata = {_BATCH_ID: batch_id, "keys": list(keys)}
                table.append(
                    batch_df.withColumn(_BATCH_ID, F.lit(batch_id).cast("bigint")),
                    metadata,
                )
            if len(table.version.writes) > self.compact_after:
                table.replace(_read_latest_rows(table), table.notes)

        return self.each_batch(df, name, write_batch)

    def upserted(self, name: str) -> DataFrame:
        """Read the latest rows for each key from a table written by ``upsert``."""
        return _read_latest_rows(self.table(name)).drop(_BATCH_ID)

    def each_batch(
        self, df: DataFrame, name: str, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start calling ``write_batch(batch_df, batch_id)``. A restart may replay the last one."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(write_batch), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )
        # A query copies the session config on start, so the override can be temporary.
        with preferring(self.spark, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start()


def increment_idempotently(
    table: Table, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments to the stored totals, committing the batch ID along with them."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    if _is_batch_committed(table, batch_id):
        _compute_and_discard(increments)
    else:
        table.merge(
            increments, lambda df: df.groupBy(*keys).agg(*sums), {_BATCH_ID: batch_id}
        )


def append_idempotently(
    table: Table, df: DataFrame, batch_id: int, compact_after: int
) -> None:
    """Append a batch unless already committed, and compact to limit the number of directories."""
    if not _is_batch_committed(table, batch_id):
        table.append(df, {_BATCH_ID: batch_id})
    if len(table.version.writes) > compact_after:
        table.replace(table.read(), table.notes)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.notes.get(_BATCH_ID, -1) >= batch_id


def _compute_and_discard(replayed_df: DataFrame) -> None:
    """Write a batch to the noop sink, since Spark only commits state for evaluated batches."""
    replayed_df.write.format("noop").mode("append").save()


def _read_latest_rows(table: Table) -> DataFrame:
    df = table.read()
    if len(table.version.writes) == 1:
        return df
    latest_batch_id = F.max(_BATCH_ID).over(Window.partitionBy(*table.notes["keys"]))
    return (
        df.withColumn("_latest", latest_batch_id)
        .where(f"{_BATCH_ID} = _latest")
        .drop("_latest")
    )
