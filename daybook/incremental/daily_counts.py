"""Maintain transaction counts at their declared grain of one row per account and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.incremental.loads import LoadWindow, prepare_incremental_batch
from daybook.operators.concurrency import parallel_map
from daybook.sources.readers import Sources, loaded_at
from daybook.sources.schemas import TRANSACTIONS
from daybook.staging.models import STG_TRANSACTIONS
from daybook.storage.scratch import Workspace
from daybook.storage.tables import Table, month_partition_expr

_KEY_COLUMNS = ["account_id", "transaction_date"]


class StoredDailyCounts:
    """The ``daily_counts`` table and its quarantine, ``daily_counts_set_aside``, under ``target``.

    Each table tracks its own progress, so a load interrupted between the two writes is completed
    by the next call.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.counts = Table(
            spark, f"{target}/daily_counts", month_partition_expr("transaction_date")
        )
        self.set_aside = Table(spark, f"{target}/daily_counts_set_aside")

    def merge(self, sources: Sources, load: LoadWindow = LoadWindow()) -> None:
        """Merge a load into the affected month partitions and quarantine null-key rows as is."""
        writers = {self.counts: self._add, self.set_aside: self._set_aside}

        def update_table(table: Table) -> None:
            batch = prepare_incremental_batch(sources, load, table, [TRANSACTIONS])
            if not (batch.is_empty and table.exists):
                writers[table](batch.new[TRANSACTIONS], batch.notes)

        parallel_map(self.counts.spark, update_table, writers)

    def _set_aside(self, raw_df: DataFrame, metadata: dict) -> None:
        staged_columns = STG_TRANSACTIONS.columns(raw_df)
        has_null_key = (
            staged_columns["account_id"].isNull()
            | staged_columns["transaction_date"].isNull()
        )
        self.set_aside.append(raw_df.where(has_null_key), metadata)

    def _add(self, raw_df: DataFrame, metadata: dict) -> None:
        staged_df = STG_TRANSACTIONS.convert(
            raw_df,
            F.lit(1).alias("source_rows"),
            loaded_at(raw_df).alias("last_loaded_at"),
        )
        valid_df = staged_df.dropna(subset=_KEY_COLUMNS).drop(
            STG_TRANSACTIONS.surrogate_key
        )
        with Workspace(raw_df.sparkSession) as workspace:
            self.counts.merge(
                workspace.store(valid_df),
                _aggregate_daily_counts,
                metadata,
                _KEY_COLUMNS,
            )


def _aggregate_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY_COLUMNS).agg(
        F.sum("number_of_transactions").alias("number_of_transactions"),
        F.sum("source_rows").alias("source_rows"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
