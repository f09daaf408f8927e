"""Upsert new events into the stored exact account dimension.

Every column is a min, max or sum, so stored rows can be merged with a load's aggregates without
rescanning history, regardless of the order in which events arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.rules import is_open
from daybook.incremental.loads import LoadWindow, prepare_incremental_batch
from daybook.marts.dimensions import (
    ACCOUNT_COLUMNS,
    LAST_TRANSACTION,
    TOTAL_TRANSACTIONS,
    summarize_events,
)
from daybook.marts.fact import LAST_CLOSED, LAST_REOPENED, IS_OPEN
from daybook.operators.frames import union_by_name
from daybook.operators.skew import split_candidates
from daybook.sources.readers import Sources
from daybook.staging.register import creation_rank
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table

_CREATED, _WAITING = 1, 0


class StoredAccountDimension:
    """The ``dim_accounts_current`` table under ``target``.

    Events that arrive before their account's creation event are buffered in a separate partition,
    so that they are committed atomically with the accounts.
    """

    def __init__(self, spark: SparkSession, target: str):
        partition_by = f"if(account_type IS NULL, {_WAITING}, {_CREATED})"
        self.table = Table(spark, f"{target}/dim_accounts_current", partition_by)

    def read(self) -> DataFrame:
        """Return one row per account, with its ``change_type`` from the latest load.

        The initial load is the baseline, so it marks every account as unchanged.
        """
        return self.table.read([_CREATED])

    def upsert(self, sources: Sources, load: LoadWindow = LoadWindow()) -> None:
        """Upsert the rows of a load that have not been ingested yet.

        Existing accounts that are not in the load are copied without a shuffle.
        """
        batch = prepare_incremental_batch(sources, load, self.table)
        if batch.is_empty and self.table.exists:
            return
        staged = StagedSources(batch.new)
        creations = staged.accounts.withColumnRenamed(
            "created_at", "account_created_at"
        )
        updates_df = union_by_name([creations, *summarize_events(staged)]).withColumn(
            "is_stored", F.lit(False)
        )
        if self.table.exists:
            updates_df = materialize(updates_df)
            candidate_df, unaffected_df = split_candidates(
                self.table.read(), updates_df, ["account_id"]
            )
            merged_df = _merge_account_rows(
                union_by_name(
                    [updates_df, candidate_df.withColumn("is_stored", F.lit(True))]
                )
            )
            result_df = union_by_name(
                [merged_df, unaffected_df.withColumn("change_type", F.lit("unchanged"))]
            )
        else:
            result_df = _merge_account_rows(updates_df).withColumn(
                "change_type", F.lit("unchanged")
            )
        self.table.replace(result_df, batch.notes)


def _merge_account_rows(partial_aggregates: DataFrame) -> DataFrame:
    is_created = F.isnotnull("account_type")
    attribute_cols = ("user_id", "account_type", "account_created_at")
    last_event_cols = (LAST_CLOSED, LAST_REOPENED, LAST_TRANSACTION)
    tracked_values = F.struct(*attribute_cols, *last_event_cols, TOTAL_TRANSACTIONS)
    merged_df = (
        partial_aggregates.where(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            F.min(F.when(is_created, creation_rank("account_created_at"))).alias(
                "creation"
            ),
            *(F.max(name).alias(name) for name in last_event_cols),
            F.sum(TOTAL_TRANSACTIONS).alias(TOTAL_TRANSACTIONS),
            F.max(F.when(F.col("is_stored") & is_created, tracked_values)).alias(
                "stored"
            ),
        )
        .withColumns({name: F.col("creation")[name] for name in attribute_cols})
        .withColumn(IS_OPEN, is_open(F.col(LAST_CLOSED), F.col(LAST_REOPENED)))
    )
    change_type = (
        F.when(F.isnull("stored"), "insert")
        .when(F.col("stored").eqNullSafe(tracked_values), "unchanged")
        .otherwise("update")
    )
    return merged_df.select(*ACCOUNT_COLUMNS, change_type.alias("change_type"))
