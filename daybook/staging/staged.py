"""Container for the staged tables, used as the input to most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.readers import Sources, folder_sources
from daybook.staging.models import (
    STG_CLOSED,
    STG_CREATED,
    STG_REOPENED,
    STG_TRANSACTIONS,
    StagingModel,
)
from daybook.staging.register import deduplicate_accounts


class StagedSources:
    """Lazy staged views of the sources. Each table is loaded only when accessed."""

    def __init__(self, sources: Sources):
        self.sources = sources

    def rows(self, model: StagingModel) -> DataFrame:
        """Apply a staging model to its source table."""
        return model.stage(self.sources[model.source])

    @cached_property
    def created(self) -> DataFrame:
        """``account_id, user_id, account_type, created_at``, one row per source row."""
        return self.rows(STG_CREATED)

    @cached_property
    def closed(self) -> DataFrame:
        """``account_id, closed_at``, deduplicated on the raw columns."""
        return self.rows(STG_CLOSED)

    @cached_property
    def reopened(self) -> DataFrame:
        """``account_id, reopened_at``, one row per source row."""
        return self.rows(STG_REOPENED)

    @cached_property
    def transactions(self) -> DataFrame:
        """``account_transaction_id, account_id, number_of_transactions, transaction_date``."""
        return self.rows(STG_TRANSACTIONS)

    @cached_property
    def accounts(self) -> DataFrame:
        """``account_id, user_id, account_type, created_at``, one row per account."""
        return deduplicate_accounts(self.created).drop("creation_rows")


def stage_folder(spark: SparkSession, source_dir: str) -> StagedSources:
    """Return staged views of the Parquet sources in a directory."""
    return StagedSources(folder_sources(spark, source_dir))
