"""Entry points for staging jobs that read a directory of Parquet sources."""

import logging

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.readers import folder_sources
from daybook.staging import models
from daybook.staging.register import deduplicate_accounts, count_dropped_creations
from daybook.staging.staged import stage_folder

log = logging.getLogger(__name__)


def stg_account_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged account creations, defaulting a null account type to 'unassigned'."""
    return _session_view(spark, source_dir, models.STG_CREATED)


def stg_account_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged account closures, deduplicated on their raw columns."""
    return _session_view(spark, source_dir, models.STG_CLOSED)


def stg_account_reopened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged account reopens, including duplicates."""
    return _session_view(spark, source_dir, models.STG_REOPENED)


def stg_account_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged daily transaction counts with a surrogate key."""
    return _session_view(spark, source_dir, models.STG_TRANSACTIONS)


def account_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one record per account, taken from its earliest creation row."""
    created = stage_folder(spark, source_dir).created
    log.info("creation rows set aside: %s", count_dropped_creations(created))
    return deduplicate_accounts(created)


def _session_view(
    spark: SparkSession, source_dir: str, model: models.StagingModel
) -> DataFrame:
    """Register a model as a temporary view that reflects source changes, and return its rows."""
    query = model.view_sql(folder_sources(spark, source_dir))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model.name} AS {query}")
    return spark.table(model.name)
