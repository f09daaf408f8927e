"""Built-in data quality jobs that run on a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.marts.rules import FactRules
from daybook.quality import faults, monitoring, reconciliation, reports
from daybook.quality.screening import screen_sources
from daybook.settings import AS_OF
from daybook.sources.readers import folder_sources
from daybook.staging.staged import stage_folder
from daybook.storage.scratch import new_scratch_dir


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged key values that fail the uniqueness tests."""
    return reports.find_duplicate_values(folder_sources(spark, source_dir))


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged rows that fail the not-null tests, once per null column."""
    return reports.find_null_violations(folder_sources(spark, source_dir))


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the account types that are not in the product catalogue, with row counts."""
    return reports.find_unaccepted_values(folder_sources(spark, source_dir))


def dq_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate (account, event time) pairs in each staged event model."""
    return reports.find_duplicate_combinations(folder_sources(spark, source_dir))


def quarantine_source_rows(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail a staging test and return them with rejection reasons.

    Valid rows are written to ``<target>/kept``, which any job can use as its source directory.
    """
    sources = folder_sources(spark, source_dir)
    return screen_sources(spark, sources, target or new_scratch_dir(spark)).rejected


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column, including how many values the lenient casts turn into null."""
    return monitoring.profile_columns(folder_sources(spark, source_dir))


def source_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's daily volume and lateness, for sizing the refresh lookback window."""
    return monitoring.measure_load_lateness(folder_sources(spark, source_dir))


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize events for accounts with no creation record, which the marts silently drop."""
    return monitoring.find_orphan_accounts(folder_sources(spark, source_dir))


def lifecycle_sequence_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return close and reopen events that are invalid given the account's previous state."""
    return faults.find_invalid_transitions(stage_folder(spark, source_dir))


def transactions_outside_open_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions dated before account creation or while it was closed all day."""
    return faults.classify_transaction_days(stage_folder(spark, source_dir)).where(
        F.isnotnull("reason")
    )


def dimension_snapshot_reconciliation(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile per-account totals across the source, the account dimension and the fact table."""
    return reconciliation.reconcile_totals(
        stage_folder(spark, source_dir), FactRules(as_of)
    )


def snapshot_version_diff(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily impact of switching from the classic to the exact fact table."""
    return reconciliation.compare_fact_versions(
        stage_folder(spark, source_dir), FactRules(as_of)
    )
