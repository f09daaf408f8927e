"""Incremental job entry points that replay a source directory's loads in arrival order.

Each job runs an initial load from the rows loaded before a cut-off, unless ``target`` already
has one, and then ingests the rest. Routine runs call the underlying functions directly or use
the ``refresh``, ``backfill``, ``upsert`` and ``merge-counts`` CLI commands.
"""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from daybook.incremental.backfill import backfill_date_range, compute_control_totals
from daybook.incremental.daily_counts import StoredDailyCounts
from daybook.incremental.loads import LoadWindow
from daybook.incremental.refresh import refresh_fact, initialize_fact
from daybook.incremental.restatement import restated_active_accounts
from daybook.incremental.upsert import StoredAccountDimension
from daybook.marts.rules import FactRules
from daybook.marts.stored import day_partition_expr
from daybook.marts.wide import wide_table
from daybook.settings import AS_OF
from daybook.sources.readers import folder_sources
from daybook.sources.schemas import TRANSACTIONS
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import new_scratch_dir
from daybook.storage.tables import resolve_table


def snapshot_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    first_as_of: date = date(2024, 6, 23),
    cut_off: datetime = datetime(2024, 6, 24),
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Incrementally refresh the fact table to ``as_of`` and return the changed rows."""
    sources = folder_sources(spark, source_dir)
    initial_rules = FactRules(first_as_of)
    table = resolve_table(
        spark, target, "fct_accounts_snapshot_day", day_partition_expr(initial_rules)
    )
    if not table.exists:
        initialize_fact(table, sources, initial_rules, LoadWindow(before=cut_off))
    return refresh_fact(table, sources, as_of)


def snapshot_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    cut_off: datetime = datetime(2024, 3, 1),
    first_day: date = date(2024, 2, 20),
    last_day: date = date(2024, 3, 10),
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Backfill the wide table around a load outage and return its daily control totals."""
    sources = folder_sources(spark, source_dir)
    initial_rules = FactRules(cut_off.date())
    table = resolve_table(
        spark, target, "accounts_daily", day_partition_expr(initial_rules)
    )
    if not table.exists:
        initial_sources = StagedSources(
            sources.where(LoadWindow(before=cut_off).includes)
        )
        table.replace(
            wide_table(initial_sources, initial_rules), initial_rules.to_notes()
        )
    backfill_date_range(table, StagedSources(sources), as_of, first_day, last_day)
    return compute_control_totals(table.read())


def dim_accounts_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    cut_off: datetime = datetime(2024, 6, 1),
    target: str | None = None,
) -> DataFrame:
    """Upsert new events into the account dimension and return it with each row's change type."""
    sources = folder_sources(spark, source_dir)
    dimension = StoredAccountDimension(spark, target or new_scratch_dir(spark))
    dimension.upsert(sources, LoadWindow(before=cut_off))
    dimension.upsert(sources)
    return dimension.read()


def merge_daily_counts(
    spark: SparkSession,
    source_dir: str,
    *,
    cut_offs: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 3, 1)),
    target: str | None = None,
) -> DataFrame:
    """Incrementally merge partial and late-arriving counts into one row per account and day."""
    sources = folder_sources(spark, source_dir)
    daily_counts = StoredDailyCounts(spark, target or new_scratch_dir(spark))
    for since, before in pairwise([None, *cut_offs, None]):
        daily_counts.merge(sources, LoadWindow(since, before))
    return daily_counts.counts.read()


def active_accounts_restatement(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare seven-day active accounts as first reported and as restated by late-arriving rows."""
    return restated_active_accounts(
        folder_sources(spark, source_dir)[TRANSACTIONS], as_of
    )
