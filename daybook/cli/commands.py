"""CLI command handlers. Each handler returns True on success."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from daybook.catalogue import discover_queries
from daybook.incremental.backfill import backfill_date_range
from daybook.incremental.daily_counts import StoredDailyCounts
from daybook.incremental.loads import LoadWindow, get_ingested_rows
from daybook.incremental.refresh import refresh_fact
from daybook.incremental.upsert import StoredAccountDimension
from daybook.marts.rules import FactRules
from daybook.marts.stored import read_fact_rules
from daybook.plans.build import BuildRun
from daybook.plans.models import DIM_ACCOUNTS, DIM_USERS, FACT, WIDE
from daybook.plans.warehouse import Warehouse
from daybook.quality.declared import DECLARED_TESTS
from daybook.quality.reports import run_tests
from daybook.sources.readers import (
    StoredSources,
    catalog_sources,
    folder_sources,
    stream_sources,
)
from daybook.staging.staged import StagedSources, stage_folder
from daybook.storage.tables import Table
from daybook.streaming import activity, feed, lifecycle
from daybook.streaming.sinks import StreamTarget, await_all

_STREAMS_WITH_ACCOUNT_LOOKUP = {
    "daily-totals": activity.start_daily_totals,
    "active-counts": activity.start_active_counts,
}
STREAMS = {
    "closures": lifecycle.start_closure_dedup,
    "quick-reopens": lifecycle.start_quick_reopens,
    "account-states": lifecycle.start_account_states,
    "inactivity-alerts": activity.start_silences,
    "feed-health": feed.start_feed_health,
    **_STREAMS_WITH_ACCOUNT_LOOKUP,
}


def build(spark: SparkSession, args: Namespace) -> bool:
    """Build the warehouse's models from the raw sources."""
    outcomes = BuildRun(
        _warehouse_from_args(spark, args),
        _sources_from_args(spark, args),
        FactRules(args.as_of, args.start, args.exact, args.rolling_days),
        gated=args.gated,
        retries=args.retries,
        threads=args.threads,
        run_id=args.run_id,
    ).run(args.select)
    for outcome in outcomes:
        print(f"{outcome.model:28}{outcome.status}")
    return all(outcome.succeeded for outcome in outcomes)


def test(spark: SparkSession, args: Namespace) -> bool:
    """Run the declared data tests on the published models."""
    warehouse = _warehouse_from_args(spark, args)
    warehouse.attach(_sources_from_args(spark, args))
    tests_by_model = {model: DECLARED_TESTS[model] for model in args.select}
    report = run_tests(spark, warehouse.read, tests_by_model)
    report.show(sum(map(len, tests_by_model.values())), truncate=False)
    return report.where("NOT passed").isEmpty()


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Incrementally refresh the fact table, then rebuild the dimensions and wide table to match."""
    warehouse = _warehouse_from_args(spark, args)
    sources = _sources_from_args(spark, args)
    fact = warehouse.table(FACT)
    changes = refresh_fact(fact, sources, args.as_of, _load_window_from_args(args))
    warehouse.publish_table(FACT)
    changes.groupBy("change_type").count().show()
    build_run = BuildRun(
        warehouse, get_ingested_rows(sources, fact), read_fact_rules(fact)
    )
    return all(
        outcome.succeeded for outcome in build_run.run([DIM_ACCOUNTS, DIM_USERS, WIDE])
    )


def backfill(spark: SparkSession, args: Namespace) -> bool:
    """Recompute a date range of the stored wide table."""
    warehouse = _warehouse_from_args(spark, args)
    staged = StagedSources(_sources_from_args(spark, args))
    backfill_date_range(
        warehouse.table(WIDE), staged, args.as_of, args.first_day, args.last_day
    )
    warehouse.publish_table(WIDE)
    return True


def upsert(spark: SparkSession, args: Namespace) -> bool:
    """Upsert newly loaded rows into the current-state account dimension."""
    StoredAccountDimension(spark, args.target).upsert(
        _sources_from_args(spark, args), _load_window_from_args(args)
    )
    return True


def merge_counts(spark: SparkSession, args: Namespace) -> bool:
    """Merge newly loaded counts into the daily counts table (one row per account and day)."""
    StoredDailyCounts(spark, args.target).merge(
        _sources_from_args(spark, args), _load_window_from_args(args)
    )
    return True


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job, resuming from its last checkpoint."""
    inputs = [stream_sources(spark, args.sources)]
    if args.job in _STREAMS_WITH_ACCOUNT_LOOKUP:
        inputs.append(stage_folder(spark, args.sources).accounts)
    await_all(
        STREAMS[args.job](*inputs, StreamTarget(spark, args.target, args.interval))
    )
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in query and show its first rows or write the full result."""
    result = args.job(
        spark, args.sources, **{name: getattr(args, name) for name in args.keywords}
    )
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=40)
    return True


def superseded(spark: SparkSession, args: Namespace) -> bool:
    """List the folders that a table's current version does not reference. Deletes nothing."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)
    return True


def list_queries(_spark: None, _args: Namespace) -> bool:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:36}{summary(query_fn)}")
    return True


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _sources_from_args(spark: SparkSession, args: Namespace) -> StoredSources:
    if args.source_schema:
        return catalog_sources(spark, args.source_schema)
    return folder_sources(spark, args.sources)


def _warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.target, args.schema, dict(args.custom_schema), dict(args.alias)
    )


def _load_window_from_args(args: Namespace) -> LoadWindow:
    return LoadWindow(args.loaded_since, args.loaded_before)
