"""Refresh the fact table incrementally: append new days and restate history for late rows."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import add_skipping_nulls
from daybook.functions.times import utc_date
from daybook.incremental.loads import LoadWindow, prepare_incremental_batch
from daybook.marts.fact import (
    DAILY_COUNT,
    FACT_KEY,
    CUMULATIVE_COUNT,
    expand_fact_spans,
    build_fact_spans,
    snapshot_fact,
)
from daybook.marts.rules import FactRules
from daybook.marts.stored import read_date_range, read_fact_rules
from daybook.operators.changes import (
    added_rows,
    get_updated_or_deleted_keys,
    compute_net_changes,
)
from daybook.operators.frames import union_by_name, null_safe_anti_join
from daybook.operators.skew import flag_candidates, split_candidates
from daybook.operators.spans import clip_spans
from daybook.sources.readers import Sources
from daybook.staging.daily import daily_totals, get_dated_counts
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table


def initialize_fact(
    table: Table, sources: Sources, rules: FactRules, load: LoadWindow = LoadWindow()
) -> None:
    """Run a full build of the fact table from a load and record which rows were ingested."""
    batch = prepare_incremental_batch(sources, load, table, afresh=True)
    table.replace(
        snapshot_fact(StagedSources(batch.known), rules), rules.to_notes() | batch.notes
    )


def refresh_fact(
    table: Table, sources: Sources, as_of: date, load: LoadWindow = LoadWindow()
) -> DataFrame:
    """Ingest a load, advance the fact table to ``as_of`` and return net changes by ``change_type``.

    Only accounts with late-arriving rows are recomputed, starting from the earliest affected day.
    For all other accounts, new days are derived from recent counts and the stored running total.
    Data and progress are committed atomically, so an interrupted refresh is safe to retry.
    """
    old_rules = read_fact_rules(table)
    if as_of < old_rules.as_of:
        raise ValueError(
            f"the fact is at {old_rules.as_of} and cannot go back to {as_of}"
        )
    rules = replace(old_rules, as_of=as_of)
    batch = prepare_incremental_batch(sources, load, table)
    if batch.is_empty and rules == old_rules:
        empty_df = table.read(partitions=())
        return compute_net_changes(empty_df, empty_df, FACT_KEY)

    all_staged = StagedSources(batch.known)
    restated_accounts = materialize(
        _find_restated_accounts(StagedSources(batch.new), all_staged, old_rules)
    )
    # Recomputing the old rows of a few accounts is much cheaper than scanning the dense table.
    old_spans = _build_partial_spans(
        StagedSources(batch.earlier), old_rules, restated_accounts, old_rules.last_day
    )
    new_spans = _build_incremental_spans(table, all_staged, rules, restated_accounts)
    first_day = F.coalesce("from_day", F.date_add(F.lit(old_rules.last_day), 1))
    old_rows = expand_fact_spans(
        clip_spans(old_spans, first_day, F.lit(old_rules.last_day), [DAILY_COUNT])
    )
    new_rows = expand_fact_spans(
        clip_spans(new_spans, first_day, F.lit(rules.last_day), [DAILY_COUNT])
    )
    changes = compute_net_changes(old_rows, new_rows, FACT_KEY)
    return _merge_changes(table, materialize(changes), rules.to_notes() | batch.notes)


def _find_restated_accounts(
    new_staged: StagedSources, all_staged: StagedSources, old_rules: FactRules
) -> DataFrame:
    """Find accounts whose history the new rows may change, with the earliest affected ``from_day``."""
    accounts_with_new_creations = all_staged.accounts.join(
        new_staged.accounts, "account_id", "left_semi"
    )
    affected_days = union_by_name(
        [
            accounts_with_new_creations.select(
                "account_id", old_rules.first_day().alias("day")
            ),
            new_staged.closed.select("account_id", utc_date("closed_at").alias("day")),
            new_staged.reopened.select(
                "account_id", utc_date("reopened_at").alias("day")
            ),
            get_dated_counts(new_staged.transactions),
        ]
    )
    return (
        affected_days.groupBy("account_id")
        .agg(F.min("day").alias("from_day"))
        .where(F.col("from_day") <= F.lit(old_rules.last_day))
        .withColumn("from_day", F.greatest("from_day", F.lit(old_rules.start)))
    )


def _build_partial_spans(
    staged: StagedSources,
    rules: FactRules,
    restated_accounts: DataFrame,
    cutoff_day: date,
) -> DataFrame:
    """Build fact spans from counts after ``cutoff_day``, plus all counts of restated accounts."""
    is_recent = F.col("day") > F.lit(cutoff_day)
    all_counts = get_dated_counts(staged.transactions, last=rules.last_day)
    flagged_counts = flag_candidates(
        all_counts, restated_accounts, "account_id", "is_candidate"
    )
    required_counts = (
        daily_totals(flagged_counts.where(is_recent | F.col("is_candidate")))
        .join(restated_accounts, "account_id", "left")
        .where(is_recent | F.isnotnull("from_day"))
    )
    return build_fact_spans(staged, rules, required_counts).join(
        restated_accounts, "account_id", "left"
    )


def _build_incremental_spans(
    table: Table, staged: StagedSources, rules: FactRules, restated_accounts: DataFrame
) -> DataFrame:
    """Run ``_build_partial_spans`` and carry forward stored totals for non-restated accounts."""
    cutoff_day = read_fact_rules(table).last_span_start - timedelta(days=1)
    stored_totals = read_date_range(table, cutoff_day, cutoff_day).select(
        "account_id", F.col(CUMULATIVE_COUNT).alias("settled_total")
    )
    opening_total = F.when(F.isnull("from_day"), F.col("settled_total"))
    return (
        _build_partial_spans(staged, rules, restated_accounts, cutoff_day)
        .join(stored_totals, "account_id", "left")
        .withColumn(
            CUMULATIVE_COUNT, add_skipping_nulls(F.col(CUMULATIVE_COUNT), opening_total)
        )
    )


def _merge_changes(table: Table, changes: DataFrame, metadata: dict) -> DataFrame:
    """Merge the changes into the table and return them.

    Inserts are appended. Partitions with updates or deletes are rewritten without the stale rows.
    Only rows of changed accounts go through the anti join; the rest bypass it.
    """
    stale_keys = get_updated_or_deleted_keys(changes, FACT_KEY)
    affected_partitions = table.partitions_of(stale_keys)
    candidate_df, unaffected_df = split_candidates(
        table.read(affected_partitions), stale_keys, ["account_id"]
    )
    merged_df = union_by_name(
        [
            unaffected_df,
            null_safe_anti_join(candidate_df, stale_keys, FACT_KEY),
            added_rows(changes),
        ]
    )
    table.replace_partitions(merged_df, affected_partitions, metadata)
    return changes
