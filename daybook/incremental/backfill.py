"""Backfill a date range of the stored wide table, for example after a load outage."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import total
from daybook.marts.fact import (
    IS_ACTIVE,
    DAILY_COUNT,
    IS_OPEN,
    CUMULATIVE_COUNT,
    build_fact_spans,
)
from daybook.marts.stored import partitions_between, read_fact_rules
from daybook.marts.wide import wide_table
from daybook.operators.spans import clip_spans
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources
from daybook.storage.tables import Table


def backfill_date_range(
    table: Table, staged: StagedSources, as_of: date, start_date: date, end_date: date
) -> None:
    """Recompute ``start_date`` through ``end_date`` to match a full build at ``as_of``.

    Rows outside the range are left unchanged, even if stale. Only dates in the range are
    generated, and only the partitions that contain them are overwritten.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first day, {start_date}, is after the last day, {end_date}"
        )
    rules = replace(read_fact_rules(table), as_of=as_of)
    spans = build_fact_spans(
        staged, rules, get_dated_counts(staged.transactions, last=end_date)
    )
    clipped_spans = clip_spans(
        spans.dropna(subset=["valid_from"]),
        F.lit(start_date),
        F.lit(end_date),
        [DAILY_COUNT],
    )
    partitions = partitions_between(table, start_date, end_date)
    day = F.col("date_day")
    retained_df = table.read(partitions).where(
        day.isNull() | ~day.between(F.lit(start_date), F.lit(end_date))
    )
    backfilled_df = wide_table(staged, rules, clipped_spans)
    table.replace_partitions(retained_df.unionByName(backfilled_df), partitions)


def compute_control_totals(account_days: DataFrame) -> DataFrame:
    """Compute daily row counts, flag counts and transaction totals to reconcile a backfill."""
    return account_days.groupBy("date_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(IS_OPEN).alias("open_accounts"),
        F.count_if(IS_ACTIVE).alias("active_accounts"),
        total(DAILY_COUNT).alias("transactions"),
        total(CUMULATIVE_COUNT).alias("transactions_to_date"),
    )
