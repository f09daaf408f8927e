"""Reconcile metrics across tables that describe the same accounts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import indicator, zero_if_null, total
from daybook.marts.dimensions import TOTAL_TRANSACTIONS, summarize_accounts
from daybook.marts.fact import (
    DAILY_COUNT,
    IS_OPEN,
    ROLLING_COUNT,
    CUMULATIVE_COUNT,
    activity_measures,
    is_active,
)
from daybook.marts.rules import FactRules
from daybook.marts.timeline import build_account_timeline
from daybook.operators.frames import union_by_name
from daybook.operators.spans import expand_days, sum_spans
from daybook.staging.daily import get_dated_counts
from daybook.staging.staged import StagedSources


def reconcile_totals(staged: StagedSources, classic_rules: FactRules) -> DataFrame:
    """Compare per-account transaction totals in the source, classic dimension and classic fact.

    ``outside_total`` counts transactions that fall outside the account's date range in the fact
    table. The two ``*_excess`` columns are the overcount caused by fan-out in the classic models.
    """
    counts = get_dated_counts(staged.transactions, last=classic_rules.last_day)
    fact_totals = (
        build_account_timeline(staged, classic_rules, counts)
        .groupBy("account_id")
        .agg(
            total("transactions").alias("inside_total"),
            total(activity_measures(classic_rules)[DAILY_COUNT]).alias(
                "snapshot_total"
            ),
            F.coalesce(F.max_by(IS_OPEN, "valid_from"), F.lit(True)).alias(
                "open_in_fact"
            ),
        )
    )
    source_total = zero_if_null(TOTAL_TRANSACTIONS)
    dimension_total = source_total * F.col("inflation")
    return (
        summarize_accounts(staged)
        .join(fact_totals, "account_id")
        .select(
            "account_id",
            source_total.alias("source_total"),
            (source_total - F.col("inside_total")).alias("outside_total"),
            dimension_total.alias("dimension_total"),
            "snapshot_total",
            (dimension_total - source_total).alias("dimension_excess"),
            (F.col("snapshot_total") - F.col("inside_total")).alias("snapshot_excess"),
            (F.col(IS_OPEN) != F.col("open_in_fact")).alias("open_state_differs"),
        )
    )


def compare_fact_versions(staged: StagedSources, classic_rules: FactRules) -> DataFrame:
    """Count, per day, the rows unique to the classic or exact fact table and the rows that differ.

    Both versions are computed on a shared timeline, which gives a row-level diff without
    materializing or joining the two dense tables.
    """
    exact_rules = replace(classic_rules, exact=True)
    counts = get_dated_counts(staged.transactions, last=exact_rules.last_day)
    timeline = build_account_timeline(
        staged, exact_rules, counts, {classic_rules.span_days, exact_rules.span_days}
    )
    old, new = F.col("old"), F.col("new")
    measures_df = timeline.withColumns(
        {
            version: F.struct(*(value.alias(name) for name, value in measures.items()))
            for version, measures in (
                ("old", activity_measures(classic_rules)),
                ("new", activity_measures(exact_rules)),
            )
        }
    )
    interval_diffs = {
        "to_date_differs": indicator(
            ~old[CUMULATIVE_COUNT].eqNullSafe(new[CUMULATIVE_COUNT])
        ),
        "last_7_days_differs": indicator(
            ~old[ROLLING_COUNT].eqNullSafe(new[ROLLING_COUNT])
        ),
        "active_differs": indicator(
            is_active(old[ROLLING_COUNT], classic_rules)
            != is_active(new[ROLLING_COUNT], exact_rules)
        ),
    }
    point_diffs = {
        "count_differs": indicator(~old[DAILY_COUNT].eqNullSafe(new[DAILY_COUNT]))
    }
    daily_df = expand_days(
        sum_spans(measures_df, [], interval_diffs, point_diffs),
        list(point_diffs),
        other_days=0,
    )

    in_both = F.col("date_day") <= F.lit(classic_rules.last_day)
    dated_df = daily_df.select(
        "date_day",
        F.when(~in_both, F.col("members")).alias("only_exact"),
        F.when(in_both, F.col("members")).alias("in_both"),
        *(
            F.when(in_both, F.col(name)).alias(name)
            for name in [*point_diffs, *interval_diffs]
        ),
    )
    undated_df = staged.accounts.agg(
        F.count_if(classic_rules.first_day().isNull()).alias("only_original")
    ).where(F.col("only_original") > 0)
    metric_cols = [
        "only_original",
        "only_exact",
        "in_both",
        *point_diffs,
        *interval_diffs,
    ]
    return (
        union_by_name([dated_df, undated_df])
        .fillna(0, metric_cols)
        .select("date_day", *metric_cols)
    )
