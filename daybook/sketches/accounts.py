"""Approximate daily count quantiles and heavy-hitter account IDs, both in bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import month_start
from daybook.staging.daily import daily_totals, get_dated_counts
from daybook.staging.staged import StagedSources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds the relative rank error of each estimated quantile at 1/2000.
QUANTILE_SKETCH_ACCURACY = 2_000

# With this many counters, the count error per ID is at most about 0.02% of all rows.
MAX_TRACKED_IDS = 10_000


def estimate_daily_count_quantiles(staged: StagedSources) -> DataFrame:
    """Estimate quantiles of per-account daily transaction totals by month and account type."""
    estimates = F.percentile_approx(
        "transactions", list(QUANTILES.values()), QUANTILE_SKETCH_ACCURACY
    )
    return (
        daily_totals(get_dated_counts(staged.transactions))
        .join(staged.accounts, "account_id")
        .groupBy(month_start("day").alias("month_start"), "account_type")
        .agg(
            F.count("*").alias("account_days"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("transactions").alias("max_total"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return account IDs estimated to make up at least ``min_share`` of rows with a non-null ID.

    Each task builds a frequent-items sketch of its rows, so only the sketches are shuffled.
    """
    top_k = math.ceil(1 / min_share)
    summary_df = events.where(F.isnotnull("account_id")).agg(
        F.count("*").alias("source_rows"),
        F.expr(
            f"approx_top_k(account_id, {top_k}, {max(top_k, MAX_TRACKED_IDS)})"
        ).alias("heaviest"),
    )
    return summary_df.select(
        F.inline("heaviest").alias("account_id", "estimated_rows"), "source_rows"
    ).where(F.col("estimated_rows") >= F.col("source_rows") * min_share)
