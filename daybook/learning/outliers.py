"""Rank accounts for manual review by how anomalous they are within their peer group."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.functions.times import utc_date
from daybook.operators.ranks import compute_value_ranks
from daybook.operators.skew import salted_left_join
from daybook.quality.faults import classify_transaction_days
from daybook.settings import PRODUCT_TYPES
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize

# Maps each signal column to the review reason reported for a high value.
SIGNALS = {
    "burst_ratio": "bursts",
    "reopens": "reopenings",
    "days_used_while_closed": "activity_while_closed",
}

# Signals are binned on a log scale, with this many bins per doubling.
_BINS_PER_DOUBLING = 4
_BASELINE_RARITY = 100


def compute_behaviour_signals(staged: StagedSources, as_of: date) -> DataFrame:
    """Compute each account's ``peer_group`` and anomaly signals from events through ``as_of``.

    Peers have the same product and a similar number of active days. ``burst_ratio`` is the peak
    daily total divided by the mean of the account's other active days, or 0 if there are none.
    """
    usage = (
        classify_transaction_days(staged)
        .where(F.col("transaction_date") <= F.lit(as_of))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("days_used"),
            F.max("transactions").cast("double").alias("peak"),
            F.sum("transactions").alias("volume"),
            F.count_if(F.col("reason") == "while_closed").alias(
                "days_used_while_closed"
            ),
        )
    )
    reopens = (
        staged.reopened.where(utc_date("reopened_at") <= F.lit(as_of))
        .groupBy("account_id")
        .agg(F.count_distinct("reopened_at").alias("reopens"))
    )
    days_used = zero_if_null("days_used")
    peak = F.col("peak")
    account_type = F.col("account_type")
    product = F.when(account_type.isin(*PRODUCT_TYPES), account_type).otherwise("other")
    usage_tier = (
        F.when(days_used < 10, "light")
        .when(days_used < 60, "regular")
        .otherwise("heavy")
    )
    burst_ratio = F.try_divide(peak * (days_used - 1), F.col("volume") - peak)
    return (
        staged.accounts.join(usage, "account_id", "left")
        .join(reopens, "account_id", "left")
        .select(
            "account_id",
            "user_id",
            "account_type",
            F.concat_ws("/", product, usage_tier).alias("peer_group"),
            zero_if_null(burst_ratio).alias("burst_ratio"),
            zero_if_null("reopens").alias("reopens"),
            zero_if_null("days_used_while_closed").alias("days_used_while_closed"),
        )
    )


def rank_for_review(signals: DataFrame) -> DataFrame:
    """Add each account's anomaly score (``unusualness``), ``main_reason`` and ``review_rank``.

    A signal's surprisal is -log10 of the fraction of peers in the same bin or higher, so 2 means
    the top 1%. Each doubling beyond the 99th percentile adds 1, which separates extreme values
    from merely rare ones. The score is the sum of the surprisals, so a rare combination outranks
    a single elevated signal. Ties share a rank.
    """
    bin_exprs = {
        f"{name}_grade": F.floor(F.log2(F.col(name) + 1) * _BINS_PER_DOUBLING)
        for name in SIGNALS
    }
    binned = materialize(signals.withColumns(bin_exprs))
    scored = binned
    for bin_column, reason in zip(bin_exprs, SIGNALS.values(), strict=True):
        # Small enough to broadcast: 12 peer groups with at most 256 bins each.
        surprisals = F.broadcast(_compute_surprisal(binned, bin_column, reason))
        scored = scored.join(surprisals, ["peer_group", bin_column])

    reasons = list(SIGNALS.values())
    max_surprisal = F.greatest(*reasons)
    main_reason = F.coalesce(
        *(F.when(F.col(reason) == max_surprisal, reason) for reason in reasons)
    )
    accounts = materialize(
        scored.select(
            *signals.columns,
            F.bround(sum(map(F.col, reasons)), 6).alias("unusualness"),
            F.when(max_surprisal > 0, main_reason).alias("main_reason"),
        )
    )
    ranks = compute_value_ranks(accounts, [], "unusualness").select(
        "unusualness", (F.col("above") + 1).alias("review_rank")
    )
    ranked = salted_left_join(accounts, ranks, ["unusualness"], "account_id")
    return ranked.select("review_rank", *accounts.columns)


def _compute_surprisal(
    binned: DataFrame, bin_column: str, output_column: str
) -> DataFrame:
    peer_window = Window.partitionBy("peer_group")
    rarity = F.sum("count").over(peer_window) / F.sum("count").over(
        peer_window.orderBy(F.desc(bin_column))
    )
    histogram = (
        binned.groupBy("peer_group", bin_column).count().withColumn("rarity", rarity)
    )
    baseline_bin = F.max(
        F.when(F.col("rarity") <= _BASELINE_RARITY, F.col(bin_column))
    ).over(peer_window)
    doublings = (
        F.greatest(F.col(bin_column) - baseline_bin, F.lit(0)) / _BINS_PER_DOUBLING
    )
    return histogram.select(
        "peer_group", bin_column, (F.log10("rarity") + doublings).alias(output_column)
    )
