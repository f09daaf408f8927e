"""Predict which open accounts are likely to close soon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.learning.features import (
    build_account_snapshots,
    usage_decline_features,
    account_type_features,
    usage_features,
)
from daybook.learning.linear import fit_classifier, softmax_probability
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize

_RISK_HISTOGRAM_BINS = 10_000


def score_closure_risk(
    staged: StagedSources,
    cut_off: date,
    horizon_days: int = 60,
    training_periods: int = 4,
) -> DataFrame:
    """Score the ``risk`` that each account open at ``cut_off`` closes within the horizon.

    A logistic regression is trained on earlier cut-offs whose horizons had ended by ``cut_off``,
    so no future event leaks into a score. ``closes_next`` holds the actual outcome.

    ``training_periods`` limits the training set: each account contributes one labelled row for
    each of that many horizons before the cut-off. Features still cover the account's full history.
    """
    cut_offs = [
        cut_off - timedelta(days=horizon_days * n) for n in range(training_periods + 1)
    ]
    snapshots = materialize(
        build_account_snapshots(staged, cut_offs, horizon_days).where(
            "age >= 0 AND is_open"
        )
    )
    features = [
        *usage_features(),
        *usage_decline_features(),
        *account_type_features(),
        F.log1p("closures"),
        F.coalesce(F.exp(-F.col("days_since_reopen") / horizon_days), F.lit(0.0)),
    ]
    is_current = F.col("cut_off") == F.lit(cut_off)
    logits = fit_classifier(
        snapshots.where(~is_current),
        features,
        F.col("closes_next"),
        [False, True],
        penalty=0.001,
    )
    risk = softmax_probability(F.col("logits"), F.col("logits")[1])
    scored = snapshots.where(is_current).withColumn("logits", logits)
    return scored.select("account_id", risk.alias("risk"), "closes_next")


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the mean predicted risk, the actual closure rate and the ROC AUC.

    The AUC is computed from a histogram of the scores, so only a fixed number of bins is sorted.
    """
    histogram = scores.groupBy(
        F.floor(F.col("risk") * _RISK_HISTOGRAM_BINS).alias("step")
    ).agg(
        F.count_if("closes_next").cast("double").alias("closed"),
        F.count_if(~F.col("closes_next")).cast("double").alias("stayed"),
        F.sum("risk").alias("risk"),
    )
    positives = F.sum("closed")
    negatives = F.sum("stayed")
    negatives_below = negatives.over(Window.orderBy("step")) - F.col("stayed") / 2
    return histogram.withColumn(
        "pairs_in_order", F.col("closed") * negatives_below
    ).agg(
        F.try_divide(F.sum("risk"), positives + negatives).alias("mean_risk"),
        F.try_divide(positives, positives + negatives).alias("closed_share"),
        F.try_divide(F.sum("pairs_in_order"), positives * negatives).alias(
            "area_under_roc"
        ),
    )
