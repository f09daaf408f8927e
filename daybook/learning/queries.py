"""Machine learning jobs over a directory of Parquet sources, with logging of model metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.learning.closure_risk import evaluate_risk_scores, score_closure_risk
from daybook.learning.outliers import compute_behaviour_signals, rank_for_review
from daybook.learning.rhythms import (
    summarize_clusters,
    cluster_users,
    compute_weekday_shares,
)
from daybook.learning.type_imputation import holdout_accuracy, impute_types
from daybook.learning.volume_forecast import forecast_error, forecast_volumes
from daybook.settings import AS_OF
from daybook.staging.staged import stage_folder

log = logging.getLogger(__name__)


def closure_risk_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    cut_off: date = date(2024, 4, 30),
    training_periods: int = 4,
) -> DataFrame:
    """Return each open account's predicted 60-day closure probability and the actual outcome."""
    scores = score_closure_risk(
        stage_folder(spark, source_dir), cut_off, 60, training_periods
    )
    _log_summary("closure risk on the later period", evaluate_risk_scores(scores))
    return scores.withColumnRenamed("closes_next", "closed_within_60_days")


def account_type_imputation(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Impute types for unassigned accounts from the behaviour of accounts with a known type."""
    predictions = impute_types(stage_folder(spark, source_dir), as_of)
    _log_summary("type imputation on the holdout", holdout_accuracy(predictions))
    return predictions


def account_volume_forecast(
    spark: SparkSession, source_dir: str, *, cut_off: date = date(2024, 6, 2)
) -> DataFrame:
    """Return each account's forecast and actual transaction counts for the next four weeks."""
    forecasts = forecast_volumes(stage_folder(spark, source_dir), cut_off)
    _log_summary("volume forecast", forecast_error(forecasts))
    return forecasts


def user_behaviour_clusters(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Group regularly active users into four clusters by day-of-week transaction pattern."""
    clustered = cluster_users(
        compute_weekday_shares(stage_folder(spark, source_dir), as_of)
    )
    _log_summary("weekly rhythm", summarize_clusters(clustered))
    return clustered


def unusual_account_behaviour(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank all accounts by anomaly score, based on bursts, reopens and activity while closed."""
    return rank_for_review(
        compute_behaviour_signals(stage_folder(spark, source_dir), as_of)
    )


def _log_summary(title: str, summary: DataFrame) -> None:
    for row in summary.collect():
        log.info("%s: %s", title, row.asDict())
