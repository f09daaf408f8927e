"""Forecast each account's transactions over the next four weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.learning.features import (
    build_period_snapshots,
    account_type_features,
    usage_features,
)
from daybook.learning.linear import fit_regression
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize

HORIZON_DAYS = 28

# Log of the largest 64-bit count, used as a cap to keep every forecast finite.
_MAX_LOG_COUNT = 43.7


def forecast_volumes(staged: StagedSources, cut_off: date) -> DataFrame:
    """Return previous, actual and forecast four-week volumes per account created by ``cut_off``.

    A ridge regression on log volume is trained on every period that had ended by the cut-off,
    so no future event leaks into a forecast.
    """
    snapshots = materialize(build_period_snapshots(staged, cut_off, HORIZON_DAYS))
    previous = F.col("transactions")
    actual = F.col("transactions_next")
    # Past usage is a weak predictor for closed accounts, so zero out these features for them.
    base_features = [
        F.lit(1),
        F.log1p(previous),
        *usage_features(),
        *account_type_features(),
    ]
    features = [
        F.when(F.col("is_open"), feature.cast("double")).otherwise(0)
        for feature in base_features
    ]
    features.append(F.log1p(previous))

    is_current = F.col("period") == 0
    prediction = fit_regression(
        snapshots.where(~is_current), features, F.log1p(actual), penalty=0.001
    )
    log_forecast = F.log1p(previous) if prediction is None else prediction
    clipped_log_forecast = F.least(
        F.greatest(log_forecast, F.lit(0.0)), F.lit(_MAX_LOG_COUNT)
    )
    return snapshots.where(is_current).select(
        "account_id",
        previous.alias("previous_transactions"),
        actual.alias("actual_transactions"),
        F.expm1(clipped_log_forecast).alias("forecast_transactions"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the MSLE of the forecast and of a naive previous-period baseline."""

    def mean_squared_log_error(prediction_column: str) -> Column:
        return F.avg((F.log1p(prediction_column) - F.log1p("actual_transactions")) ** 2)

    return forecasts.agg(
        mean_squared_log_error("forecast_transactions").alias("forecast_error"),
        mean_squared_log_error("previous_transactions").alias("repeat_error"),
    )
