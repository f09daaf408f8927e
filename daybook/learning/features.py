"""Point-in-time account features, computed as of the end of a cut-off date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.functions.rules import is_open
from daybook.functions.times import utc_date
from daybook.operators.frames import union_by_name
from daybook.settings import PRODUCT_TYPES
from daybook.staging.daily import (
    aggregate_daily_lifecycle,
    daily_totals,
    get_positive_counts,
)
from daybook.staging.staged import StagedSources

# Lengths, in days, of the trailing windows over which usage is measured.
LOOKBACK_DAYS = (7, 14, 28, 56, 112)


def build_account_snapshots(
    staged: StagedSources, cut_offs: Sequence[date], horizon_days: int = 0
) -> DataFrame:
    """Build one row per account and ``cut_off`` in a single pass over the events.

    ``closes_next`` and ``transactions_next`` are labels covering the ``horizon_days`` after the
    cut-off. No other column depends on events after the cut-off. ``age`` is negative if the
    account did not exist yet, and null if it has no creation time.
    """
    days_ago = F.datediff("cut_off", "day")
    transactions = F.col("transactions")
    is_past = days_ago >= 0
    in_horizon = days_ago.between(-horizon_days, -1)
    period_filters = {
        f"last_{days}": is_past & (days_ago < days) for days in LOOKBACK_DAYS
    } | {
        "ever": is_past,
        "on_weekends": is_past & (F.weekday("day") >= 5),
        "next": in_horizon,
    }
    sum_inputs = {
        f"transactions_{name}": F.when(in_period, transactions)
        for name, in_period in period_filters.items()
    } | {name: F.when(is_past, F.col(name)) for name in ("closures", "reopens")}
    events = union_by_name(
        [
            daily_totals(get_positive_counts(staged.transactions)),
            aggregate_daily_lifecycle(staged.closed, staged.reopened),
        ]
    )
    exploded_cut_offs = F.explode(F.lit(list(cut_offs)))
    # Union in the account IDs so that accounts without events still get a row for each cut-off.
    history = (
        union_by_name([events, staged.accounts.select("account_id")])
        .repartition("account_id")
        .withColumn("cut_off", exploded_cut_offs)
        .groupBy("account_id", "cut_off")
        .agg(
            *(
                zero_if_null(F.sum(value)).alias(name)
                for name, value in sum_inputs.items()
            ),
            *(
                F.count(F.when(in_period, transactions)).alias(f"days_used_{name}")
                for name, in_period in period_filters.items()
                if name != "next"
            ),
            F.min(F.when(is_past & transactions.isNotNull(), days_ago)).alias(
                "days_since_use"
            ),
            F.min(F.when(is_past & (F.col("reopens") > 0), days_ago)).alias(
                "days_since_reopen"
            ),
            is_open(
                F.max(F.when(is_past, F.col("closed_at"))),
                F.max(F.when(is_past, F.col("reopened_at"))),
            ).alias("is_open"),
            (F.count_if(in_horizon & (F.col("closures") > 0)) > 0).alias("closes_next"),
        )
    )
    return history.join(staged.accounts, "account_id").withColumn(
        "age", F.datediff("cut_off", utc_date("created_at"))
    )


def build_period_snapshots(
    staged: StagedSources, cut_off: date, period_days: int
) -> DataFrame:
    """Build the inputs to ``usage_features`` as of the end of each period since account creation.

    ``period`` counts backwards from period 0, which ends on the cut-off. ``transactions_next`` is
    the transaction count of the following period. Events are pre-aggregated by period before the
    window functions run, so each lookback must fit within one period or span whole periods.
    """
    if any(days > period_days and days % period_days for days in LOOKBACK_DAYS):
        raise ValueError(f"periods of {period_days} days do not divide the lookbacks")
    period = F.col("period")
    transactions = F.col("transactions")
    days_ago = F.datediff(F.lit(cut_off), "day")
    period_end_offset = period * period_days
    age = F.datediff(F.lit(cut_off), utc_date("created_at"))
    accounts = staged.accounts.where(age >= 0)
    exploded_periods = F.explode(
        F.sequence(F.lit(0), F.floor(age / period_days))
    ).alias("period")
    events = union_by_name(
        [
            daily_totals(get_positive_counts(staged.transactions)),
            aggregate_daily_lifecycle(staged.closed, staged.reopened),
        ]
    ).withColumn("period", F.floor(days_ago / period_days))
    period_totals = (
        union_by_name(
            [
                events.where(period >= -1),
                accounts.select("account_id", exploded_periods),
            ]
        )
        .repartition("account_id")
        .groupBy("account_id", "period")
        .agg(
            F.sum(transactions).alias("used"),
            F.count(transactions).alias("days_used"),
            *(
                F.count(F.when(days_ago - period_end_offset < n, transactions)).alias(
                    f"days_{n}"
                )
                for n in LOOKBACK_DAYS
            ),
            F.min(F.when(transactions.isNotNull(), days_ago)).alias("last_use"),
            *(F.max(name).alias(name) for name in ("closed_at", "reopened_at")),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy(-period)

    def rolling_sum(name: str, days: int) -> Column:
        return F.sum(name).over(
            account_window.rangeBetween(min(1 - days // period_days, 0), 0)
        )

    history = period_totals.select(
        "account_id",
        "period",
        zero_if_null("used").alias("transactions"),
        zero_if_null(F.sum("used").over(account_window.rangeBetween(1, 1))).alias(
            "transactions_next"
        ),
        zero_if_null(F.sum("used").over(account_window)).alias("transactions_ever"),
        F.sum("days_used").over(account_window).alias("days_used_ever"),
        *(
            rolling_sum(f"days_{n}", n).alias(f"days_used_last_{n}")
            for n in LOOKBACK_DAYS
        ),
        (F.min("last_use").over(account_window) - period_end_offset).alias(
            "days_since_use"
        ),
        is_open(
            *(F.max(name).over(account_window) for name in ("closed_at", "reopened_at"))
        ).alias("is_open"),
    )
    snapshots = history.join(accounts, "account_id").withColumn(
        "age", age - period_end_offset
    )
    return snapshots.where("period >= 0 AND age >= 0")


def usage_features() -> list[Column]:
    """Return usage volume, frequency and recency features, scaled for linear models."""
    tenure_days = F.greatest("age", F.lit(0)) + 1
    features = [
        F.log(tenure_days),
        F.log1p(F.coalesce("days_since_use", tenure_days)),
        F.col("days_used_ever") == 0,
        F.log1p(F.col("transactions_ever") / F.greatest("days_used_ever", F.lit(1))),
        F.log1p(28 * F.col("days_used_ever") / tenure_days),
        F.log1p(28 * F.col("transactions_ever") / tenure_days),
    ]
    for days in LOOKBACK_DAYS:
        # Extrapolate usage to the full window for accounts younger than the lookback.
        coverage = F.least(tenure_days, F.lit(days)) / days
        features.append(F.log1p(F.col(f"days_used_last_{days}") / coverage))
    return features


def usage_decline_features() -> list[Column]:
    """Return features for declining usage. Recent inactivity signals more than long dormancy."""
    inactive_days = F.coalesce("days_since_use", F.lit(-1))
    tenure_days = F.greatest("age", F.lit(0)) + 1
    expected_active_days = F.col("days_used_ever") * F.least(28 / tenure_days, F.lit(1))
    shortfall = F.greatest(
        F.log1p(expected_active_days) - F.log1p("days_used_last_28"), F.lit(0)
    )
    return [
        *(inactive_days >= days for days in LOOKBACK_DAYS),
        F.when(inactive_days < 28, shortfall).otherwise(0),
    ]


def account_type_features() -> list[Column]:
    """One-hot encode the account type, with one indicator per product."""
    return [F.col("account_type") == product for product in PRODUCT_TYPES]
