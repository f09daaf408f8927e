"""Account-level transaction analytics."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.functions.times import month_start, utc_date
from daybook.operators.day_sets import pack_days, unpack_days
from daybook.operators.sizing import (
    aggregate_high_cardinality,
    estimate_partition_count,
)
from daybook.settings import CALENDAR_START
from daybook.staging.daily import get_dated_counts, get_positive_counts
from daybook.staging.staged import StagedSources

FUNNEL_DAYS = 60

_WIDE_DECIMAL = "decimal(38, 0)"
_LIMB_BASE = 10**10


def activation(staged: StagedSources, as_of: date) -> DataFrame:
    """Count the new accounts reaching each funnel step, by creation month and account type.

    An account is *activated* if it transacted in its first 7 days, *repeated* if it also
    transacted on at least three of its first 30, and *retained* if it also transacted in the next
    30. A month is included only if all its accounts have 60 days of history before ``as_of``.
    """
    first_incomplete_month = (as_of - timedelta(days=FUNNEL_DAYS - 1)).replace(day=1)
    created_on = F.col("created_on")
    cohort = staged.accounts.select(
        "account_id", "account_type", utc_date("created_at").alias("created_on")
    ).where(
        (created_on >= F.lit(CALENDAR_START))
        & (created_on < F.lit(first_incomplete_month))
    )

    age_days = F.datediff("day", created_on)
    day_bitmaps = pack_days(get_positive_counts(staged.transactions), ["account_id"])
    early_activity = (
        unpack_days(day_bitmaps.join(cohort, "account_id"))
        .where(age_days.between(0, FUNNEL_DAYS - 1))
        .groupBy("account_id")
        .agg(
            F.min(age_days).alias("first_use"),
            F.count_if(age_days < 30).alias("first_month_days"),
            F.max(age_days).alias("last_use"),
        )
    )
    activated = F.col("first_use") < 7
    repeated = activated & (F.col("first_month_days") >= 3)
    return (
        cohort.join(early_activity, "account_id", "left")
        .groupBy(month_start(created_on).alias("creation_month"), "account_type")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(activated).alias("activated"),
            F.count_if(repeated).alias("repeated"),
            F.count_if(repeated & (F.col("last_use") >= 30)).alias("retained"),
            F.avg("first_use").alias("mean_days_to_first_use"),
        )
    )


def streaks(transactions: DataFrame, as_of: date) -> DataFrame:
    """Summarize each account's streaks of consecutive active days: count, longest and current."""
    day_bitmaps = pack_days(
        get_positive_counts(transactions, last=as_of), ["account_id"]
    )
    # Gaps and islands: the day minus its row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("account_id").orderBy("day"))
    account_streaks = (
        unpack_days(
            day_bitmaps.repartition(
                estimate_partition_count(transactions), "account_id"
            )
        )
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy("account_id", "run")
        .agg(
            F.min("day").alias("start"),
            F.max("day").alias("end"),
            F.count("*").alias("length"),
        )
    )
    length = F.col("length")
    return account_streaks.groupBy("account_id").agg(
        F.count("*").alias("streaks"),
        F.sum(length).alias("transacting_days"),
        F.max(length).alias("longest_days"),
        F.min_by("start", F.struct(-length, "start")).alias("longest_start"),
        zero_if_null(F.max(F.when(F.col("end") == F.lit(as_of), length))).alias(
            "current_days"
        ),
    )


def rank_top_accounts(staged: StagedSources, top_n: int = 10) -> DataFrame:
    """Return the top accounts by transaction count per month and type, with their volume share.

    Each task keeps only its local ``top_n`` rows per group before the ranking shuffle.
    """
    group_keys = ["month_start", "account_type"]
    monthly_totals = (
        get_dated_counts(staged.transactions)
        .groupBy("account_id", month_start("day").alias("month_start"))
        .agg(F.sum("transactions").alias("transactions"))
        .where(F.col("transactions") > 0)
        .join(staged.accounts.select("account_id", "account_type"), "account_id")
    )
    volumes = monthly_totals.groupBy(*group_keys).agg(
        F.sum("transactions").alias("volume")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("transactions"), "account_id"
    )
    return (
        monthly_totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(volumes, group_keys)
        .select(
            *group_keys,
            F.col("place").cast("bigint"),
            "account_id",
            "transactions",
            (F.col("transactions") / F.col("volume")).alias("share"),
        )
    )


def detect_spikes(
    transactions: DataFrame,
    baseline_days: int = 28,
    num_stddevs: int = 4,
    min_transactions: int = 10,
) -> DataFrame:
    """Return days when an account's total is over ``num_stddevs`` above its trailing mean.

    Missing days count as 0 without being generated, because baseline sums are differences of
    running sums. The comparison uses integer arithmetic, so a total exactly on the threshold is
    never flagged. Squares of 64-bit totals overflow every exact numeric type, so they are
    represented as three limbs.
    """
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    before_current_day = account_window.rangeBetween(Window.unboundedPreceding, -1)
    before_baseline = account_window.rangeBetween(
        Window.unboundedPreceding, -baseline_days - 1
    )
    value = F.col("transactions").cast(_WIDE_DECIMAL)
    squares = {
        f"squares_{index}": limb for index, limb in enumerate(_square_limbs(value))
    }
    moments = {
        name: zero_if_null(F.sum(term).over(before_current_day))
        - zero_if_null(F.sum(term).over(before_baseline))
        for name, term in ({"sum": value} | squares).items()
    }
    daily_totals = aggregate_high_cardinality(
        get_dated_counts(transactions),
        ["account_id", "day"],
        together=["account_id"],
        transactions=(F.sum, F.col("transactions")),
    )
    candidates = (
        daily_totals.withColumn("day_number", F.unix_date("day"))
        .withColumns(moments | {"first_day": F.min("day").over(before_current_day)})
        .where(F.col("transactions") >= min_transactions)
        .where(F.datediff("day", "first_day") >= baseline_days)
    )
    # The deviation from the mean is scaled by baseline_days, and the variance by its square.
    scaled_deviation = value * baseline_days - F.col("sum")
    variance_limbs = [
        F.col(name) * baseline_days - limb
        for name, limb in zip(squares, _square_limbs(F.col("sum")))
    ]
    margin_limbs = [
        dev_sq - variance * num_stddevs**2
        for dev_sq, variance in zip(_square_limbs(scaled_deviation), variance_limbs)
    ]
    return candidates.where(
        (scaled_deviation > 0) & (_limbs_to_double(margin_limbs) > 0)
    ).select(
        "account_id",
        F.col("day").alias("transaction_date"),
        "transactions",
        (F.col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(_limbs_to_double(variance_limbs)) / baseline_days).alias(
            "baseline_stddev"
        ),
    )


def _split_limbs(value: Column) -> tuple[Column, Column]:
    low = value % _LIMB_BASE
    return ((value - low) * F.lit(Decimal(1) / _LIMB_BASE)).cast(
        _WIDE_DECIMAL
    ), low.cast(_WIDE_DECIMAL)


def _square_limbs(value: Column) -> list[Column]:
    """Square ``value`` into base-``_LIMB_BASE`` limbs, most significant first, without carrying."""
    high, low = _split_limbs(value)
    return [high * high, high * low * 2, low * low]


def _limbs_to_double(limbs: list[Column]) -> Column:
    """Combine three limbs into a double. Carrying first keeps the sign exact, including zero."""
    high, middle, low = limbs
    carry, low = _split_limbs(low)
    carry, middle = _split_limbs(middle + carry)
    high = high + carry
    remainder = middle * _LIMB_BASE + low
    exact = (high * _LIMB_BASE * _LIMB_BASE + remainder).cast("double")
    return F.when(F.abs(high) < _LIMB_BASE, exact).otherwise(
        high.cast("double") * float(_LIMB_BASE**2) + remainder
    )
