"""Measure the impact of late-arriving rows on previously reported metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_date
from daybook.operators.day_sets import (
    carry_overflow,
    count_by_day,
    day_block,
    day_range_mask,
)
from daybook.operators.spans import fill_missing_days
from daybook.settings import CALENDAR_START
from daybook.sources.readers import loaded_at
from daybook.staging.daily import get_positive_counts
from daybook.staging.models import STG_TRANSACTIONS


def restated_active_accounts(
    raw_df: DataFrame, as_of: date, window_days: int = 7
) -> DataFrame:
    """Count rolling active accounts per day, as first reported the next day and as restated.

    A row marks its account active for ``window_days`` days. It only appears in reports for the day
    before its load date onward, so a late row covers just the end of that window, or none of it.
    """
    transactions = STG_TRANSACTIONS.convert(
        raw_df, utc_date(loaded_at(raw_df)).alias("loaded_on")
    )
    missed_days = F.least(
        F.greatest(F.datediff("loaded_on", "day") - 1, F.lit(0)), F.lit(window_days)
    )
    activity_masks = {
        "first_reported_accounts": day_range_mask("day", missed_days, window_days),
        "final_accounts": day_range_mask("day", F.lit(0), window_days),
    }
    account_masks = (
        get_positive_counts(transactions, CALENDAR_START, as_of)
        .groupBy("account_id", day_block("day").alias("block"))
        .agg(*(F.bit_or(mask).alias(name) for name, mask in activity_masks.items()))
    )
    metric_cols = list(activity_masks)
    counts = count_by_day(
        carry_overflow(account_masks, ["account_id"], metric_cols), metric_cols
    )
    report_df = counts.where(F.col("day") <= F.lit(as_of)).withColumnRenamed(
        "day", "date_day"
    )
    late_accounts = F.col("final_accounts") - F.col("first_reported_accounts")
    return (
        fill_missing_days(report_df, [], as_of)
        .fillna(0, metric_cols)
        .withColumn("late_accounts", late_accounts)
    )
