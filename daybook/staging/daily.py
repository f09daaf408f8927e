"""Aggregate staged events to one row per account and day.

A pooled account can have any number of rows, which skews the data. Daily aggregation limits each
account to one row per day, so jobs apply it before joining or sorting by account.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_date
from daybook.operators.frames import union_by_name


def get_dated_counts(
    transactions: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return rows with non-null ``account_id, day, transactions`` in the inclusive date range."""
    # Predicate pushdown inlines an expression into every filter on it, which would parse each raw
    # string several times. Filters are not pushed through a generator, so both are parsed once.
    parsed = F.stack(F.lit(1), "transaction_date", "number_of_transactions")
    day = F.col("day")
    counts_df = (
        transactions.where(F.isnotnull("account_id"))
        .select("*", parsed.alias("day", "transactions"))
        .drop("account_transaction_id", "transaction_date", "number_of_transactions")
        .dropna(subset=["day", "transactions"])
    )
    if first:
        counts_df = counts_df.where(day >= F.lit(first))
    if last:
        counts_df = counts_df.where(day <= F.lit(last))
    return counts_df


def get_positive_counts(
    transactions: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter ``get_dated_counts`` to positive counts. Zeros and corrections are not activity."""
    return get_dated_counts(transactions, first, last).where(F.col("transactions") > 0)


def daily_totals(counts: DataFrame) -> DataFrame:
    """Sum the output of ``get_dated_counts`` or ``get_positive_counts`` per account and day."""
    return counts.groupBy("account_id", "day").agg(
        F.sum("transactions").alias("transactions")
    )


def aggregate_daily_lifecycle(closed: DataFrame, reopened: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of closures and reopens per account and day."""
    return (
        union_by_name([closed, reopened])
        .withColumn("day", utc_date(F.coalesce("closed_at", "reopened_at")))
        .dropna(subset=["account_id", "day"])
        .groupBy("account_id", "day")
        .agg(
            F.max("closed_at").alias("closed_at"),
            F.count("closed_at").alias("closures"),
            F.max("reopened_at").alias("reopened_at"),
            F.count("reopened_at").alias("reopens"),
        )
    )
