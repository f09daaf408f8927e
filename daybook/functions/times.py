"""UTC date and time helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.casts import instant_sql

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def as_timestamp(df: DataFrame, column: str) -> Column:
    """Cast a column of ``df`` to a timestamp, accepting strings, dates and TIMESTAMP_NTZ."""
    return F.expr(instant_sql(df.schema[column]))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that differences are whole calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def days_until(day: Column | str, end_date: date) -> Column:
    """Return the number of days from ``day`` to ``end_date``."""
    return F.datediff(F.lit(end_date), day).cast("bigint")
