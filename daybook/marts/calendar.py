"""Date spines for the reporting calendar, both global and per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.marts.rules import FactRules
from daybook.operators.spans import date_sequence


def build_date_spine(accounts: DataFrame, rules: FactRules) -> DataFrame:
    """Return one row per ``date_day`` from the earliest account day to the end of the calendar."""
    first_day_df = accounts.agg(F.min(rules.first_day()).alias("first_day"))
    days = date_sequence(F.col("first_day"), F.lit(rules.last_day))
    return first_day_df.select(F.explode(days).alias("date_day"))


def build_account_date_spine(accounts: DataFrame, rules: FactRules) -> DataFrame:
    """Return one row per account and ``date_day`` since creation: the fact table's grain."""
    days = date_sequence(rules.first_day(), F.lit(rules.last_day))
    explode = F.explode if rules.exact else F.explode_outer
    # An explicit partition count stops AQE from coalescing partitions that are about to grow ~100x.
    num_partitions = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = accounts.repartition(num_partitions, "account_id")
    return repartitioned_df.select(
        explode(days).alias("date_day"), "account_id", "created_at"
    )
