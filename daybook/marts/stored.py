"""Partitioning and date range reads for tables with a ``date_day`` column."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.marts.rules import FactRules
from daybook.operators.spans import date_sequence
from daybook.storage.tables import Table

_NULL_DAY_PARTITION = 0


def day_partition_expr(rules: FactRules) -> str:
    """Return the SQL partition expression for a table built with ``rules``.

    The ``as_of`` year and the previous year, which receive corrections, are partitioned by month.
    Earlier history is partitioned by year so that a few very old accounts do not create hundreds
    of tiny partitions. Null dates go to a dedicated partition.
    """
    month_sql = f"if(year(date_day) >= {rules.as_of.year - 1}, month(date_day), 0)"
    return f"coalesce(year(date_day) * 100 + {month_sql}, {_NULL_DAY_PARTITION})"


def read_fact_rules(table: Table) -> FactRules:
    """Read the rules a table was built with from its published metadata."""
    return FactRules.from_notes(table.published().notes)


def partitions_between(table: Table, start_date: date, end_date: date) -> list[int]:
    """Return the partitions covering ``start_date`` through ``end_date``, inclusive."""
    days = F.explode(date_sequence(F.lit(start_date), F.lit(end_date))).alias(
        "date_day"
    )
    return table.partitions_of(table.spark.range(0, 1, 1, 1).select(days))


def read_date_range(
    table: Table, start_date: date, end_date: date, null_day: bool = False
) -> DataFrame:
    """Read an inclusive date range with partition pruning, plus null dates if ``null_day``."""
    partitions = partitions_between(table, start_date, end_date)
    date_filter = F.col("date_day").between(F.lit(start_date), F.lit(end_date))
    if null_day:
        partitions.append(_NULL_DAY_PARTITION)
        date_filter |= F.isnull("date_day")
    return table.read(partitions).where(date_filter)
