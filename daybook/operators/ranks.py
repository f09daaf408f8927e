"""Exact order statistics without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.operators.running import after, before, add_running_aggregates

# Log-scale blocks are narrow where values are dense and keep the block count low over any range.
_BLOCKS_PER_DOUBLING = 256


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each key and distinct value, count the rows ``equal`` to, ``below`` and ``above`` it.

    Nulls are excluded. Equal values are aggregated before sorting, so ties do not cause skew.
    """
    value = F.col(value_col)
    histogram = (
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    log_magnitude = F.log2(F.abs(value.cast("double")) + 1)
    ranked_df = add_running_aggregates(
        histogram,
        keys,
        [value_col],
        F.floor(F.signum(value) * log_magnitude * _BLOCKS_PER_DOUBLING),
        below=before(F.sum, F.col("equal")),
        above=after(F.sum, F.col("equal")),
    )
    return ranked_df.withColumns(
        {"below": zero_if_null("below"), "above": zero_if_null("above")}
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` per key: the middle value, or the mean of the two middle values.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in the memory
    of a single task.
    """
    is_middle = F.abs(F.col("below") - F.col("above")) <= F.col("equal")
    middle_values = compute_value_ranks(df, keys, value_col).where(is_middle)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def compute_quantile_boundaries(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> dict[str, list]:
    """Return the quantile boundaries that split each measure into ``num_buckets`` buckets.

    Boundary ``i`` is the smallest value with at least ``i / num_buckets`` of the rows below it.
    A boundary is omitted if no value qualifies because of ties.
    """
    measures_df = df.select(*(value.alias(name) for name, value in measures.items()))
    unpivoted_df = measures_df.unpivot([], list(measures), "measure", "value")
    row_count = F.col("below") + F.col("equal") + F.col("above")
    boundaries = (
        F.min(F.when(F.col("below") * num_buckets >= row_count * i, F.col("value")))
        for i in range(1, num_buckets)
    )
    boundaries_df = (
        compute_value_ranks(unpivoted_df, ["measure"], "value")
        .groupBy("measure")
        .agg(F.array_compact(F.array(*boundaries)))
    )
    return {name: [] for name in measures} | dict(boundaries_df.collect())
