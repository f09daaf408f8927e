"""Shuffle partition sizing that keeps tasks small as the input grows.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a single task can receive
many millions of them, and its hash table or sort then needs gigabytes of memory.
"""

import math
import re
from collections.abc import Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.skew import SALT_COLUMN, CombineFn
from daybook.storage.files import HadoopFileSystem

FILE_BYTES_PER_TASK = 4 * 2**20
FILE_ROWS_PER_TASK = 250_000
_MAX_TASKS = 10_000
_MAX_SAMPLED_FILES = 100

# Setting both to the same value fixes the partition count of every shuffle in a job.
_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

# Each write task opens a file in every table partition, so use fewer, larger tasks for writes.
_WRITE_TASK_SIZE_FACTOR = 4


def estimate_partition_count(df: DataFrame, task_size_factor: int = 1) -> int:
    """Estimate a partition count from the size and row count of the input files of ``df``.

    ``task_size_factor`` scales the target bytes and rows per task. Falls back to the session's
    shuffle partition count if ``df`` has no input files or that count exceeds ``_MAX_TASKS``.
    """
    spark = df.sparkSession
    paths = sorted(map(unquote, df.inputFiles()))
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not paths or configured_partitions > _MAX_TASKS:
        return configured_partitions
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    total_bytes = len(paths) * fmean(
        HadoopFileSystem(spark, path).size(path) for path in sampled_paths
    )
    total_rows = (
        len(paths) * _count_parquet_rows(spark, sampled_paths) / len(sampled_paths)
    )
    num_partitions = (
        int(
            max(total_bytes / FILE_BYTES_PER_TASK, total_rows / FILE_ROWS_PER_TASK)
            / task_size_factor
        )
        + 1
    )
    return max(min(num_partitions, _MAX_TASKS), spark.sparkContext.defaultParallelism)


def balanced_write_conf(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that give every core the same number of tasks when writing ``df``.

    Spans are slow to write relative to their size. Sizing by bytes produces few tasks and a
    partial last wave, which leaves most cores idle for the duration of a full wave. Returns no
    overrides if ``df`` has no input files.
    """
    if not df.inputFiles():
        return {}
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        estimate_partition_count(df, _WRITE_TASK_SIZE_FACTOR) / num_cores
    )
    return dict.fromkeys(_PARTITION_COUNT_CONF_KEYS, str(num_waves * num_cores))


def _count_parquet_rows(spark: SparkSession, paths: Sequence[str]) -> int:
    """Count the rows of the Parquet files in ``paths`` using their footer metadata."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", p) for p in paths if p.endswith(".parquet")
    ]
    return (
        spark.read.schema("_absent int").parquet(*escaped_paths).count()
        if escaped_paths
        else 0
    )


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    together: Sequence[str] = (),
    **aggregates: tuple[CombineFn, Column],
) -> DataFrame:
    """Aggregate by key when there are nearly as many distinct keys as rows.

    Each aggregate is ``(combine, value)``, and ``combine`` must be able to merge its own partial
    results. Rows are repartitioned before hash aggregation and salted by input split, so a key's
    rows from different splits are pre-aggregated separately. The result is partitioned by
    ``together``, a subset of ``keys`` that defaults to all of them.
    """
    num_partitions = estimate_partition_count(df)
    value_cols = (value.alias(name) for name, (_, value) in aggregates.items())
    agg_exprs = [
        combine(F.col(name)).alias(name) for name, (combine, _) in aggregates.items()
    ]
    return (
        df.select(*keys, *value_cols)
        .withColumn(SALT_COLUMN, F.spark_partition_id())
        .repartition(num_partitions, *keys, SALT_COLUMN)
        .groupBy(*keys, SALT_COLUMN)
        .agg(*agg_exprs)
        .repartition(num_partitions, *(together or keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
