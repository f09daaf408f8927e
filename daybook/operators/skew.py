"""Skew-resistant joins and group operations for data with hot keys.

Most of these operators salt the key. Only the salt values that a key actually uses are
materialized, so ordinary keys incur no replication and the number of salt buckets can be large.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null

NUM_SALT_BUCKETS = 1024
SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 10_000
CANDIDATE_BUCKETS = 2**22

CombineFn = Callable[[Column], Column]


def salt(*cols: Column | str) -> Column:
    """Hash ``cols`` to a salt in ``[0, NUM_SALT_BUCKETS)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(NUM_SALT_BUCKETS))


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` that has one row per key.

    ``salt_by`` names a column whose values vary within a key.
    """
    salted_df = rows.withColumn(SALT_COLUMN, salt(salt_by))
    replicated_df = (
        salted_df.select(*keys, SALT_COLUMN).distinct().join(table, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[CombineFn, Column],
) -> DataFrame:
    """Add group-level aggregates to every row. They are null for rows with a null key.

    Each aggregate is ``(combine, value)``. ``combine`` must be able to merge its own partial
    results, as ``sum``, ``min`` and ``max`` can.
    """
    salted_df = rows.withColumn(SALT_COLUMN, salt(salt_by))
    partial_aggs = salted_df.groupBy(*keys, SALT_COLUMN).agg(
        *(combine(value).alias(name) for name, (combine, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: combine(F.col(name)).over(key_window)
            for name, (combine, _) in aggregates.items()
        }
    )
    return salted_df.join(group_aggs, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def skewed_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` to ``keys_df``, for input that is too large to salt and not aggregated.

    A hot key holds more than 1/``MAX_HOT_KEYS`` of the rows, so there are fewer than
    ``MAX_HOT_KEYS`` of them. Hot keys are broadcast, and only the remaining rows are shuffled.
    """
    key_counts = rows.groupBy(key).count()
    total_count = rows.agg(F.count("*")).scalar()
    hot_keys = key_counts.where(F.col("count") * MAX_HOT_KEYS > total_count).select(key)
    hot_rows = rows.join(
        F.broadcast(hot_keys.join(keys_df, key, "left_semi")), key, "left_semi"
    )
    other_rows = rows.join(F.broadcast(hot_keys), key, "left_anti").join(
        keys_df, key, "left_semi"
    )
    return hot_rows.unionByName(other_rows).select(*rows.columns)


def flag_candidates(
    rows: DataFrame, keys_df: DataFrame, key: Column | str, flag: str
) -> DataFrame:
    """Set ``flag`` on rows whose key may be in ``keys_df``, without shuffling ``rows``.

    Uses a blocked Bloom filter, so there can be false positives but no false negatives. Only the
    hash buckets are broadcast, at most ``CANDIDATE_BUCKETS`` rows. Each key sets two of its
    bucket's 64 bits, which keeps false positives rare even if all buckets are in use. Intended as
    a pre-filter for an exact join.
    """
    key_hash = F.xxhash64(key).alias("_hash")
    one = F.lit(1).cast("bigint")
    # Keep the bucket non-nullable, or Spark adds a null filter that evaluates the key again.
    bucket = zero_if_null(F.pmod("_hash", F.lit(CANDIDATE_BUCKETS))).alias("_bucket")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash("_hash", F.lit(n))) for n in range(2)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = (
        keys_df.select(key_hash).groupBy(bucket).agg(F.bit_or(bitmask).alias("_marks"))
    )
    bucketed_df = rows.select("*", key_hash).select("*", bucket)
    joined_df = bucketed_df.join(F.broadcast(bloom_filter), "_bucket", "left")
    is_candidate = F.isnotnull("_marks") & (
        F.col("_marks").bitwiseAND(bitmask) == bitmask
    )
    return joined_df.select(*rows.columns, is_candidate.alias(flag))


def split_candidates(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches in ``keys_df`` and non-matches."""
    flagged_df = flag_candidates(rows, keys_df, F.struct(*keys), "_candidate")
    candidates_df = flagged_df.where("_candidate")
    unmatched_df = flagged_df.where("NOT _candidate")
    return candidates_df.drop("_candidate"), unmatched_df.drop("_candidate")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows with unique keys, shuffling only hashes."""
    hashed_df = rows.withColumn("_keys", F.xxhash64(*keys))
    duplicate_hashes = hashed_df.groupBy("_keys").count().where(F.col("count") > 1)
    candidates_df, unique_df = split_candidates(hashed_df, duplicate_hashes, ["_keys"])
    return candidates_df.drop("_keys"), unique_df.drop("_keys")


def flag_first(
    scanned: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str
) -> DataFrame:
    """Set ``flag`` on exactly one row per key, the first by ``order``, without dropping any rows.

    Rows are ranked within each salt bucket, then each bucket's first row is ranked across the key.
    The salt includes the input split ID, the only thing that distinguishes exact duplicates, so
    ``scanned`` should come directly from a file scan.
    """
    with_split_id = scanned.withColumn(SALT_COLUMN, F.spark_partition_id())
    salted_df = with_split_id.withColumn(SALT_COLUMN, salt(F.struct("*")))
    salt_window = Window.partitionBy(*keys, SALT_COLUMN).orderBy(*order)
    flagged_df = salted_df.withColumn(flag, F.row_number().over(salt_window) == 1)
    key_window = Window.partitionBy(
        *keys, F.when(~F.col(flag), F.col(SALT_COLUMN))
    ).orderBy(*order)
    return flagged_df.withColumn(
        flag, F.col(flag) & (F.row_number().over(key_window) == 1)
    ).drop(SALT_COLUMN)
