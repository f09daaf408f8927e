"""Cluster users by their day-of-week transaction pattern."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.engagement.users import build_user_day_bitmaps
from daybook.operators.concurrency import parallel_map
from daybook.operators.day_sets import unpack_days
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import cached, materialize_with_metric

WEEKDAY_SHARE_COLUMNS = tuple(
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)

_SEEDS = (1, 2, 3)
_MIN_PARTITIONS = 8
_USERS_PER_PARTITION = 200_000
_DECIMALS = 6


def compute_weekday_shares(
    staged: StagedSources, as_of: date, min_active_days: int = 20
) -> DataFrame:
    """Compute the share of active days per weekday for users with at least ``min_active_days``."""
    shares = (
        (F.count_if(F.weekday("day") == weekday) / F.count("*")).alias(name)
        for weekday, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    )
    return (
        unpack_days(build_user_day_bitmaps(staged, as_of))
        .groupBy("user_id")
        .agg(F.count("*").alias("active_days"), *shares)
        .where(F.col("active_days") >= min_active_days)
    )


def cluster_users(shares: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each user's ``cluster_id``, using the lowest-cost model from several k-means runs.

    K-means initialization depends on partitioning and row order. To make clusters reproducible,
    rows are partitioned and sorted by user ID, with a partition count that depends only on the data.
    """
    users, user_count = materialize_with_metric(shares, F.count("*"))
    if user_count == 0:
        return users.withColumn("cluster_id", F.lit(0).cast("bigint"))
    feature_vectors = (
        users.repartition(
            max(_MIN_PARTITIONS, user_count // _USERS_PER_PARTITION), "user_id"
        )
        .sortWithinPartitions("user_id")
        .select(array_to_vector(F.array(*WEEKDAY_SHARE_COLUMNS)).alias("features"))
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    estimators = [KMeans(k=num_clusters, seed=seed, solver="row") for seed in _SEEDS]
    with cached(feature_vectors):
        models = parallel_map(
            users.sparkSession,
            lambda estimator: estimator.fit(feature_vectors),
            estimators,
        )
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / user_count, 2 * _DECIMALS),
    )
    centres = sorted(
        centre.round(_DECIMALS).tolist() for centre in best_model.clusterCenters()
    )
    distances = F.array(*map(_squared_distance, centres))
    return users.withColumn(
        "cluster_id", F.array_position(distances, F.array_min(distances)) - 1
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and centre of each cluster."""
    centre = (F.avg(name).alias(name) for name in WEEKDAY_SHARE_COLUMNS)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("users"), *centre)


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2
        for name, value in zip(WEEKDAY_SHARE_COLUMNS, centre, strict=True)
    )
