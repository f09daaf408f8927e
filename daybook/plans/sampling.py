"""Deterministic user-level sampling of the sources for development builds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.numbers import total
from daybook.operators.concurrency import parallel_map
from daybook.operators.skew import skewed_semi_join
from daybook.sources.readers import Sources
from daybook.sources.schemas import CLOSED, CREATED, REOPENED, TRANSACTIONS
from daybook.staging.models import STAGING_MODELS, StagingModel
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table

_NUM_HASH_BUCKETS = 1_000_000

_ROW_COUNT_COLUMNS = {
    CREATED: "created_rows",
    CLOSED: "closed_rows",
    REOPENED: "reopened_rows",
    TRANSACTIONS: "transaction_rows",
}


def is_sampled(user_id: Column, fraction: float, seed: int) -> Column:
    """Return whether a user is in the sample, based only on a hash of the user ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 through 1, not {fraction}")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), user_id), F.lit(_NUM_HASH_BUCKETS)
    )
    return user_id.isNotNull() & (hash_bucket < fraction * _NUM_HASH_BUCKETS)


def sample_sources(
    spark: SparkSession,
    sources: Sources,
    target: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Publish all raw rows for the sampled users' accounts to ``target``, keeping the raw schemas.

    Returns each sampled user's account count and published row count per source.
    """
    accounts = StagedSources(sources).accounts.select("account_id", "user_id")
    sampled_accounts = materialize(
        accounts.where(is_sampled(F.col("user_id"), fraction, seed))
    )

    def publish_sample(model: StagingModel) -> DataFrame:
        raw_df = sources[model.source]
        keyed_df = raw_df.withColumn("account_id", model.columns(raw_df)["account_id"])
        sampled_df = skewed_semi_join(keyed_df, sampled_accounts, "account_id").select(
            *raw_df.columns
        )
        published_df = Table(spark, f"{target}/{model.source}").replace(sampled_df)
        row_count = F.count("*").alias(_ROW_COUNT_COLUMNS[model.source])
        return model.convert(published_df).groupBy("account_id").agg(row_count)

    account_counts = sampled_accounts
    for source_counts in parallel_map(spark, publish_sample, STAGING_MODELS):
        account_counts = account_counts.join(source_counts, "account_id", "left")
    return account_counts.groupBy("user_id").agg(
        F.count("*").alias("accounts"),
        *(total(name).alias(name) for name in _ROW_COUNT_COLUMNS.values()),
    )
