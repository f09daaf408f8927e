"""Built-in approximate queries that run on a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.frames import union_by_name
from daybook.settings import AS_OF
from daybook.sketches import accounts, users
from daybook.sources.readers import folder_sources
from daybook.staging.models import STG_CLOSED, STG_REOPENED, STG_TRANSACTIONS
from daybook.staging.staged import stage_folder
from daybook.storage.tables import resolve_table


def approx_active_users(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None
) -> DataFrame:
    """Estimate rolling 7, 30, 90 and 365-day transacting users from stored daily sketches."""
    sketches = users.daily_user_sketches(stage_folder(spark, source_dir), as_of)
    stored_sketches = resolve_table(spark, target, "daily_user_sketches").replace(
        sketches
    )
    return users.estimate_rolling_users(stored_sketches, (7, 30, 90, 365), as_of)


def approx_returning_users(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate how many users transacted in both months of each pair, without storing user IDs."""
    return users.estimate_returning_users(stage_folder(spark, source_dir), as_of)


def approx_daily_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of per-account daily counts by month and type, for limits and alerts."""
    return accounts.estimate_daily_count_quantiles(stage_folder(spark, source_dir))


def approx_heavy_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter accounts per event source: all above 0.2% of its rows, none below 0.1%."""
    sources = folder_sources(spark, source_dir)
    return union_by_name(
        accounts.find_heavy_hitters(model.convert(sources[model.source])).select(
            F.lit(model.source).alias("source_name"), "*"
        )
        for model in (STG_CLOSED, STG_REOPENED, STG_TRANSACTIONS)
    )
