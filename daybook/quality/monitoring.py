"""Raw source monitoring: column profiles, load lateness and orphan events."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null, total
from daybook.functions.times import as_timestamp, utc_date
from daybook.operators.frames import union_by_name
from daybook.operators.spans import fill_missing_days
from daybook.sources.readers import Sources, loaded_at
from daybook.sources.schemas import CREATED, LOADED_AT
from daybook.staging.models import STAGING_MODELS, STG_CREATED, StagingModel

# Rows normally arrive in the next day's load, so a one-day lag is not late.
LATE_THRESHOLD_DAYS = 2


def profile_columns(sources: Sources) -> DataFrame:
    """Return row, null, failed-cast and distinct counts and the max length per raw column."""
    value_counts = union_by_name(
        _value_counts(sources[model.source], model) for model in STAGING_MODELS
    )
    row_count = F.col("rows")
    return value_counts.groupBy("source_name", "column_name").agg(
        total(row_count).alias("row_count"),
        total(F.when(F.isnull("value"), row_count)).alias("null_count"),
        total(F.when(F.col("is_unreadable"), row_count)).alias("unreadable_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )


def _value_counts(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    """Count rows per value of each column in a single scan. Only distinct values are cast."""
    names = [column.raw for column in model.conversions]
    grouped_df = raw_df.groupingSets([[name] for name in names], *names).agg(
        F.count("*").alias("rows"),
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names)).alias(
            "column_name"
        ),
    )
    staged_cols = model.columns(grouped_df)
    cast_failures = [
        F.isnotnull(column.raw) & staged_cols[column.name].isNull()
        for column in model.conversions
    ]
    value_counts = grouped_df.select(
        "column_name",
        "rows",
        F.coalesce(*(F.col(name).cast("string") for name in names)).alias("value"),
        F.greatest(*cast_failures).alias("is_unreadable"),
    )
    # Add a placeholder row per column so that an empty source still appears in the profile.
    placeholders = raw_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(names)).alias("column_name")
    )
    return union_by_name([value_counts, placeholders]).withColumn(
        "source_name", F.lit(model.source)
    )


def measure_load_lateness(sources: Sources) -> DataFrame:
    """Return row counts and event-to-load lag in days, per source and load date.

    Dates without a load are reported with 0 rows so that outages are visible. The percentile is
    exact, computed from a histogram with one row per distinct lag.
    """
    lags = union_by_name(
        _compute_load_lags(sources[model.source], model) for model in STAGING_MODELS
    )
    lag, row_count = F.col("lag"), F.col("count")
    dated_count = F.when(lag.isNotNull(), row_count)
    load_window = Window.partitionBy("source_name", "date_day")
    running_count = F.sum(dated_count).over(load_window.orderBy(lag))
    total_count = F.sum(dated_count).over(load_window)
    histogram = lags.groupBy("source_name", "date_day", "lag").count()
    load_stats = (
        histogram.withColumn("covers_most", running_count * 100 >= total_count * 95)
        .groupBy("source_name", "date_day")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(lag.isNull(), row_count)).alias("undated_rows"),
            F.sum(F.when(lag >= LATE_THRESHOLD_DAYS, row_count)).alias("late_rows"),
            F.min(F.when(F.col("covers_most"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
    return fill_missing_days(load_stats, ["source_name"]).select(
        "source_name",
        F.col("date_day").alias("load_date"),
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "undated_rows", "late_rows")
        ),
        "p95_lag_days",
        "max_lag_days",
    )


def _compute_load_lags(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    converted_df = model.convert(raw_df, utc_date(loaded_at(raw_df)).alias("date_day"))
    lag = F.datediff("date_day", utc_date(as_timestamp(converted_df, model.time)))
    return converted_df.select(
        F.lit(model.source).alias("source_name"),
        "date_day",
        lag.cast("bigint").alias("lag"),
    )


def find_orphan_accounts(sources: Sources) -> DataFrame:
    """Return the account IDs in each event source that have no creation record.

    The marts exclude these accounts. ``has_near_match`` flags IDs that differ from a created ID
    only in padding or case, which indicates an upstream bug rather than a missing creation record.
    """
    created_ids = STG_CREATED.stage(sources[CREATED]).select("account_id").distinct()
    normalized_ids = created_ids.select(
        _normalized_account_id().alias("loose_id"), F.lit(True).alias("near")
    ).distinct()
    events = union_by_name(
        model.convert(
            sources[model.source],
            F.lit(model.source).alias("source_name"),
            loaded_at(sources[model.source]).alias(LOADED_AT),
        )
        for model in STAGING_MODELS
        if model is not STG_CREATED
    )
    account_stats = events.groupBy("source_name", "account_id").agg(
        F.count("*").alias("row_count"),
        F.min(LOADED_AT).alias("first_loaded_at"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )
    return (
        account_stats.where(F.isnotnull("account_id"))
        .join(created_ids, "account_id", "left_anti")
        .withColumn("loose_id", _normalized_account_id())
        .join(normalized_ids, "loose_id", "left")
        .select(*account_stats.columns, F.isnotnull("near").alias("has_near_match"))
    )


def _normalized_account_id() -> Column:
    return F.translate(
        F.trim("account_id"), string.ascii_uppercase, string.ascii_lowercase
    )
