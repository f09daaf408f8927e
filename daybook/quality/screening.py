"""Split each raw source into rows that pass every staging test and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.concurrency import parallel_map
from daybook.operators.frames import union_by_name
from daybook.operators.skew import flag_first, split_duplicate_candidates
from daybook.settings import ACCEPTED_TYPES
from daybook.sources.readers import Sources, StoredSources, folder_sources, loaded_at
from daybook.sources.schemas import COLUMNS, LOADED_AT, RAW_ACCOUNT_ID
from daybook.staging.models import STAGING_MODELS, STG_CREATED, StagingModel
from daybook.storage.scratch import materialize
from daybook.storage.tables import Table


@dataclass(frozen=True)
class ScreeningResult:
    """The valid rows, usable as build sources, and a report of the rejected rows."""

    kept: StoredSources
    rejected: DataFrame


def with_rejection_reason(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    """Add a rejection ``reason`` column to the raw rows, which is null for rows to keep.

    Among valid rows with a duplicate key, the earliest loaded row is kept.
    """
    staged_cols = model.columns(raw_df)
    error = F.when(staged_cols["account_id"].isNull(), "null_account")
    key_cols = {"_account": staged_cols["account_id"]}
    if model is STG_CREATED:
        error = error.when(
            ~staged_cols["account_type"].isin(*ACCEPTED_TYPES), "bad_type"
        )
    else:
        error = error.when(staged_cols[model.time].isNull(), "bad_time")
        key_cols["_time"] = staged_cols[model.time]

    # Include the error in the deduplication key so an invalid row never displaces a valid one.
    sort_order = [
        F.asc_nulls_last(name) for name in (LOADED_AT, *COLUMNS[model.source])
    ]
    candidates_df, unique_df = split_duplicate_candidates(
        raw_df.withColumns(key_cols | {"_fault": error}), [*key_cols, "_fault"]
    )
    ranked_df = flag_first(candidates_df, [*key_cols, "_fault"], sort_order, "_first")
    flagged_df = union_by_name([ranked_df, unique_df.withColumn("_first", F.lit(True))])
    reason = F.coalesce("_fault", F.when(~F.col("_first"), "repeated_key"))
    return flagged_df.select(*raw_df.columns, reason.alias("reason"))


def screen_sources(
    spark: SparkSession, sources: Sources, target: str
) -> ScreeningResult:
    """Split each source into ``<target>/kept/<name>`` and ``<target>/rejected/<name>``.

    Valid rows keep the source schema, and rejected rows get an extra ``reason`` column. A rerun
    overwrites both tables.
    """

    def screen_source(model: StagingModel) -> DataFrame:
        screened_df = materialize(with_rejection_reason(sources[model.source], model))
        valid_df = screened_df.where(F.isnull("reason")).drop("reason")
        Table(spark, f"{target}/kept/{model.source}").replace(valid_df)
        quarantine_table = Table(spark, f"{target}/rejected/{model.source}")
        rejected_df = quarantine_table.replace(screened_df.where(F.isnotnull("reason")))
        return rejected_df.select(
            F.lit(model.source).alias("source_name"),
            F.col(RAW_ACCOUNT_ID).cast("string"),
            F.col(model.raw_time).cast("string").alias("raw_time"),
            loaded_at(rejected_df).alias(LOADED_AT),
            "reason",
        )

    rejected_dfs = parallel_map(spark, screen_source, STAGING_MODELS)
    return ScreeningResult(
        folder_sources(spark, f"{target}/kept"), union_by_name(rejected_dfs)
    )
