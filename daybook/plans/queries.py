"""Entry points for warehouse-wide jobs that read a directory of Parquet sources."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.marts.rules import FactRules
from daybook.operators.concurrency import parallel_map
from daybook.operators.frames import create_literal_df, union_by_name
from daybook.plans.build import (
    SKIPPED,
    BuildRun,
    ModelResult,
    preview_model,
    raise_on_build_error,
)
from daybook.plans.models import MODELS
from daybook.plans.sampling import sample_sources
from daybook.plans.warehouse import Warehouse
from daybook.quality.reports import run_tests
from daybook.quality.screening import screen_sources
from daybook.settings import AS_OF
from daybook.sources.readers import folder_sources
from daybook.staging.staged import stage_folder
from daybook.storage.scratch import new_scratch_dir


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all eight models and return a summary with each model's published row count.

    Pass the ``target`` and ``run_id`` of an interrupted build to resume it.
    """
    warehouse = Warehouse(spark, target or new_scratch_dir(spark))
    sources = folder_sources(spark, source_dir)
    raise_on_build_error(
        BuildRun(warehouse, sources, FactRules(as_of), run_id=run_id).run()
    )
    return union_by_name(
        warehouse.read(name).select(
            F.lit(name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit(model.materialization).alias("materialization"),
            F.lit(warehouse.schema_of(name)).alias("schema_name"),
            F.count("*").alias("row_count"),
        )
        for name, model in MODELS.items()
    )


def build_with_test_gates(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Run test-gated builds on the raw and the screened sources and report each model's status.

    Models downstream of a model that failed its tests are skipped.
    """
    target = target or new_scratch_dir(spark)
    raw_sources = folder_sources(spark, source_dir)

    def run_gated_build(run_name: str) -> DataFrame:
        sources = (
            raw_sources
            if run_name == "raw"
            else screen_sources(spark, raw_sources, f"{target}/rows").kept
        )
        warehouse = Warehouse(spark, target, f"gated_{run_name}")
        results = BuildRun(warehouse, sources, FactRules(as_of), gated=True).run()
        raise_on_build_error(results)
        report_df = union_by_name(
            _with_row_count(warehouse, result) for result in results
        )
        return report_df.select(F.lit(run_name).alias("run_name"), "*")

    return union_by_name(parallel_map(spark, run_gated_build, ["raw", "screened"]))


def run_data_tests(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Run all declared tests on models computed from the sources, without publishing them."""
    staged = stage_folder(spark, source_dir)
    return run_tests(spark, partial(preview_model, staged, FactRules(as_of)))


def sample_users_for_development(
    spark: SparkSession, source_dir: str, *, seed: int = 0, target: str | None = None
) -> DataFrame:
    """Publish all source rows for a deterministic 10% sample of users, for development builds."""
    sources = folder_sources(spark, source_dir)
    return sample_sources(spark, sources, target or new_scratch_dir(spark), seed=seed)


def _with_row_count(warehouse: Warehouse, result: ModelResult) -> DataFrame:
    if result.status == SKIPPED:
        return create_literal_df(
            warehouse.spark, [(result.model, SKIPPED)], "model string, status string"
        )
    return warehouse.read(result.model).select(
        F.lit(result.model).alias("model"),
        F.lit(result.status).alias("status"),
        F.lit(result.failed_tests).cast("bigint").alias("failed_tests"),
        F.count("*").alias("row_count"),
    )
