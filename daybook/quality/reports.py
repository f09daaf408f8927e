"""Run the declared data tests and report their failures."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import as_timestamp
from daybook.operators.concurrency import parallel_map
from daybook.operators.frames import create_literal_df, union_by_name
from daybook.quality.checks import (
    AcceptedValues,
    DataTest,
    NotNull,
    Unique,
    UniqueCombination,
    count_failures,
)
from daybook.quality.declared import DECLARED_TESTS
from daybook.sources.readers import Sources
from daybook.staging.models import STAGING_MODELS, StagingModel

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "model string, test_name string, column_names string, failures bigint"


def run_tests(
    spark: SparkSession,
    read_model: Callable[[str], DataFrame],
    tests_by_model: Mapping[str, Sequence[DataTest]] = DECLARED_TESTS,
) -> DataFrame:
    """Run the tests and return one row per test with a ``failures`` count and ``passed`` flag.

    Failures do not abort the run. If a model cannot be read, its tests fail with a null count.
    """

    def run_model_tests(model: str) -> list[tuple]:
        try:
            counts = count_failures(read_model(model), tests_by_model[model])
        except (PySparkException, Py4JError, FileNotFoundError):
            log.exception("%s could not be tested", model)
            counts = dict.fromkeys(tests_by_model[model])
        return [
            (model, test.name, ",".join(test.columns), n) for test, n in counts.items()
        ]

    results = [
        row
        for rows in parallel_map(spark, run_model_tests, tests_by_model)
        for row in rows
    ]
    report_df = create_literal_df(spark, results, _RESULT_SCHEMA)
    return report_df.withColumn("passed", F.col("failures").eqNullSafe(0))


def find_duplicate_values(sources: Sources) -> DataFrame:
    """Return the values that fail a staging model's uniqueness test, with row counts."""
    return union_by_name(
        test.failures(df).select(
            F.lit(model.name).alias("model"),
            F.lit(test.columns[0]).alias("column_name"),
            F.col(test.columns[0]).alias("failing_value"),
            "n_records",
        )
        for model, df, tests in _iter_staging_tests(sources, Unique)
        for test in tests
    )


def find_duplicate_combinations(sources: Sources) -> DataFrame:
    """Return the (account, time) pairs that violate a staging model's grain, with row counts."""
    return union_by_name(
        test.failures(df).select(
            F.lit(model.name).alias("model"),
            "account_id",
            as_timestamp(df, model.time).alias("event_at"),
            "n_records",
        )
        for model, df, tests in _iter_staging_tests(sources, UniqueCombination)
        for test in tests
    )


def find_unaccepted_values(sources: Sources) -> DataFrame:
    """Return the values outside a staged column's accepted set, with row counts."""
    return union_by_name(
        test.failures(df)
        for _, df, tests in _iter_staging_tests(sources, AcceptedValues)
        for test in tests
    )


def find_null_violations(sources: Sources) -> DataFrame:
    """Return one row per staged row and failed not-null test, scanning each source once."""
    violation_dfs = []
    for model, df, tests in _iter_staging_tests(sources, NotNull):
        null_col_names = [F.when(test.is_broken(), test.columns[0]) for test in tests]
        violation_dfs.append(
            df.where(F.coalesce(*null_col_names).isNotNull()).select(
                F.lit(model.name).alias("model"),
                F.explode(F.array_compact(F.array(*null_col_names))).alias(
                    "column_name"
                ),
                "account_id",
                as_timestamp(df, model.time).alias("event_at"),
            )
        )
    return union_by_name(violation_dfs)


def _iter_staging_tests(
    sources: Sources, test_type: type[DataTest]
) -> Iterator[tuple[StagingModel, DataFrame, list]]:
    """Yield ``(model, staged DataFrame, tests)`` for each model with tests of the given type."""
    for model in STAGING_MODELS:
        if tests := [
            test for test in DECLARED_TESTS[model.name] if test.name == test_type.name
        ]:
            yield model, model.stage(sources[model.source]), tests
