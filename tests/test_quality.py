"""Tests for data quality checks, source screening and sampling."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from daybook.definitions import build_standalone_sql
from daybook.plans.queries import sample_users_for_development
from daybook.plans.sampling import is_sampled
from daybook.quality import checks
from daybook.quality.declared import DECLARED_TESTS
from daybook.quality.queries import source_column_profile
from daybook.quality.reports import run_tests
from daybook.quality.screening import screen_sources
from daybook.sources.readers import folder_sources
from daybook.sources.schemas import ACCOUNT_SOURCES, RAW_ACCOUNT_ID
from daybook.staging.models import STAGING_MODELS
from daybook.storage.tables import Table
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    create_df,
    sort_rows,
    collect_sorted,
)


def test_null_handling_per_check_type(spark):
    day = date(2024, 1, 1)
    rows = [
        ("a", day),
        ("a", day),
        ("a", None),
        ("b", None),
        (None, None),
        (None, None),
    ]
    data_tests = [
        checks.Unique("id"),
        checks.NotNull("id"),
        checks.NotNull("day"),
        checks.AcceptedValues("id", ["b"]),
        checks.UniqueCombination("id", "day"),
        checks.DailyGrain("day", "id"),
    ]
    failure_counts = checks.count_failures(
        create_df(spark, "id string, day date", rows), data_tests
    )
    assert list(failure_counts.values()) == [1, 2, 4, 1, 2, 2]


def test_run_tests_continues_after_model_error(spark):
    tests_by_model = {
        "broken": [checks.NotNull("absent")],
        "fine": [checks.NotNull("id")],
    }
    assert collect_sorted(
        run_tests(spark, lambda _: spark.range(3), tests_by_model)
    ) == [
        ("broken", "not_null", "absent", None, False),
        ("fine", "not_null", "id", 0, True),
    ]


def test_screening_splits_valid_and_rejected_rows_without_loss(
    spark, awkward, tmp_path
):
    sources = folder_sources(spark, awkward)
    screen_sources(spark, sources, str(tmp_path))
    valid_sources = screen_sources(spark, sources, str(tmp_path)).kept
    reference_rows = connect_duckdb(awkward).sql(
        build_standalone_sql("screened_source_rows")
    )

    for model in STAGING_MODELS:
        raw_df = sources[model.source]
        valid_df = valid_sources[model.source]
        rejected_df = (
            Table(spark, f"{tmp_path}/rejected/{model.source}").read().drop("reason")
        )
        expected_valid = reference_rows.filter(
            f"reason IS NULL AND source_name = '{model.source}'"
        )
        assert valid_df.dtypes == raw_df.dtypes
        assert collect_sorted(valid_df) == sort_rows(
            expected_valid.select(*raw_df.columns).fetchall()
        )
        assert collect_sorted(valid_df.union(rejected_df)) == collect_sorted(raw_df)
        assert not checks.failed_tests(
            model.stage(valid_df), DECLARED_TESTS[model.name]
        )


def test_empty_sources_are_still_profiled(spark, empty):
    profile = collect_sorted(source_column_profile(spark, empty))
    assert [row[2:] for row in profile] == [(0, 0, 0, 0, None)] * 11


def test_sample_includes_all_rows_for_sampled_users(spark, medium_sample, tmp_path):
    summary = collect_sorted(
        sample_users_for_development(spark, medium_sample, target=str(tmp_path))
    )
    sampled_users = [row[0] for row in summary]
    register = run_reference_sql(medium_sample, "account_register")
    user_by_account = {
        account: user for account, user, *_ in register if user in sampled_users
    }

    counts = [Counter(user_by_account.values())]
    for name in ACCOUNT_SOURCES:
        raw_df = folder_sources(spark, medium_sample)[name]
        account_id_index = raw_df.columns.index(RAW_ACCOUNT_ID)
        expected = [
            row
            for row in collect_sorted(raw_df)
            if row[account_id_index] in user_by_account
        ]
        assert collect_sorted(folder_sources(spark, str(tmp_path))[name]) == expected
        counts.append(
            Counter(user_by_account[row[account_id_index]] for row in expected)
        )
    assert summary == [
        (user, *(count[user] for count in counts)) for user in sampled_users
    ]
    assert sampled_users


def test_sampling_respects_fraction_and_seed(spark):
    user_id = F.col("id").cast("string")
    in_first_sample = is_sampled(user_id, 0.1, seed=0)
    in_second_sample = is_sampled(user_id, 0.1, seed=1)
    sample_size, overlap_size = (
        spark.range(10_000)
        .agg(
            F.count_if(in_first_sample), F.count_if(in_first_sample & in_second_sample)
        )
        .first()
    )
    assert abs(sample_size - 1000) <= 120
    assert abs(overlap_size - 100) <= 40
