"""Tests for warehouse builds: schema routing, retries, restarts, data test gates and the CLI."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from daybook.cli import main
from daybook.definitions import build_standalone_sql
from daybook.marts.rules import FactRules
from daybook.plans.build import BuildRun
from daybook.plans.models import (
    DIM_ACCOUNTS,
    DIM_USERS,
    FACT,
    MODELS,
    STAGING_VIEWS,
    WIDE,
)
from daybook.plans.queries import build_with_test_gates
from daybook.plans.warehouse import Warehouse
from daybook.sources.readers import MissingColumnError, catalog_sources, folder_sources
from daybook.sources.schemas import ACCOUNT_SOURCES
from daybook.storage.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    failing_publish,
    physical_plan,
    collect_sorted,
    write_source_rows,
    write_sources,
)

RULES = FactRules(date(2024, 1, 4))
TABLES = (FACT, DIM_ACCOUNTS, DIM_USERS, WIDE)


@pytest.fixture
def clean(tmp_path):
    return write_sources(
        tmp_path / "raw",
        account_created=[
            ("a", "u", "uk_retail", "2024-01-01"),
            ("b", "u", None, "2024-01-02"),
        ],
        account_closed=[("a", "2024-01-02")],
        account_reopened=[("a", "2024-01-03")],
        account_transactions=[("2024-01-01", "a", "2")],
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), tmp_path.name)


@pytest.fixture
def command(warehouse, clean):
    """Return a function that runs a CLI command against the clean sources and test warehouse."""
    location_args = [
        "--sources",
        clean,
        "--target",
        warehouse.folder,
        "--schema",
        warehouse.schema,
    ]
    return lambda name, *options: main([name, *location_args, *options])


def statuses_by_model(outcomes):
    return {outcome.model: outcome.status for outcome in outcomes}


def table_versions(warehouse):
    return [warehouse.table(name).version.number for name in TABLES]


def test_publishes_each_model_to_configured_schema_with_expected_rows(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(
        spark, str(tmp_path), "main", {WIDE: " serving "}, {FACT: "days"}
    )
    outcomes = BuildRun(warehouse, folder_sources(spark, awkward)).run()

    assert statuses_by_model(outcomes) == dict.fromkeys(MODELS, "built")
    qualified_names = {name: f"main.{name}" for name in MODELS} | {
        WIDE: f"serving.{WIDE}",
        FACT: "main.days",
    }
    for model, name in qualified_names.items():
        assert_same_rows(
            collect_sorted(spark.table(name)), run_reference_sql(awkward, model)
        )
        assert all(field.metadata["comment"] for field in spark.table(name).schema)


def test_failed_model_is_retried_once_then_downstream_models_are_skipped(
    spark, warehouse, clean
):
    with failing_publish(FACT, OSError, times=1), failing_publish(
        DIM_ACCOUNTS, OSError, times=2
    ):
        statuses = statuses_by_model(
            BuildRun(warehouse, folder_sources(spark, clean), RULES).run()
        )
    assert [statuses[name] for name in TABLES] == ["built", "error", "built", "skipped"]


def test_restart_builds_only_unfinished_models(spark, warehouse, clean):
    def run_build(run_id):
        return BuildRun(
            warehouse, folder_sources(spark, clean), RULES, run_id=run_id
        ).run()

    with failing_publish(DIM_USERS), pytest.raises(SimulatedCrash):
        run_build("first")
    assert table_versions(warehouse) == [1, 1, 0, 0]
    run_build("first")
    assert table_versions(warehouse) == [1, 1, 1, 1]
    resumed_rows = collect_sorted(warehouse.read(WIDE))
    run_build("second")
    assert table_versions(warehouse) == [2, 2, 2, 2]
    assert collect_sorted(warehouse.read(WIDE)) == resumed_rows


def test_reads_catalog_sources_and_validates_columns_before_building(
    spark, warehouse, clean
):
    spark.sql("CREATE SCHEMA landing")
    for name in ACCOUNT_SOURCES:
        source_df = folder_sources(spark, clean)[name].drop("loaded_at")
        source_df.write.format("csv").saveAsTable(f"landing.{name}")
    BuildRun(warehouse, catalog_sources(spark, "landing"), RULES).run([FACT])
    assert warehouse.read(FACT).count() == 5

    spark.range(1).write.mode("overwrite").saveAsTable("landing.account_closed")
    with pytest.raises(MissingColumnError, match="account_closed"):
        BuildRun(warehouse, catalog_sources(spark, "landing"), RULES).run()
    assert table_versions(warehouse) == [1, 0, 0, 0]


def expected_gated_outcomes(run_name, folder):
    """Compute the expected outcomes of a gated build of ``folder`` from the reference SQL."""
    failure_counts = Counter(
        row[0] for row in run_reference_sql(folder, "run_data_tests") if not row[-1]
    )
    row_counts = {
        row[0]: row[-1] for row in run_reference_sql(folder, "build_warehouse")
    }
    outcomes = {}
    for name, model in MODELS.items():
        if all(outcomes[upstream][0] == "passed" for upstream in model.depends_on):
            outcomes[name] = (
                "failed" if failure_counts[name] else "passed",
                failure_counts[name],
                row_counts[name],
            )
        else:
            outcomes[name] = ("skipped", None, None)
    return [(run_name, name, *outcome) for name, outcome in outcomes.items()]


def test_gated_build_skips_fact_for_raw_sources_but_builds_it_for_screened(
    spark, awkward, tmp_path
):
    valid_rows = (
        connect_duckdb(awkward)
        .sql(build_standalone_sql("screened_source_rows"))
        .filter("reason IS NULL")
    )
    screened_folder = write_source_rows(tmp_path, valid_rows)
    expected = expected_gated_outcomes("raw", awkward) + expected_gated_outcomes(
        "screened", screened_folder
    )

    assert {("raw", FACT, "skipped"), ("screened", FACT, "passed")} <= {
        row[:3] for row in expected
    }
    assert collect_sorted(build_with_test_gates(spark, awkward)) == sorted(expected)


def test_failures_set_exit_code_and_leave_skipped_tables_unchanged(
    command, warehouse, tmp_path
):
    assert command("build", "--as-of", "2024-01-04", "--gated") == 0
    assert command("test") == 0

    write_sources(tmp_path / "raw", account_reopened=[(None, "2024-01-03")])
    assert command("test", "--select", *STAGING_VIEWS) == 1
    assert command("build", "--as-of", "2024-01-05", "--gated") == 1
    assert command("build", "--gated", "--select", "stg_account_reopened", WIDE) == 1
    assert table_versions(warehouse) == [1, 1, 1, 1]
    assert warehouse.read(WIDE).count() == 5


def test_refresh_and_backfill_update_existing_build(command, warehouse, tmp_path):
    def collect_daily_counts(model):
        account_df = warehouse.read(model).where("account_id = 'b'")
        return dict(
            collect_sorted(
                account_df.selectExpr("day(date_day)", "number_of_transactions")
            )
        )

    assert command("refresh") == 2
    assert command("build", "--as-of", "2024-01-04", "--select", *TABLES) == 0
    late_row = ("2024-01-03", "b", "7", datetime(2024, 1, 5))
    write_sources(tmp_path / "raw", account_transactions=[late_row])

    assert command("refresh", "--as-of", "2024-01-05") == 0
    assert (
        collect_daily_counts(FACT)
        == collect_daily_counts(WIDE)
        == {2: None, 3: 7, 4: None}
    )
    totals_df = warehouse.read(DIM_ACCOUNTS).select(
        "account_id", "total_account_transactions"
    )
    assert collect_sorted(totals_df) == [("a", 2), ("b", 7)]
    assert warehouse.read(DIM_USERS).first().total_active_accounts_last_7_days == 2

    write_sources(tmp_path / "raw", account_transactions=[late_row])
    assert (
        command("backfill", "--first-day", "2024-01-03", "--last-day", "2024-01-03")
        == 0
    )
    assert collect_daily_counts(WIDE) == {2: None, 3: 14, 4: None}


def test_wide_table_stays_consistent_with_stored_fact(
    spark, warehouse, clean, tmp_path
):
    def run_build(select=TABLES, rules=RULES, run_id=None):
        sources = folder_sources(spark, clean)
        return statuses_by_model(
            BuildRun(warehouse, sources, rules, retries=0, run_id=run_id).run(select)
        )

    def assert_wide_matches_fact():
        fact_df = warehouse.read(FACT)
        common_columns = [
            name for name in fact_df.columns if name in warehouse.read(WIDE).columns
        ]
        assert collect_sorted(
            warehouse.read(WIDE).select(*common_columns)
        ) == collect_sorted(fact_df.select(*common_columns))
        assert warehouse.read(WIDE).where("account_type IS NULL").isEmpty()

    with failing_publish(WIDE), pytest.raises(SimulatedCrash):
        run_build(run_id="stopped")
    write_sources(tmp_path / "raw", account_created=[("c", "v", None, "2023-12-30")])
    run_build(run_id="stopped")
    assert_wide_matches_fact()
    run_build([WIDE], FactRules(date(2024, 2, 1), exact=True))
    assert_wide_matches_fact()
    assert run_build([FACT, WIDE])[WIDE] == "error"
    run_build([DIM_ACCOUNTS, DIM_USERS, WIDE])
    assert_wide_matches_fact()

    single_day_df = warehouse.read(WIDE).where("date_day = '2023-12-31'")
    assert re.search(
        r"PartitionFilters: [^]]*\(part#\d+ = 202312\)", physical_plan(single_day_df)
    )
    assert single_day_df.count() == 1


def test_views_return_same_rows_after_source_column_types_change(
    spark, warehouse, clean, tmp_path
):
    def write_with_types(**column_types):
        for name in ACCOUNT_SOURCES:
            raw_df = folder_sources(spark, clean)[name]
            casts = {
                c: raw_df[c].cast(dtype)
                for c, dtype in column_types.items()
                if c in raw_df.columns
            }
            raw_df.withColumns(casts).write.mode("overwrite").parquet(
                f"{tmp_path}/{name}.parquet"
            )

    write_with_types()
    BuildRun(warehouse, folder_sources(spark, str(tmp_path)), RULES).run(
        list(STAGING_VIEWS)
    )
    expected = [collect_sorted(warehouse.read(view)) for view in STAGING_VIEWS]
    time_column_types = {
        "created_ts": "timestamp_ntz",
        "closed_ts": "date",
        "reopened_ts": "binary",
    }
    write_with_types(
        **time_column_types,
        date="date",
        transactions_num="double",
        account_id_hashed="binary",
    )
    assert [collect_sorted(warehouse.read(view)) for view in STAGING_VIEWS] == expected


@pytest.mark.parametrize(
    ("words", "table", "rows"),
    [
        (["upsert"], "dim_accounts_current", 2),
        (["merge-counts", "--loaded-before", "2024-01-02"], "daily_counts", 1),
        (["stream", "daily-totals"], "daily_totals", 1),
        (["query", "users_daily", "--as-of", "2024-01-03"], "users_daily", 3),
    ],
)
def test_commands_publish_tables_to_target_directory(
    spark, clean, tmp_path, words, table, rows
):
    assert main([*words, "--sources", clean, "--target", str(tmp_path)]) == 0
    assert Table(spark, str(tmp_path / table)).read().count() == rows


def test_query_command_does_not_overwrite_existing_output(spark, clean, tmp_path):
    argv = [
        "query",
        "account_register",
        "--sources",
        clean,
        "--output",
        str(tmp_path / "out"),
    ]
    assert [main(argv), main(argv)] == [0, 2]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The wide self-serve table" in capsys.readouterr().out
