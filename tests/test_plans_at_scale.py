"""Tests for physical plan structure when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.catalogue import discover_queries
from daybook.feed.messages import validate_messages
from daybook.marts.dimensions import build_account_dimension
from daybook.marts.fact import snapshot_fact
from daybook.marts.rollups import user_days
from daybook.marts.rules import FactRules
from daybook.marts.wide import wide_table
from daybook.sources.schemas import FEED
from daybook.staging.daily import daily_totals, get_positive_counts
from daybook.staging.staged import stage_folder
from daybook.storage.tables import Table
from tests.support import physical_plan, write_sources

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture
def staged(spark, settings, small_sample):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return stage_folder(spark, small_sample)


@pytest.fixture
def plan_of_many_tasks(spark, tmp_path, monkeypatch):
    """Return a function that gets a query's plan with transactions sized for hundreds of tasks."""
    monkeypatch.setattr("daybook.operators.sizing.FILE_BYTES_PER_TASK", 4)
    source_dir = write_sources(
        tmp_path / "a b", account_transactions=[("2024-06-20", "a", "1")]
    )
    return lambda name: physical_plan(discover_queries()[name](spark, source_dir))


@pytest.mark.parametrize("model", [snapshot_fact, wide_table, user_days])
def test_no_shuffle_sort_or_join_after_daily_expansion(staged, model):
    plan = physical_plan(model(staged, FactRules()))
    after_expansion, expansion, _ = plan.partition("sequence(")
    assert expansion
    assert not re.search("Exchange|Sort|Join", after_expansion)
    assert plan.count("FileScan parquet [date#") == 1
    assert not SLOW_OPERATORS.search(plan)


def test_wide_table_joins_spans_once_without_reshuffling(staged):
    plan = physical_plan(wide_table(staged, FactRules(exact=True)))
    after_windows, window, _ = plan.partition("- Window ")
    assert window
    assert after_windows.count("Join") == 1
    assert "Exchange" not in after_windows


@pytest.mark.parametrize("waves", [1, 3])
def test_write_task_count_is_multiple_of_default_parallelism(
    spark, settings, tmp_path, monkeypatch, waves
):
    monkeypatch.setattr("daybook.operators.sizing.FILE_ROWS_PER_TASK", 500)
    settings(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    num_tasks = waves * spark.sparkContext.defaultParallelism
    source_path = str(tmp_path / "source")
    spark.range(1_900 * num_tasks).write.parquet(source_path)
    df = (
        spark.read.parquet(source_path)
        .distinct()
        .withColumn("task", F.spark_partition_id())
    )
    stored_df = Table(spark, str(tmp_path / "table"), "id % 2").replace(
        df, in_waves=True
    )
    assert (stored_df.count(), stored_df.select("task").distinct().count()) == (
        1_900 * num_tasks,
        num_tasks,
    )


def test_fact_preaggregates_by_day_and_sorts_by_account_once(staged):
    plan = physical_plan(snapshot_fact(staged, FactRules()))
    daily_agg_pattern = (
        r"hashpartitioning\(account_id#\d+, day#\d+.*\n.*partial_sum\(transactions"
    )
    assert re.search(daily_agg_pattern, plan)
    assert (
        len(
            re.findall(
                r"Sort \[account_id#\d+ ASC NULLS FIRST, (?:day|valid_from)#", plan
            )
        )
        == 1
    )


def test_account_dimension_shuffles_only_partial_aggregates(staged):
    shuffle_inputs = re.findall(
        r"Exchange .*\n(.*)", physical_plan(build_account_dimension(staged))
    )
    assert shuffle_inputs
    assert all("Aggregate" in child for child in shuffle_inputs)


def test_filters_do_not_reparse_counts_or_dates(staged):
    rules = FactRules()
    plan = physical_plan(
        daily_totals(get_positive_counts(staged.transactions, rules.start, rules.as_of))
    )
    assert plan.count("RLIKE") == 2
    assert "md5" not in plan
    assert "loaded_at" not in plan


def test_status_filter_does_not_reparse_payload(staged):
    accepted_df = validate_messages(staged.sources[FEED]).where("status = 'accepted'")
    assert physical_plan(accepted_df).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "account_status_at_instant",
        "lifecycle_sequence_faults",
        "user_open_periods",
        "reopen_rates",
    ],
)
def test_event_history_windows_are_partitioned_into_blocks(
    spark, staged, small_sample, name
):
    plan = physical_plan(discover_queries()[name](spark, small_sample))
    windows = [line for line in plan.splitlines() if "- Window " in line]
    assert windows
    assert all(re.search(r"_block#|day#\d+ ASC", window) for window in windows)
    assert not SLOW_OPERATORS.search(plan)


def test_activity_streaks_partition_count_scales_with_input_size(plan_of_many_tasks):
    repartition_pattern = (
        r"hashpartitioning\(account_id#\d+, \d{3,}\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, plan_of_many_tasks("activity_streaks"))


@pytest.mark.parametrize(
    "name",
    [
        "dq_unique",
        "dq_unique_combination",
        "account_status_at_instant",
        "transaction_spikes",
    ],
)
def test_transactions_are_repartitioned_before_aggregation(plan_of_many_tasks, name):
    above_scan, scan, _ = plan_of_many_tasks(name).partition("FileScan parquet [date#")
    scan_stage = above_scan.rpartition("Exchange ")[2]
    assert scan
    assert re.match(r"hashpartitioning\(.*, \d{3,}\), REPARTITION_BY_NUM", scan_stage)
    assert "Aggregate" not in scan_stage
