"""Jobs must not shuffle or aggregate more data than their results require."""

from unittest import mock

from pyspark.sql import functions as F

from daybook.operators.day_sets import has_repeated_days
from daybook.operators.frames import null_safe_anti_join
from daybook.operators.running import add_running_aggregates, inclusive_scan, time_block
from daybook.operators.sizing import estimate_partition_count
from daybook.operators.skew import flag_first, split_candidates
from daybook.quality.checks import DailyGrain, Unique
from daybook.quality.screening import with_rejection_reason
from daybook.sources.readers import folder_sources
from daybook.staging.models import STG_TRANSACTIONS
from tests.support import physical_plan, collect_sorted, write_sources


def test_one_hour_burst_is_split_into_blocks_and_summed_in_order(spark):
    burst_df = spark.range(36_000).withColumns(
        {"key": F.lit("hot"), "at": F.timestamp_millis(100 * F.col("id"))}
    )
    block_sizes_df = burst_df.groupBy(time_block("at")).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 100

    running_counts_df = add_running_aggregates(
        burst_df,
        ["key"],
        ["at"],
        time_block("at"),
        seen=inclusive_scan(F.sum, F.lit(1)),
    )
    assert running_counts_df.where("seen = id + 1").count() == 36_000


def test_rows_are_prefiltered_before_anti_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300).selectExpr("id div 3 AS account", "id % 3 AS day")
    delete_keys_df = spark.range(22, 23).selectExpr(
        "id div 3 AS account", "id % 3 AS day"
    )
    candidates_df, _ = split_candidates(df, delete_keys_df, ["account"])
    remaining_df = null_safe_anti_join(
        candidates_df, delete_keys_df, ["account", "day"]
    )
    plan = physical_plan(remaining_df)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert collect_sorted(remaining_df) == [(7, 0), (7, 2)]


def test_only_rows_with_duplicate_keys_are_ranked_or_counted(spark, tmp_path):
    rows = [("2024-06-20", f"account-{n}", "1") for n in [*range(200), 7]]
    sources = folder_sources(spark, write_sources(tmp_path, account_transactions=rows))
    raw_df = sources[STG_TRANSACTIONS.source]
    unique_check = Unique("account_id_hashed")
    with mock.patch(
        "daybook.quality.screening.flag_first", wraps=flag_first
    ) as flag_first_spy:
        reason_counts_df = (
            with_rejection_reason(raw_df, STG_TRANSACTIONS).groupBy("reason").count()
        )
        assert collect_sorted(reason_counts_df) == [(None, 200), ("repeated_key", 1)]
    with mock.patch.object(
        unique_check, "failures", wraps=unique_check.failures
    ) as failures_spy:
        assert unique_check.count_failures(raw_df) == 1
    assert [
        spy.call_args.args[0].count() for spy in (flag_first_spy, failures_spy)
    ] == [2, 2]


def test_candidate_filter_stays_selective_when_all_buckets_are_occupied(
    spark, monkeypatch
):
    monkeypatch.setattr("daybook.operators.skew.CANDIDATE_BUCKETS", 25)
    candidates_df, non_candidates_df = split_candidates(
        spark.range(10_000), spark.range(100), ["id"]
    )
    assert candidates_df.where("id < 100").count() == 100
    assert candidates_df.count() == 10_000 - non_candidates_df.count() < 500


def test_daily_grain_uses_hashed_keys_and_handles_collisions(spark):
    # Hashing skips nulls, so these two keys have the same hash.
    df = spark.range(2).selectExpr(
        "DATE '2024-06-20' AS day",
        "if(id = 0, 'a', NULL) AS one",
        "if(id = 1, 'a', NULL) AS other",
    )
    with mock.patch(
        "daybook.quality.checks.has_repeated_days", wraps=has_repeated_days
    ) as repeated_days_spy:
        assert DailyGrain("day", "one", "other").count_failures(df) == 0
    assert [dtype for _, dtype in repeated_days_spy.call_args.args[0].dtypes] == [
        "date",
        "bigint",
    ]


def test_partition_count_scales_with_rows_for_highly_compressed_data(spark, tmp_path):
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    spark.range(250_000 * min_partitions).selectExpr("id % 2 AS key").write.parquet(
        f"{tmp_path}/a [b]"
    )
    assert (
        estimate_partition_count(spark.read.parquet(f"{tmp_path}/*")) >= min_partitions
    )
