"""Tests for published tables and scratch storage."""

from contextlib import ExitStack
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from daybook.quality.checks import DataTestError, Unique, blocking_audit
from daybook.session import preferring
from daybook.storage.scratch import materialize, new_scratch_dir
from daybook.storage.tables import Table
from tests.support import SimulatedCrash, failing_publish, create_df, collect_sorted


@pytest.fixture
def numbers(spark):
    return lambda *values: create_df(spark, "id int", [(value,) for value in values])


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, as a separate job would."""
    return lambda: Table(spark, str(tmp_path / "with space" / "numbers"), "id div 10")


def collect_ids(df):
    return [value for (value,) in collect_sorted(df)]


def test_previous_version_remains_readable_after_replace(reopen, numbers):
    previous_df = reopen().replace(numbers(1, 12))
    reopen().replace(numbers(3))
    assert (collect_ids(previous_df), collect_ids(reopen().read())) == ([1, 12], [3])
    assert len(reopen().superseded_folders()) == 1


def test_crashed_write_or_failed_audit_preserves_previous_version(reopen, numbers):
    reopen().replace(numbers(1), {"load": 1})
    with failing_publish("numbers"), pytest.raises(SimulatedCrash):
        reopen().append(numbers(2), {"load": 2})
    with pytest.raises(DataTestError, match=r"unique\(id\)"):
        reopen().replace(numbers(5, 5), audit=blocking_audit([Unique("id")]))
    assert (collect_ids(reopen().read()), reopen().notes) == ([1], {"load": 1})


def test_merge_rewrites_only_affected_partitions(spark, reopen, numbers):
    reopen().replace(numbers(1, 2, 11, 21))
    unaffected_files = reopen().read([1, 2]).inputFiles()
    reopen().merge(numbers(2, 3, 31), lambda df: df.distinct())
    assert reopen().read([1, 2]).inputFiles() == unaffected_files
    assert (
        collect_ids(reopen().read())
        == collect_ids(spark.sql(reopen().select_sql()))
        == [1, 2, 3, 11, 21, 31]
    )
    assert collect_ids(spark.read.parquet(*reopen().superseded_folders())) == [1, 2]


def test_timestamps_are_stored_as_int64_and_ids_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "md5(string(id div 10)) AS account", "timestamp_micros(1) AS created_at"
    )
    Table(spark, str(tmp_path), "length(account)").replace(df)
    [file] = tmp_path.rglob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert (row_group.num_rows, row_group.column(1).physical_type) == (400_000, "INT64")
    assert row_group.column(0).total_uncompressed_size < 2_000_000


def test_only_date_columns_have_min_max_statistics_and_filters_stay_correct(
    spark, tmp_path
):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 30)) AS day",
        "if(id < 25000, NULL, string(id div 30)) AS account",
        "nullif(id % 3, 0) AS amount",
    )
    stored_df = Table(spark, str(tmp_path), "year(day)").replace(df)
    [file] = tmp_path.rglob("*.parquet")
    columns = [pq.read_metadata(file).row_group(0).column(i) for i in range(3)]
    assert [c.is_stats_set and c.statistics.has_min_max for c in columns] == [
        True,
        False,
        False,
    ]
    expected_counts = {
        "account IS NULL": 25_000,
        "account = '1999'": 30,
        "amount > 1": 20_000,
    }
    assert {
        predicate: stored_df.where(predicate).count() for predicate in expected_counts
    } == expected_counts


def test_concurrent_writer_cannot_overwrite_committed_version(reopen, numbers):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(numbers(1))
    with pytest.raises(FileExistsError):
        second_writer.append(numbers(2))
    assert collect_ids(reopen().read()) == [1]


def test_missing_table_raises_and_empty_table_preserves_schema(reopen, numbers):
    with pytest.raises(FileNotFoundError, match="numbers"):
        reopen().read()
    stored_df = reopen().replace(numbers())
    assert (stored_df.dtypes, stored_df.count()) == ([("id", "int")], 0)


def test_materialize_writes_to_shared_checkpoint_dir(spark, numbers):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in materialize(numbers(1)).inputFiles()
    )


def test_preferred_settings_respect_session_config_and_are_restored(spark, settings):
    settings({"example.chosen": "mine"})
    preferred_conf = {"example.chosen": "other", "example.free": "borrowed"}
    with ExitStack() as outer_stack:
        outer_stack.enter_context(preferring(spark, preferred_conf))
        with preferring(spark, preferred_conf):
            outer_stack.close()
            assert [spark.conf.get(key) for key in preferred_conf] == [
                "mine",
                "borrowed",
            ]
    assert [spark.conf.get(key, None) for key in preferred_conf] == ["mine", None]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(mock_spark)
