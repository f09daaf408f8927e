"""Streaming results must not depend on event order, batching, restarts or replays."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from daybook.sources.readers import stream_sources
from daybook.streaming import activity, lifecycle, queries
from daybook.streaming.sinks import StreamTarget, await_all
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    failing_publish,
    collect_sorted,
    write_sources,
)

JOBS = [
    name
    for name in vars(queries)
    if name.startswith("stream_") and name != "stream_sources"
]


def shuffled_halves():
    """Shuffle the events and split them into two batches.

    All account creations go in the first batch, since some jobs treat them as static.
    """
    rng = random.Random(5)
    tables = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=5).items()
    }
    created_rows = tables.pop("account_created")
    first_batch, second_batch = (
        {name: rows[offset::2] for name, rows in tables.items()} for offset in (0, 1)
    )
    return first_batch | {"account_created": created_rows}, second_batch


def delete_checkpoint_commit(target_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just after the sink write."""
    commit_files = list(target_dir.glob(f"_checkpoints/*/commits/{batch_id}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_and_replays_without_data_loss_or_duplicates(spark, tmp_path, name):
    job = getattr(queries, name)
    target_dir = tmp_path / "live"
    for batch in shuffled_halves():
        source_dir = write_sources(tmp_path / "raw", **batch)
        job(spark, source_dir, target=str(target_dir))
    delete_checkpoint_commit(target_dir, batch_id=1)
    assert_same_rows(
        collect_sorted(job(spark, source_dir, target=str(target_dir))),
        run_reference_sql(source_dir, name),
    )


def test_active_user_counts_recover_from_failure_between_table_writes(spark, tmp_path):
    first_batch, second_batch = shuffled_halves()
    source_dir = write_sources(tmp_path / "raw", **first_batch)
    target_dir = str(tmp_path / "live")
    with failing_publish(activity.ACTIVE_DAYS, OSError), pytest.raises(
        StreamingQueryException
    ):
        queries.stream_active_users_7d(spark, source_dir, target=target_dir)
    write_sources(tmp_path / "raw", **second_batch)
    counts_df = queries.stream_active_users_7d(spark, source_dir, target=target_dir)
    assert collect_sorted(counts_df) == run_reference_sql(
        source_dir, "stream_active_users_7d"
    )


def test_compaction_preserves_latest_state_when_creations_arrive_last(spark, tmp_path):
    for batch in reversed(shuffled_halves()):
        source_dir = write_sources(tmp_path / "raw", **batch)
    target = StreamTarget(spark, str(tmp_path / "live"), compact_after=1)
    streams = stream_sources(spark, source_dir, files_per_batch=1)
    await_all(lifecycle.start_account_states(streams, target))

    assert len(target.table(lifecycle.ACCOUNT_STATES).version.writes) == 1
    states_df = target.upserted(lifecycle.ACCOUNT_STATES)
    assert collect_sorted(states_df) == run_reference_sql(
        source_dir, "stream_account_state"
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "raw", account_closed=[("a", "2024-01-01"), (None, "")]
    )
    target = StreamTarget(spark, str(tmp_path / "live"), interval="100 milliseconds")
    active_queries = lifecycle.start_closure_dedup(
        stream_sources(spark, source_dir), target
    )
    try:
        for query in active_queries:
            query.processAllAvailable()
        write_sources(
            tmp_path / "next", account_closed=[("a", "2024-01-01 00:00:00Z"), ("b", "")]
        )
        new_file = next((tmp_path / "next").glob("account_closed.parquet/*"))
        new_file.rename(tmp_path / "raw" / "account_closed.parquet" / new_file.name)
        # Wait twice: an in-flight trigger may have listed the source just before the file arrived.
        for query in active_queries * 2:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()

    invalid_df = target.appended(lifecycle.INVALID_CLOSURES, "account_id_hashed string")
    assert target.appended(lifecycle.CLOSURES, lifecycle.CLOSURE_SCHEMA).count() == 1
    assert collect_sorted(invalid_df) == [(None,), ("b",)]


def test_missing_source_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="account_feed.parquet"):
        queries.stream_feed_health(spark, str(tmp_path))


def test_late_arriving_row_retracts_inactivity_alert(spark, tmp_path):
    def ingest_and_get_alert_dates(*transaction_dates):
        rows = [(transaction_date, "a", "1") for transaction_date in transaction_dates]
        source_dir = write_sources(tmp_path / "raw", account_transactions=rows)
        alerts_df = queries.stream_inactivity_alerts(
            spark, source_dir, target=str(tmp_path / "live")
        )
        return [str(alert_date) for _, _, alert_date, _ in collect_sorted(alerts_df)]

    assert ingest_and_get_alert_dates("2024-05-01", "2024-06-01") == ["2024-05-31"]
    assert ingest_and_get_alert_dates("2024-05-31") == []


def test_high_volume_account_alerts_only_on_matching_reopens(spark, tmp_path):
    def generate_events_per_second(start):
        return [("busy", str(at(start) + timedelta(seconds=n))) for n in range(20_000)]

    boundary_event = ("busy", "2024-03-02 12:00:00")
    source_dir = write_sources(
        tmp_path,
        account_reopened=[*generate_events_per_second("2024-03-01"), boundary_event][
            ::-1
        ],
        account_closed=generate_events_per_second("2024-03-01 06:26:41"),
    )
    assert collect_sorted(queries.stream_quick_reopens(spark, source_dir)) == [
        ("busy", at("2024-03-01 12:00:00"), at("2024-03-02 12:00:00"), 86_400)
    ]
