"""Incrementally loaded tables must match the result of a full rebuild."""

from datetime import date, datetime
from unittest import mock

import pytest

from daybook.definitions import build_standalone_sql
from daybook.incremental import queries
from daybook.incremental.daily_counts import StoredDailyCounts
from daybook.incremental.loads import LoadWindow, SourceChangedError
from daybook.incremental.refresh import refresh_fact, initialize_fact
from daybook.incremental.upsert import StoredAccountDimension
from daybook.marts.rules import FactRules
from daybook.marts.stored import day_partition_expr
from daybook.operators.skew import split_candidates
from daybook.plans.models import FACT, WIDE
from daybook.settings import AS_OF
from daybook.sources.readers import Sources, folder_sources
from daybook.storage.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    failing_publish,
    sort_rows,
    collect_sorted,
    write_sources,
)


def expected_initial_rows(folder, name, as_of, loaded_before):
    """Run the reference SQL for an earlier as-of date on rows loaded before ``loaded_before``."""
    sql = build_standalone_sql(name).replace(AS_OF.isoformat(), as_of)
    return connect_duckdb(folder, f"loaded_at < '{loaded_before}'").sql(sql).fetchall()


def test_refresh_after_crash_matches_full_build_and_returns_net_changes(
    spark, awkward, tmp_path
):
    def run_refresh():
        return collect_sorted(
            queries.snapshot_incremental_refresh(spark, awkward, target=str(tmp_path))
        )

    rules = FactRules(date(2024, 6, 23))
    table = Table(spark, str(tmp_path / FACT), day_partition_expr(rules))
    initialize_fact(
        table,
        folder_sources(spark, awkward),
        rules,
        LoadWindow(before=datetime(2024, 6, 24)),
    )
    with failing_publish(FACT), pytest.raises(SimulatedCrash):
        run_refresh()
    changes = run_refresh()

    old_by_key = {
        row[:2]: row
        for row in expected_initial_rows(awkward, FACT, "2024-06-23", "2024-06-24")
    }
    new_by_key = {row[:2]: row for row in run_reference_sql(awkward, FACT)}
    expected = [
        ("delete", *row) for key, row in old_by_key.items() if key not in new_by_key
    ] + [
        ("update" if key in old_by_key else "insert", *row)
        for key, row in new_by_key.items()
        if old_by_key.get(key) != row
    ]
    assert {row[0] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(changes, sort_rows(expected))
    assert_same_rows(
        collect_sorted(Table(spark, table.path).read()), list(new_by_key.values())
    )
    assert run_refresh() == []


def test_consecutive_refreshes_match_full_build_even_when_too_large_to_broadcast(
    spark, awkward, tmp_path, monkeypatch, settings
):
    sources = folder_sources(spark, awkward)
    rules = FactRules(date(2024, 2, 25), exact=True)
    table = Table(spark, str(tmp_path / FACT), day_partition_expr(rules))
    initialize_fact(table, sources, rules, LoadWindow(before=datetime(2024, 3, 5)))
    refresh_fact(
        table, sources, date(2024, 3, 1), LoadWindow(since=datetime(2024, 6, 1))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("daybook.operators.skew.CANDIDATE_BUCKETS", 2)
    refresh_fact(table, sources, AS_OF)
    assert_same_rows(
        collect_sorted(table.read()), run_reference_sql(awkward, f"{FACT}_exact")
    )
    with pytest.raises(ValueError, match="cannot go back"):
        refresh_fact(table, sources, rules.as_of)


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    late_row = ("2024-05-30", "a", "1", datetime(2024, 6, 28))
    folder = write_sources(
        tmp_path,
        account_created=[("a", "u", None, "2024-03-01")],
        account_transactions=[late_row],
    )
    rules = FactRules(date(2024, 6, 23))
    table = Table(spark, str(tmp_path / FACT), day_partition_expr(rules))
    initialize_fact(
        table,
        folder_sources(spark, folder),
        rules,
        LoadWindow(before=datetime(2024, 6, 24)),
    )
    refresh_fact(table, folder_sources(spark, folder), AS_OF)
    assert list(table.version.writes.values()) == [[202403, 202404], [202405, 202406]]


def test_refresh_rejects_fact_without_load_metadata(spark, empty, tmp_path):
    table = Table(spark, str(tmp_path / FACT))
    table.replace(spark.range(1), FactRules().to_notes())
    with pytest.raises(ValueError, match="which loads it holds"):
        refresh_fact(table, folder_sources(spark, empty), AS_OF)


def test_backfill_overwrites_only_its_date_range(spark, awkward, tmp_path):
    def in_backfill_range(row):
        return row[0] is not None and date(2024, 2, 20) <= row[0] <= date(2024, 3, 10)

    stale_rows = expected_initial_rows(awkward, WIDE, "2024-03-01", "2024-03-01")
    expected = [row for row in stale_rows if not in_backfill_range(row)]
    expected += filter(in_backfill_range, run_reference_sql(awkward, WIDE))
    daily_totals = {}
    for day, *_, count, cumulative_count, _, is_open, is_active in expected:
        metrics = (1, is_open, is_active, count or 0, cumulative_count or 0)
        daily_totals[day] = tuple(
            map(sum, zip(daily_totals.get(day, [0] * 5), metrics, strict=True))
        )

    for _ in range(2):
        report_df = queries.snapshot_backfill(spark, awkward, target=str(tmp_path))
        assert collect_sorted(report_df) == sort_rows(
            (day, *metrics) for day, metrics in daily_totals.items()
        )
    assert_same_rows(
        collect_sorted(Table(spark, str(tmp_path / WIDE)).read()), sort_rows(expected)
    )


def test_upsert_after_crash_matches_exact_dimension(spark, awkward, tmp_path):
    target = str(tmp_path)
    sources = folder_sources(spark, awkward)
    old_rows = run_reference_sql(
        awkward, "dim_accounts_exact", "loaded_at < '2024-06-01'"
    )
    StoredAccountDimension(spark, target).upsert(
        sources, LoadWindow(before=datetime(2024, 6, 1))
    )
    with failing_publish("dim_accounts_current"), pytest.raises(SimulatedCrash):
        StoredAccountDimension(spark, target).upsert(sources)
    baseline = [(*row, "unchanged") for row in old_rows]
    assert collect_sorted(StoredAccountDimension(spark, target).read()) == baseline

    existing_ids = {row[0] for row in old_rows}
    expected = [
        (
            *row,
            (
                "unchanged"
                if row in old_rows
                else "update" if row[0] in existing_ids else "insert"
            ),
        )
        for row in run_reference_sql(awkward, "dim_accounts_exact")
    ]
    assert {row[-1] for row in expected} == {"insert", "update", "unchanged"}
    for _ in range(2):
        assert (
            collect_sorted(queries.dim_accounts_upsert(spark, awkward, target=target))
            == expected
        )


def test_merge_counts_loads_exactly_once_despite_overlaps_reordering_and_crashes(
    spark, awkward, tmp_path
):
    def merge_window(since=None, before=None):
        store = StoredDailyCounts(spark, str(tmp_path))
        store.merge(folder_sources(spark, awkward), LoadWindow(since, before))
        return store

    merge_window(since=datetime(2024, 6, 23))
    with failing_publish("daily_counts"), pytest.raises(SimulatedCrash):
        merge_window(before=datetime(2024, 3, 1))
    merge_window(datetime(2024, 2, 20), datetime(2024, 6, 30))
    merge_window()
    store = merge_window(since=datetime(2024, 6, 23))

    expected = run_reference_sql(awkward, "merge_daily_counts")
    assert_same_rows(collect_sorted(store.counts.read()), expected)
    source_row_count = len(run_reference_sql(awkward, "stg_account_transactions"))
    assert store.set_aside.read().count() == source_row_count - sum(
        row[3] for row in expected
    )


@pytest.mark.parametrize(
    "job, column",
    [
        (queries.merge_daily_counts, "number_of_transactions"),
        (queries.dim_accounts_upsert, "total_account_transactions"),
        (queries.snapshot_incremental_refresh, "number_of_transactions"),
    ],
)
def test_out_of_order_file_is_counted_exactly_once(spark, tmp_path, job, column):
    def run_and_collect_counts():
        result_df = job(spark, folder, target=str(tmp_path / "tables"))
        return [count for (count,) in collect_sorted(result_df.select(column).dropna())]

    def make_transaction(count, load_day):
        return ("2024-06-20", "a", str(count), datetime(2024, 6, load_day))

    created_rows = [("a", "u", None, "2024-06-19")]
    folder = write_sources(
        tmp_path,
        account_created=created_rows,
        account_transactions=[make_transaction(1, 27)],
    )
    assert run_and_collect_counts() == [1]
    write_sources(
        tmp_path,
        account_transactions=[make_transaction(10, 26), make_transaction(100, 27)],
    )
    assert run_and_collect_counts() == [111]
    assert run_and_collect_counts() == (
        [] if job is queries.snapshot_incremental_refresh else [111]
    )


def test_merge_looks_up_keys_only_for_existing_month_partitions(spark, tmp_path):
    loads = [
        ("2023-12-01", datetime(2023, 12, 2)),
        ("2023-12-01", datetime(2024, 4, 1)),
    ]
    loads += [(f"2024-03-{day}", datetime(2024, 4, 1)) for day in range(1, 21)]
    folder = write_sources(
        tmp_path,
        account_transactions=[(day, "a", "1", loaded_at) for day, loaded_at in loads],
    )
    lookup_row_counts = []

    def split_candidates_spy(stored_df, incoming_df, keys):
        lookup_row_counts.append(incoming_df.count())
        return split_candidates(stored_df, incoming_df, keys)

    with mock.patch("daybook.storage.tables.split_candidates", split_candidates_spy):
        merged_df = queries.merge_daily_counts(spark, folder)
    assert collect_sorted(merged_df) == run_reference_sql(folder, "merge_daily_counts")
    assert lookup_row_counts == [1]


def test_merge_rejects_rows_indistinguishable_from_already_loaded_rows(spark, tmp_path):
    def create_sources(name):
        rows = [("2024-06-20", "a", "1")]
        return folder_sources(
            spark, write_sources(tmp_path / name, account_transactions=rows)
        )

    def without_file_names(sources):
        return Sources(lambda name: sources[name].union(sources[name]))

    tracked_by_file, tracked_by_count = (
        StoredDailyCounts(spark, str(tmp_path / name)) for name in "ab"
    )
    initial_sources = create_sources("raw")
    tracked_by_file.merge(initial_sources)
    tracked_by_count.merge(without_file_names(initial_sources))
    with pytest.raises(SourceChangedError):
        tracked_by_file.merge(create_sources("compacted"))
    with pytest.raises(SourceChangedError):
        tracked_by_count.merge(without_file_names(create_sources("raw")))
