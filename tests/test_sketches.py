"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daybook.settings import AS_OF
from daybook.sketches import queries
from daybook.sketches.accounts import find_heavy_hitters
from daybook.sketches.users import estimate_users_between
from daybook.sources.schemas import EVENT_SOURCES
from daybook.storage.tables import Table
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    collect_sorted,
    write_sources,
)


@pytest.fixture(params=["awkward", "medium_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def users_by_period(to_period, folder):
    users = defaultdict(set)
    for user, day, _ in run_reference_sql(folder, "user_active_days"):
        users[to_period(day)].add(user)
    return dict(users)


def test_approx_active_users(spark, folder, tmp_path):
    users_by_day = users_by_period(lambda day: day, folder)

    def count_exact_users(end_date, window_days):
        return len(
            set().union(
                *(
                    users_by_day.get(end_date - timedelta(offset), ())
                    for offset in range(window_days)
                )
            )
        )

    estimates = collect_sorted(
        queries.approx_active_users(spark, folder, target=str(tmp_path))
    )
    days = [
        min(users_by_day) + timedelta(n)
        for n in range((AS_OF - min(users_by_day)).days + 1)
    ]
    assert [row[:2] for row in estimates] == [
        (day, n) for day in days for n in (7, 30, 90, 365)
    ]
    for day, window_days, estimate in estimates:
        assert estimate == pytest.approx(
            count_exact_users(day, window_days), rel=0.05, abs=0.5
        )

    sketches_df = Table(spark, str(tmp_path / "daily_user_sketches")).read()
    march_estimate = estimate_users_between(
        sketches_df, date(2024, 3, 1), date(2024, 3, 31)
    ).first()[0]
    assert march_estimate == pytest.approx(
        count_exact_users(date(2024, 3, 31), 31), rel=0.05
    )


def test_approx_returning_users(spark, folder):
    users_by_month = users_by_period(lambda day: day.replace(day=1), folder)
    estimates = collect_sorted(queries.approx_returning_users(spark, folder))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(users_by_month), 2)
    )
    for earlier_month, later_month, *user_counts in estimates:
        earlier_users = users_by_month[earlier_month]
        later_users = users_by_month[later_month]
        assert user_counts == pytest.approx(
            [len(earlier_users), len(later_users), len(earlier_users & later_users)],
            rel=0.05,
        )


def test_approx_daily_count_quantiles(spark, folder):
    account_types = {
        row[0]: row[2] for row in run_reference_sql(folder, "account_register")
    }
    totals_by_group = defaultdict(list)
    for account, day, total in run_reference_sql(folder, "account_day_totals"):
        if account in account_types:
            totals_by_group[day.replace(day=1), account_types[account]].append(total)

    estimates = collect_sorted(queries.approx_daily_count_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(totals_by_group)
    for month, account_type, row_count, *quantiles, max_value in estimates:
        values = totals_by_group[month, account_type]
        assert (row_count, max_value) == (len(values), max(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / row_count
                <= probability + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / row_count
                >= probability - 0.005
            )


def test_approx_heavy_accounts(spark, folder):
    estimates = collect_sorted(queries.approx_heavy_accounts(spark, folder))
    for source in EVENT_SOURCES:
        account_ids = (
            connect_duckdb(folder)
            .sql(f"SELECT account_id_hashed FROM {source}")
            .fetchall()
        )
        exact_counts = Counter(
            account for (account,) in account_ids if account is not None
        )
        total_rows = exact_counts.total()
        heavy_hitters = {row[1]: row[2:] for row in estimates if row[0] == source}
        assert {
            account for account, n in exact_counts.items() if n >= 0.002 * total_rows
        } <= heavy_hitters.keys()
        for account, (estimate, source_rows) in heavy_hitters.items():
            assert source_rows == total_rows
            assert exact_counts[account] >= 0.001 * total_rows
            assert abs(estimate - exact_counts[account]) <= 0.001 * total_rows


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    account_id = (
        F.when(row_id % 3 == 0, -1).when(row_id % 450 == 1, -2).otherwise(row_id)
    )
    events_df = spark.range(450_000).select(
        account_id.cast("string").alias("account_id")
    )
    heavy_hitters = {
        account: estimate
        for account, estimate, _ in collect_sorted(find_heavy_hitters(events_df))
    }
    assert heavy_hitters == pytest.approx({"-1": 150_000, "-2": 1_000}, abs=450)


def test_user_estimates_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    active_ids_by_day = {
        "2024-05-31": range(110_000),
        "2024-06-01": range(50_000, 160_000),
    }
    folder = write_sources(
        tmp_path,
        account_created=[
            (f"a{n}", f"u{n}", "uk_retail", "2024-05-01") for n in range(160_000)
        ],
        account_transactions=[
            (day, f"a{n}", "1")
            for day in active_ids_by_day
            for n in active_ids_by_day[day]
        ],
    )
    rolling_estimates = {
        row[:2]: row[2]
        for row in collect_sorted(queries.approx_active_users(spark, folder))
    }
    weekly_estimates = [rolling_estimates[date(2024, 6, day), 7] for day in (6, 7, 8)]
    assert weekly_estimates == pytest.approx([160_000, 110_000, 0], rel=0.05)

    [(_, _, *user_counts)] = collect_sorted(
        queries.approx_returning_users(spark, folder)
    )
    assert user_counts == pytest.approx([110_000, 110_000, 60_000], rel=0.05)
