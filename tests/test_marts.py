"""Tests for the fact and dimension tables against hand-calculated results for a few accounts."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from daybook.marts import fact
from daybook.marts.dimensions import (
    TOTAL_TRANSACTIONS,
    build_account_dimension,
    build_user_dimension,
)
from daybook.marts.queries import accounts_daily_exact
from daybook.marts.rules import FactRules
from daybook.staging.staged import stage_folder
from tests.support import at, collect_sorted, write_sources

CLASSIC_RULES = FactRules(as_of=date(2024, 1, 12), start=date(2024, 1, 1))
EXACT_RULES = replace(CLASSIC_RULES, exact=True)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("by_hand"),
        account_created=[
            ("a1", "u1", "uk_retail", "2024-01-01 09:00:00"),
            ("a2", "u1", None, "2024-01-03 23:59:59"),
            ("a3", "u2", "uk_retail_joint", "2024-01-12 08:00:00"),
            ("a4", "u3", "uk_retail_pot", "not-a-time"),
            ("a5", "u2", "uk_retail", "2023-12-30 00:00:00"),
        ],
        account_closed=[
            ("a1", "2024-01-04 10:00:00"),
            ("a1", "2024-01-04 10:00:00"),
            ("a1", "2024-01-08 10:00:00"),
            ("a2", "2024-01-05 12:00:00"),
            ("a2", None),
            ("a5", "2023-12-01 00:00:00"),
        ],
        account_reopened=[
            ("a1", "2024-01-06 00:00:00"),
            ("a1", "2024-01-06 00:00:00"),
            ("a2", "2024-01-05 12:00:00"),
            ("a5", "2024-01-12 00:00:00"),
        ],
        account_transactions=[
            ("2024-01-01", "a1", "2"),
            ("2024-01-09", "a1", "3"),
            ("2024-01-12", "a1", "5"),
            ("2024-01-04", "a2", "0"),
            ("2024-01-03", "a5", "x"),
        ],
    )
    return stage_folder(spark, source_dir)


def collect_fact_measures(staged, rules):
    """Map (account, day of month) to daily, cumulative and rolling counts and open/active flags."""
    columns = (
        fact.DAILY_COUNT,
        fact.CUMULATIVE_COUNT,
        fact.ROLLING_COUNT,
        fact.IS_OPEN,
        fact.IS_ACTIVE,
    )
    fact_df = fact.snapshot_fact(staged, rules).selectExpr(
        "account_id", "day(date_day)", *columns
    )
    return {row[:2]: row[2:] for row in collect_sorted(fact_df)}


def test_classic_fact(staged):
    measures = collect_fact_measures(staged, CLASSIC_RULES)
    assert len(measures) == 11 + 9 + 1 + 1 + 11
    assert measures["a1", 1] == (2, 2, 2, True, True)
    assert measures["a1", 4] == (
        None,
        2,
        2,
        False,
        True,
    ), "closed on the day of the closure"
    assert measures["a1", 6] == (None, 2, 2, True, True)
    assert measures["a1", 8] == (None, 2, 2, False, True), "the eighth day still counts"
    assert measures["a1", 9] == (
        12,
        14,
        12,
        False,
        True,
    ), "3 times two closures times two reopens"
    assert measures["a2", 3] == (None, None, None, True, False)
    assert measures["a2", 4] == (0, 0, 0, True, True), "a count of 0 is activity"
    assert measures["a2", 5] == (
        None,
        0,
        0,
        False,
        True,
    ), "a tie leaves the account closed"
    assert (
        measures["a3", None] == measures["a4", None] == (None, None, None, True, False)
    )
    assert measures["a5", 1] == measures["a5", 11] == (None, None, None, False, False)


def test_exact_fact(staged):
    measures = collect_fact_measures(staged, EXACT_RULES)
    assert len(measures) == 12 + 10 + 1 + 0 + 12
    assert measures["a1", 7] == (None, 2, 2, True, True)
    assert measures["a1", 8] == (None, 2, None, False, False)
    assert measures["a1", 12] == (5, 10, 8, False, True)
    assert measures["a2", 4] == (0, 0, 0, True, False)
    assert measures["a5", 12] == (None, None, None, True, False)


def test_rolling_window_and_start_date_are_configurable(staged):
    measures = collect_fact_measures(
        staged, replace(EXACT_RULES, start=date(2024, 1, 2), rolling_days=2)
    )
    assert ("a1", 1) not in measures
    assert [measures["a1", day][1:3] for day in (8, 9, 10, 11)] == [
        (None, None),
        (3, 3),
        (3, 3),
        (3, None),
    ]


def test_empty_date_spine_yields_only_null_dates(staged):
    measures = collect_fact_measures(
        staged, replace(CLASSIC_RULES, start=CLASSIC_RULES.as_of)
    )
    assert list(measures) == [(f"a{number}", None) for number in range(1, 6)]


def test_rejects_zero_day_rolling_window():
    with pytest.raises(ValueError, match="rolling_days"):
        FactRules(rolling_days=0)


@pytest.mark.parametrize(("exact", "total"), [(False, 40), (True, 10)])
def test_account_dimension(staged, exact, total):
    assert collect_sorted(
        build_account_dimension(staged, exact).select(
            "account_id", TOTAL_TRANSACTIONS, fact.IS_OPEN
        )
    ) == [
        ("a1", total, False),
        ("a2", 0, False),
        ("a3", None, True),
        ("a4", None, True),
        ("a5", None, True),
    ]


def test_user_dimension(staged):
    assert collect_sorted(
        build_user_dimension(
            staged.accounts, fact.get_latest_flags(staged, CLASSIC_RULES)
        )
    ) == [
        ("u1", at("2024-01-01 09:00"), 2, 0, 2),
        ("u2", at("2023-12-30"), 2, 1, 0),
        ("u3", None, 1, 1, 0),
    ]


def test_wide_table_dictionary_encodes_only_string_columns(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        account_created=[("a", "u", "uk_retail", "2024-06-01")],
        account_transactions=[("2024-06-02", "a", "3")],
    )
    wide_df = accounts_daily_exact(spark, source_dir, target=str(tmp_path / "target"))
    [file] = (tmp_path / "target").rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    encoded_columns = [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ]
    assert encoded_columns == ["account_type", "account_id", "user_id"]
    assert collect_sorted(
        wide_df.where(fact.IS_ACTIVE).select("date_day", fact.ROLLING_COUNT)
    ) == [(date(2024, 6, day), 3) for day in range(2, 9)]
