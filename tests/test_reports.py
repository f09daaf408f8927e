"""Tests for report boundary cases against hand-calculated results for a few accounts."""

from datetime import date, timedelta

from daybook.engagement import queries as engagement
from daybook.learning.rhythms import WEEKDAY_SHARE_COLUMNS, summarize_clusters
from daybook.learning.type_imputation import holdout_accuracy
from daybook.lifecycle import queries as lifecycle
from tests.support import assert_same_rows, create_df, collect_sorted, write_sources

RETAIL, POT = "uk_retail", "uk_retail_pot"


def june_date(day):
    return date(2024, 6, day)


def make_creation_rows(created_at, *account_ids):
    """Build account_created rows for retail accounts, each with a distinct user."""
    return [
        (account_id, f"holder of {account_id}", RETAIL, created_at)
        for account_id in account_ids
    ]


def test_closed_pot_activity_counts_for_user_for_eight_days_but_not_for_type_segments(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        account_created=[
            *make_creation_rows("2024-06-01", "a", "b"),
            ("p", "holder of a", POT, "2024-06-01"),
        ],
        account_closed=[("p", "2024-06-05"), ("b", "2024-06-12 23:59:59")],
        account_transactions=[("2024-06-03", "p", "0"), ("2024-06-12", "b", "1")],
    )
    rates = {
        day: tuple(metrics)
        for day, *metrics in collect_sorted(
            engagement.active_users_7d(spark, source_dir)
        )
    }
    assert list(rates) == [june_date(day) for day in range(1, 30)]
    assert rates[june_date(2)] == rates[june_date(11)] == (2, 0, 0.0)
    assert rates[june_date(3)] == rates[june_date(10)] == (2, 1, 0.5)
    assert rates[june_date(12)] == (1, 0, 0.0)

    segments = collect_sorted(engagement.active_users_7d_by_segment(spark, source_dir))
    assert [row[1:] for row in segments if row[0] == june_date(10)] == [
        ("all", None, None, 2, 1, 0.5),
        ("month", None, june_date(1), 2, 1, 0.5),
        ("type", RETAIL, None, 2, 0, 0.0),
        ("type", POT, None, 0, 0, None),
        ("type_and_month", RETAIL, june_date(1), 2, 0, 0.0),
        ("type_and_month", POT, june_date(1), 0, 0, None),
    ]


def test_cohorts_split_at_month_boundary_and_ignore_zero_counts_and_future_dates(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows("2024-04-30 23:59:59", "a")
        + make_creation_rows("2024-05-01", "b"),
        account_transactions=[
            ("2024-05-10", "a", "0"),
            ("2024-06-30", "a", "1"),
            ("2024-05-31", "b", "2"),
            ("2024-07-01", "b", "1"),
        ],
    )
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    assert collect_sorted(engagement.signup_cohort_retention(spark, source_dir)) == [
        (april, 0, 1, 0, 0.0),
        (april, 1, 1, 0, 0.0),
        (april, 2, 1, 1, 1.0),
        (may, 0, 1, 1, 1.0),
        (may, 1, 1, 0, 0.0),
    ]


def test_growth_accounting_tracks_new_retained_churned_and_resurrected_by_monday_week(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows("2024-01-01", "a"),
        account_transactions=[(str(june_date(day)), "a", "1") for day in (9, 10, 30)],
    )
    assert collect_sorted(engagement.user_growth_accounting(spark, source_dir)) == [
        (june_date(3), 1, 1, 0, 0, 0),
        (june_date(10), 1, 0, 1, 0, 0),
        (june_date(17), 0, 0, 0, 0, 1),
        (june_date(24), 1, 0, 0, 1, 0),
    ]


def test_each_funnel_step_excludes_accounts_one_day_past_cutoff(spark, tmp_path):
    activity_offsets = {
        "a": (6, 10, 29, 59),
        "b": (7, 8, 9, 30),
        "c": (0, 1, 1, 30),
        "d": (0, 1, 2, 60),
    }
    created_date = date(2024, 1, 1)
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows(str(created_date), *activity_offsets),
        account_transactions=[
            (str(created_date + timedelta(offset)), account, "1")
            for account in activity_offsets
            for offset in activity_offsets[account]
        ],
    )
    funnel_df = engagement.activation_funnel(spark, source_dir)
    assert collect_sorted(funnel_df) == [(created_date, RETAIL, 4, 3, 2, 1, 3.25)]


def test_survival_curve_censors_open_account_at_current_age(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows("2024-06-20", "a", "b", "c")
        + make_creation_rows("2024-06-29", "young"),
        account_closed=[("a", "2024-06-21"), ("b", "2024-06-22"), ("c", "2024-06-19")],
    )
    assert_same_rows(
        collect_sorted(lifecycle.account_survival_curve(spark, source_dir)),
        [(RETAIL, 1, 4, 1, 0.75), (RETAIL, 2, 2, 1, 0.375)],
    )


def test_daily_flows_count_creation_day_closure_but_ignore_same_day_close_and_reopen(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows("2024-06-28", "a", "b"),
        account_closed=[("a", "2024-06-28 12:00:00"), ("b", "2024-06-29 08:00:00")],
        account_reopened=[("a", "2024-06-30"), ("b", "2024-06-29 09:00:00")],
    )
    assert collect_sorted(lifecycle.daily_account_flows(spark, source_dir)) == [
        (june_date(28), RETAIL, 0, 2, 0, 1, 1),
        (june_date(29), RETAIL, 1, 0, 0, 0, 1),
        (june_date(30), RETAIL, 1, 0, 1, 0, 2),
    ]


def test_reopen_after_exactly_168_hours_counts_as_within_seven_days(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        account_created=make_creation_rows("2024-01-01", "a", "b", "c"),
        account_closed=[(account, "2024-02-01") for account in "abc"],
        account_reopened=[("a", "2024-02-08"), ("b", "2024-02-08 02:00:00")],
    )
    rates_df = lifecycle.reopen_rates(spark, source_dir)
    assert collect_sorted(rates_df) == [(date(2024, 2, 1), RETAIL, 3, 2, 1, 2, 169.0)]


def test_accuracy_uses_only_holdout_split(spark):
    holdout_rows = [("holdout", RETAIL, RETAIL)] * 2 + [
        ("holdout", POT, POT),
        ("holdout", POT, RETAIL),
    ]
    schema = "split_name string, account_type string, predicted_type string"
    predictions_df = create_df(spark, schema, [*holdout_rows, ("train", POT, POT)])
    assert collect_sorted(holdout_accuracy(predictions_df)) == [(0.75, 0.5)]


def test_cluster_summary_averages_user_weekday_shares(spark):
    def make_uniform_shares(share):
        return [share] * len(WEEKDAY_SHARE_COLUMNS)

    schema = ", ".join(
        ["cluster_id int", *(f"{name} double" for name in WEEKDAY_SHARE_COLUMNS)]
    )
    users_df = create_df(
        spark,
        schema,
        [
            (0, *make_uniform_shares(0.25)),
            (0, *make_uniform_shares(0.75)),
            (1, *make_uniform_shares(1.0)),
        ],
    )
    assert collect_sorted(summarize_clusters(users_df)) == [
        (0, 2, *make_uniform_shares(0.5)),
        (1, 1, *make_uniform_shares(1.0)),
    ]
