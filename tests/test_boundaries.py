"""Boundary values and ties that random data rarely covers, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from daybook.engagement import queries as engagement
from daybook.feed.messages import validate_messages
from daybook.lifecycle import queries as lifecycle
from tests.support import at, create_df, collect_sorted, write_sources


@pytest.mark.parametrize("scale", [1, 10**12, 2**59])
def test_spike_must_strictly_exceed_threshold(spark, tmp_path, scale):
    # Half of the 28 days have a count of 4, so the mean and stddev are 2 and the threshold is 10.
    totals = {"on_it": 10 * scale, "above": 10 * scale + 1}
    baseline_days = [
        str(date(2024, 1, 1) + timedelta(offset)) for offset in range(0, 28, 2)
    ]
    rows = [
        (day, account, str(4 * scale)) for account in totals for day in baseline_days
    ]
    rows += [("2024-01-29", account, str(count)) for account, count in totals.items()]
    rows += [("2024-01-02", "too_young", "1"), ("2024-01-29", "too_young", "500")]
    folder = write_sources(tmp_path, account_transactions=rows)
    spikes_df = engagement.transaction_spikes(spark, folder)
    assert collect_sorted(spikes_df) == [
        ("above", date(2024, 1, 29), totals["above"], 2 * scale, 2 * scale)
    ]


def test_replacement_must_be_created_within_a_week_of_older_account_closure(
    spark, tmp_path
):
    creation_times = {
        "first": "2024-01-01",
        "twin": "2024-01-01",
        "second": "2024-01-17",
        "third": "2024-02-01",
        "too_late": "2024-02-08 00:00:00.000001",
    }
    folder = write_sources(
        tmp_path,
        account_created=[
            (account, "u", "uk_retail", time)
            for account, time in creation_times.items()
        ],
        account_closed=[
            ("first", "2024-01-10"),
            ("twin", "2024-01-10"),
            ("second", "2024-02-01"),
        ],
    )
    assert collect_sorted(
        lifecycle.account_replacement_chains(spark, folder).drop("root_created_at")
    ) == [
        ("first", None, "first", 0),
        ("second", "first", "first", 1),
        ("third", "second", "first", 2),
        ("too_late", None, "too_late", 0),
        ("twin", None, "twin", 0),
    ]


def test_adjacent_periods_are_merged_but_not_counted_as_overlapping(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        account_created=[
            ("a", "u", None, "2024-01-01"),
            ("b", "u", None, "2024-02-01"),
        ],
        account_closed=[("a", "2024-02-01"), ("b", "2024-03-01")],
        account_reopened=[(account, "2024-03-01 00:00:00.000001") for account in "ab"],
    )
    assert collect_sorted(lifecycle.user_open_periods(spark, folder)) == [
        ("u", at("2024-01-01"), at("2024-03-01"), 2, 1),
        ("u", at("2024-03-01 00:00:00.000001"), None, 2, 2),
    ]


def test_account_becomes_dormant_after_90_idle_days(spark, tmp_path):
    user_by_account = {
        "idle": "u",
        "used": "u",
        "alone": "v",
        "unowned": None,
        "unowned_used": None,
    }
    folder = write_sources(
        tmp_path,
        account_created=[
            (account, user, None, "2024-01-01")
            for account, user in user_by_account.items()
        ],
        account_transactions=[
            ("2024-04-02" if account.endswith("used") else "2024-04-01", account, "1")
            for account in user_by_account
        ],
    )
    dormant_df = lifecycle.dormant_accounts(spark, folder)
    assert collect_sorted(
        dormant_df.select("account_id", "idle_days", "user_active_elsewhere")
    ) == [
        ("alone", 90, False),
        ("idle", 90, True),
        ("unowned", 90, False),
    ]


def test_negative_zero_account_id_preserves_sign(spark):
    payload_template = (
        '{"note": -0, "account_id_hashed": %s, "closed_ts": "2024-01-01"}'
    )
    rows = [
        (i, "account_closed", payload_template % raw_id)
        for i, raw_id in enumerate(["-0", "0", '"-0"'])
    ]
    messages_df = create_df(
        spark, "message_id bigint, source_name string, payload string", rows
    )
    ids_df = validate_messages(messages_df).select("message_id", "account_id")
    assert collect_sorted(ids_df) == [(0, "-0"), (1, "0"), (2, "-0")]
