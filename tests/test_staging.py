"""Tests for safe casts, staging views and the account register."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from daybook.functions.casts import NULL_KEY_PLACEHOLDER, SourceTypeError
from daybook.sources.readers import MissingColumnError, Sources
from daybook.staging import queries
from daybook.staging.models import STG_CLOSED, STG_REOPENED, STG_TRANSACTIONS
from daybook.staging.register import count_dropped_creations
from daybook.staging.staged import StagedSources, stage_folder
from tests.support import at, create_df, collect_sorted, write_sources

# The malformed strings in these three mappings are synthetic test inputs.
TIMESTAMP_CASES = {
    "2024-03-10": at("2024-03-10"),
    "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    "2024-09-29T03:00:00.5": at("2024-09-29 03:00:00.5"),
    "2024-03-10T02:30:00.123456Z": at("2024-03-10 02:30:00.123456"),
    "2024-03-10 02:30:00 UTC": at("2024-03-10 02:30"),
    "2024-03-10 00:30:00+01:00": at("2024-03-09 23:30"),
    "1969-12-31T23:00:00-05:30": at("1970-01-01 04:30"),
    "2024-03-10 02:30:00.1234567": None,
    "2024-03-10 02:30": None,
    "2024-03-10Z": None,
    "2024-3-10": None,
    "2024-03-10\n": None,
    " 2024-03-10": None,
    "2023-02-29 00:00:00": None,
    "2024-03-10 24:00:00": None,
    "2024-03-10 23:59:60": None,
    "2024-03-10 02:30:00+25:00": None,
    "0000-01-01": None,
    "２０２４-03-10": None,
    "1709251200000": None,
    "now": None,
    "": None,
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "2024-2-9": date(2024, 2, 9),
    "2023-02-29": None,
    "2024": None,
    "2024-02": None,
    "2024-02-09 00:00:00": None,
    "2024-02-09 ": None,
    "12024-02-09": None,
}
COUNT_CASES = {
    "007": 7,
    "+5": 5,
    "-0": 0,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "3.0": None,
    "1e3": None,
    " 1": None,
    "1\n": None,
    "٣": None,
    "+": None,
}


def stage_transactions(spark, column_types, rows):
    schema = "date {}, account_id_hashed {}, transactions_num {}".format(*column_types)
    return STG_TRANSACTIONS.stage(create_df(spark, schema, rows))


def test_timestamps_are_parsed_strictly_as_utc(spark):
    raw_df = create_df(
        spark,
        "account_id_hashed string, reopened_ts string",
        [(t, t) for t in TIMESTAMP_CASES],
    )
    assert dict(collect_sorted(STG_REOPENED.stage(raw_df))) == TIMESTAMP_CASES


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_and_counts_are_parsed_strictly(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    dates_df = stage_transactions(
        spark, ["string"] * 3, [(text, text, None) for text in DATE_CASES]
    )
    counts_df = stage_transactions(
        spark, ["string"] * 3, [(None, text, text) for text in COUNT_CASES]
    )
    assert (
        dict(collect_sorted(dates_df.select("account_id", "transaction_date")))
        == DATE_CASES
    )
    assert (
        dict(collect_sorted(counts_df.select("account_id", "number_of_transactions")))
        == COUNT_CASES
    )


def test_surrogate_key_hashes_raw_strings(spark):
    rows = [("2024-01-01", "a", "1"), ("2024-1-1", "a", "2"), (None, "a", "3")]
    staged_df = stage_transactions(spark, ["string"] * 3, rows)
    hash_inputs = {1: "2024-01-01-a", 2: "2024-1-1-a", 3: f"{NULL_KEY_PLACEHOLDER}-a"}
    assert dict(
        collect_sorted(
            staged_df.select("number_of_transactions", "account_transaction_id")
        )
    ) == {count: md5(text.encode()).hexdigest() for count, text in hash_inputs.items()}


@pytest.mark.parametrize(
    ("types", "row"),
    [
        (["date", "binary", "double"], (date(2024, 1, 2), b"17", 2.5)),
        (["timestamp", "bigint", "int"], (at("2024-01-02 23:59"), 17, 3)),
        (
            ["timestamp_ntz", "double", "decimal(5, 2)"],
            (at("2024-01-02"), 17.0, Decimal("3.49")),
        ),
    ],
)
def test_typed_and_string_columns_stage_identically(spark, types, row):
    from_strings_df = stage_transactions(
        spark, ["string"] * 3, [("2024-01-02", "17", "3")]
    )
    from_typed_df = stage_transactions(spark, types, [row])
    assert from_typed_df.dtypes == from_strings_df.dtypes
    assert collect_sorted(from_typed_df) == collect_sorted(from_strings_df)


def test_fractional_counts_round_to_nearest_integer(spark):
    expected_counts = {
        -0.5: -1,
        0.49: 0,
        1.5: 2,
        2.5: 3,
        float("nan"): None,
        1e30: None,
    }
    rows = [(None, str(value), value) for value in expected_counts]
    staged_df = stage_transactions(spark, ["date", "string", "double"], rows)
    assert dict(
        collect_sorted(staged_df.select("account_id", "number_of_transactions"))
    ) == {str(value): count for value, count in expected_counts.items()}


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        ("timestamp", at("2024-09-29 03:00"), at("2024-09-29 03:00")),
        ("timestamp_ntz", at("2024-09-29 03:00"), at("2024-09-29 03:00")),
        ("date", date(2024, 9, 29), at("2024-09-29")),
    ],
)
def test_date_and_timestamp_columns_are_interpreted_as_utc(
    spark, kind, value, expected
):
    raw_df = create_df(
        spark, f"account_id_hashed string, closed_ts {kind}", [("a", value)]
    )
    assert collect_sorted(STG_CLOSED.stage(raw_df)) == [("a", expected)]


def test_rejects_numeric_date_column(spark):
    with pytest.raises(SourceTypeError, match="'date' has the numeric type int"):
        stage_transactions(spark, ["int", "string", "string"], [(20240102, "a", "1")])


def test_missing_column_error_includes_column_name(spark):
    tables = {"account_closed": create_df(spark, "account_id_hashed string", [])}
    with pytest.raises(
        MissingColumnError, match="'account_closed' lacks the column.* closed_ts"
    ):
        StagedSources(Sources(tables.__getitem__)).closed.count()


def test_closures_are_deduplicated_on_raw_strings(spark, tmp_path):
    raw_timestamps = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-01 00:00:00",
        None,
        None,
        "junk",
    ]
    source_dir = write_sources(
        tmp_path, account_closed=[("a", text) for text in raw_timestamps]
    )
    timestamps = [
        closed_at
        for _, closed_at in collect_sorted(
            queries.stg_account_closed(spark, source_dir)
        )
    ]
    assert timestamps == [None, None, at("2024-01-01"), at("2024-01-01")]


def test_staging_view_reflects_new_source_data(spark, tmp_path):
    source_dir = write_sources(tmp_path, account_reopened=[("a", "2024-01-01")])
    assert queries.stg_account_reopened(spark, source_dir).count() == 1
    write_sources(tmp_path, account_reopened=[("b", "2024-01-02")])
    assert spark.table("stg_account_reopened").count() == 2


def test_account_register_takes_all_values_from_one_creation_row(spark, tmp_path):
    creation_rows = [
        ("earliest", "u1", "a", None),
        ("earliest", "u3", "c", "2024-01-01"),
        ("earliest", "u2", "b", "2024-01-02"),
        ("tied", None, "a", "2024-01-01"),
        ("tied", "u1", None, "2024-01-01"),
        ("tied", "u1", "z", "2024-01-01"),
        (None, "u1", "a", "2024-01-01"),
    ]
    source_dir = write_sources(tmp_path, account_created=creation_rows)
    assert collect_sorted(queries.account_register(spark, source_dir)) == [
        ("earliest", "u3", "c", at("2024-01-01"), 3),
        ("tied", "u1", "unassigned", at("2024-01-01"), 3),
    ]
    assert count_dropped_creations(stage_folder(spark, source_dir).created) == {
        "null_id": 1,
        "repeated_id": 4,
    }
