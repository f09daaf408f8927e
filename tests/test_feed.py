"""Tests for feed message validation and ingestion. All payloads are synthetic."""

import os
from datetime import datetime

import pytest

from daybook.feed.landing import QUARANTINE
from daybook.feed.messages import validate_messages
from daybook.feed.queries import ingest_account_feed
from daybook.storage.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    run_reference_sql,
    failing_publish,
    create_df,
    collect_sorted,
    write_sources,
)

VALID_PAYLOAD = '{"account_id_hashed": "a", "date": "2024-7-1", "transactions_num": 3}'

EXPECTED_STATUSES = {
    VALID_PAYLOAD: "accepted",
    f" {VALID_PAYLOAD}\n": "accepted",
    VALID_PAYLOAD.replace("3", '"+3"'): "accepted",
    VALID_PAYLOAD + " and more": "malformed",
    VALID_PAYLOAD + "]": "malformed",
    VALID_PAYLOAD + "}": "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed",
    VALID_PAYLOAD + ', "next": 1': "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    VALID_PAYLOAD.replace("3", "NaN"): "malformed",
    VALID_PAYLOAD.replace("3", "03"): "malformed",
    VALID_PAYLOAD.replace("3", "3,"): "malformed",
    "null": "malformed",
    "{}": "null_account",
    VALID_PAYLOAD.replace("account_id", "Account_id"): "null_account",
    VALID_PAYLOAD.replace('"a"', "true"): "null_account",
    VALID_PAYLOAD.replace('"a"', "1.0"): "null_account",
    VALID_PAYLOAD.replace('"2024-7-1"', "20240701"): "bad_time",
    VALID_PAYLOAD.replace(
        '"date": "2024-7-1"', '"inner": {"date": "2024-7-1"}'
    ): "bad_time",
    VALID_PAYLOAD.replace("3", "3.0"): "bad_count",
    VALID_PAYLOAD.replace("3", "3e0"): "bad_count",
    VALID_PAYLOAD.replace("3", "[3]"): "bad_count",
    VALID_PAYLOAD.replace("3", "9" * 20): "bad_count",
}


def validate_payloads(spark, payloads, column):
    rows = [("account_transactions", payload) for payload in payloads]
    validated_df = validate_messages(
        create_df(spark, "source_name string, payload string", rows)
    )
    return dict(collect_sorted(validated_df.select("payload", column)))


def test_accepts_only_a_single_strict_json_object_with_valid_fields(spark):
    assert validate_payloads(spark, EXPECTED_STATUSES, "status") == EXPECTED_STATUSES


def test_parses_account_id_from_json_string_or_integer(spark):
    id_cases = {
        '"true"': "true",
        '""': "",
        '"\\u00e9\\""': 'é"',
        "-12": "-12",
        "7" * 45: "7" * 45,
    }
    expected = {
        VALID_PAYLOAD.replace('"a"', raw_id): parsed_id
        for raw_id, parsed_id in id_cases.items()
    }
    assert validate_payloads(spark, expected, "account_id") == expected


def test_ingestion_is_idempotent_across_redeliveries_and_restarts(spark, tmp_path):
    deliveries = generate_edge_case_tables(seed=3)["account_feed"]
    deliveries.append((-1, "account_closed", "relay busy", datetime(1969, 1, 1)))
    target = str(tmp_path / "landed")
    folder = write_sources(tmp_path / "raw", account_feed=deliveries[:100])
    with failing_publish("account_closed"), pytest.raises(SimulatedCrash):
        ingest_account_feed(spark, folder, target=target)

    write_sources(tmp_path / "raw", account_feed=deliveries[60:])
    expected = run_reference_sql(folder, "ingest_account_feed")
    for _ in range(2):
        assert (
            collect_sorted(ingest_account_feed(spark, folder, target=target))
            == expected
        )

    quarantined_df = (
        Table(spark, f"{target}/{QUARANTINE}").read().select("message_id", "payload")
    )
    payloads_by_id = {row[0]: row[2] for row in deliveries}
    assert collect_sorted(quarantined_df) == [
        (row[0], payloads_by_id[row[0]]) for row in expected if row[2] != "accepted"
    ]


def test_ingested_file_is_not_read_again(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    target = str(tmp_path / "landed")
    first, second = (
        (n, "account_transactions", VALID_PAYLOAD, datetime(2024, 7, 1)) for n in (1, 2)
    )
    ingest_account_feed(
        spark, write_sources(raw_dir, account_feed=[first]), target=target
    )

    # Deliberately corrupt the file so that any read fails, preserving its size and mtime.
    [file] = (raw_dir / "account_feed.parquet").iterdir()
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    ingested_df = ingest_account_feed(
        spark, write_sources(raw_dir, account_feed=[second]), target=target
    )
    assert collect_sorted(ingested_df.select("message_id")) == [(1,), (2,)]
