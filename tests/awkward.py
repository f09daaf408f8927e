"""Small random source tables with many ties, boundary values, duplicates, nulls and invalid values.

All data is synthetic, including the deliberately corrupted values.
"""

import json
import random
from datetime import datetime, timedelta

# Events cluster around these timestamps, so they often tie or differ by a microsecond.
ANCHOR_TIMES = [
    datetime(2023, 12, 31),
    datetime(2024, 2, 20),
    datetime(2024, 3, 1),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 6, 15),
    datetime(2024, 6, 23),
    datetime(2024, 6, 30),
]
ACCOUNT_TYPES = (
    ["uk_retail"] * 6
    + ["uk_retail_pot"] * 3
    + ["uk_retail_joint", None, "", "UK_RETAIL"]
)
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    " 2024-03-01",
    "2024-03-01 24:00:00",
]
INVALID_DATES = [None, "", "2024", "2024-03-01 00:00:00", "2024-13-01"]
RAW_COUNTS = ["1", "1", "2", "3", "+4", "12", "40", "0", "-1", "-3", None, "1.5", " 2"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all six raw tables, keyed by table name."""
    rng = random.Random(seed)
    accounts = [f"a{i:02d}" for i in range(60)] + ["", "é", "\U0001f600", "￮"]
    users = [f"u{i:02d}" for i in range(30)] + ["u00"] * 12 + ["", None, None]
    event_account_ids = accounts + ["a00"] * 12 + [None, "ghost", " A01 "]

    def random_event_time() -> datetime:
        days = rng.choice([0, 0, 0, 1, 1, 7, -7, -30])
        micros = rng.choice([0, 0, 0, 1, -1])
        return rng.choice(ANCHOR_TIMES) + timedelta(days, microseconds=micros)

    def random_arrival_time(event_time: datetime) -> datetime:
        return event_time + timedelta(
            rng.choice([-20, 0, 1, 1, 1, 2, 5, 45]), hours=rng.choice([0, 3])
        )

    def random_time_fields() -> tuple[str | None, datetime]:
        event_time = random_event_time()
        raw_ts = (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.08
            else _random_timestamp_string(rng, event_time)
        )
        return raw_ts, random_arrival_time(event_time)

    def make_transaction_row(account: str | None, day: datetime) -> tuple:
        formatted_date = rng.choice(
            [f"{day:%Y-%m-%d}", f"{day.year}-{day.month}-{day.day}"]
        )
        raw_date = rng.choice(INVALID_DATES) if rng.random() < 0.03 else formatted_date
        return raw_date, account, rng.choice(RAW_COUNTS), random_arrival_time(day)

    created = [
        (account, rng.choice(users), rng.choice(ACCOUNT_TYPES), *random_time_fields())
        for account in accounts + rng.choices([*accounts, None], k=20)
    ]
    created.append(("ancient", "u01", "uk_retail", "1970-01-01", ANCHOR_TIMES[0]))
    transactions = [
        make_transaction_row(account, start + timedelta(offset))
        for account, start in [
            (rng.choice(event_account_ids), random_event_time()) for _ in range(260)
        ]
        for offset in range(rng.choice([1, 1, 2, 4, 9]))
    ]
    transactions += [
        (day, "ancient", "5", ANCHOR_TIMES[0]) for day in ("2009-12-31", "2031-01-01")
    ]
    tables = {
        "account_created": created,
        "account_closed": [
            (rng.choice(event_account_ids), *random_time_fields()) for _ in range(130)
        ],
        "account_reopened": [
            (rng.choice(event_account_ids), *random_time_fields()) for _ in range(170)
        ],
        "account_transactions": transactions,
        "account_feed": [
            _make_message(rng, i, random_event_time()) for i in range(150)
        ],
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    requests = [
        (i, rng.choice(event_account_ids), random_event_time() if i % 25 else None)
        for i in range(300)
    ]
    return with_duplicates | {"status_requests": requests}


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str:
    return rng.choice(
        [
            f"{timestamp:%Y-%m-%d %H:%M:%S.%f} UTC",
            f"{timestamp.isoformat()}Z",
            timestamp.isoformat(" "),
            f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
            f"{(timestamp - timedelta(hours=8)).isoformat()}-08:00",
        ]
    )


def _make_message(rng: random.Random, message_id: int, sent_at: datetime) -> tuple:
    raw_ts = _random_timestamp_string(rng, sent_at)
    source, fields = rng.choice(
        [
            (
                "account_created",
                {"created_ts": raw_ts, "user_id_hashed": "u1", "account_type": "x"},
            ),
            ("account_closed", {"closed_ts": raw_ts, "account_type": "stray"}),
            ("account_reopened", {"reopened_ts": raw_ts}),
            (
                "account_transactions",
                {"date": f"{sent_at:%Y-%m-%d}", "transactions_num": 3},
            ),
        ]
    )
    fields["account_id_hashed"] = "a01"
    if rng.random() < 0.6:
        fuzzed_value = rng.choice(
            [None, True, 2.5, 17, "17", "true", "", [1], {"date": "2024-01-01"}]
        )
        fields[rng.choice([*fields, "Date", "new"])] = fuzzed_value
    payload = json.dumps(fields)
    if rng.random() < 0.15:
        payload = rng.choice(
            [None, "", "busy", payload[:-3], f"[{payload}]", payload + "}"]
        )
    if rng.random() < 0.1:
        source = rng.choice([None, source.upper(), "account_frozen"])
    return message_id, source, payload, sent_at
