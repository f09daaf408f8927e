"""Schemas of the raw tables delivered by the loader. Timestamps without a time zone are UTC."""

CREATED = "account_created"
CLOSED = "account_closed"
REOPENED = "account_reopened"
TRANSACTIONS = "account_transactions"
FEED = "account_feed"
STATUS_REQUESTS = "status_requests"

EVENT_SOURCES = (CLOSED, REOPENED, TRANSACTIONS)
ACCOUNT_SOURCES = (CREATED, *EVENT_SOURCES)

RAW_ACCOUNT_ID = "account_id_hashed"

# Ingestion timestamp that the loader appends after the columns of each account source.
LOADED_AT = "loaded_at"

# Source columns and their declared types for each table, in schema order.
COLUMNS = {
    CREATED: {
        RAW_ACCOUNT_ID: "string",
        "user_id_hashed": "string",
        "account_type": "string",
        "created_ts": "string",
    },
    CLOSED: {RAW_ACCOUNT_ID: "string", "closed_ts": "string"},
    REOPENED: {RAW_ACCOUNT_ID: "string", "reopened_ts": "string"},
    TRANSACTIONS: {
        "date": "string",
        RAW_ACCOUNT_ID: "string",
        "transactions_num": "string",
    },
    FEED: {
        "message_id": "bigint",
        "source_name": "string",
        "payload": "string",
        "sent_at": "timestamp_ntz",
    },
    STATUS_REQUESTS: {
        "request_id": "bigint",
        RAW_ACCOUNT_ID: "string",
        "status_at": "timestamp_ntz",
    },
}


def declared_columns(table: str) -> dict[str, str]:
    """Return a table's columns and declared types, including any ingestion timestamp."""
    return COLUMNS[table] | (
        {LOADED_AT: "timestamp_ntz"} if table in ACCOUNT_SOURCES else {}
    )
