"""Parse feed messages, validate them against their source schema and profile their fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import as_timestamp, utc_midnight
from daybook.sources.schemas import (
    ACCOUNT_SOURCES,
    COLUMNS,
    CREATED,
    RAW_ACCOUNT_ID,
    TRANSACTIONS,
)
from daybook.staging.models import STAGING_MODELS, STG_CREATED, STG_TRANSACTIONS

ACCEPTED = "accepted"
EVENT_COLUMNS = (
    "account_id",
    "event_at",
    "user_id",
    "account_type",
    "number_of_transactions",
)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse top-level JSON fields into ``texts`` and ``values`` maps and add an ``is_object`` flag.

    ``texts`` preserves an integer's digits, while the variants in ``values`` distinguish "7" from
    7. Both Spark parsers ignore anything after the first JSON value, so the payload is wrapped in
    brackets for one and in braces for the other: no trailing text can close both wrappers.
    """
    array_wrapped = F.concat(F.lit("["), "payload", F.lit("]"))
    object_wrapped = F.concat(F.lit('{"payload":'), "payload", F.lit("}"))
    parsed = messages.withColumns(
        {
            "texts": F.get(F.from_json(array_wrapped, "array<map<string, string>>"), 0),
            "values": F.try_variant_get(
                F.try_parse_json(object_wrapped), "$.payload", "map<string, variant>"
            ),
        }
    )
    return parsed.withColumn("is_object", F.isnotnull("texts") & F.isnotnull("values"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each message and typed event columns to accepted ones.

    The status is the first match among 'unknown_source', 'malformed', 'null_account', 'bad_time',
    'bad_count' and 'accepted'. Values are cast by the staging models, so the feed and batch loads
    accept the same inputs. Supports both batch and streaming DataFrames.
    """
    source = F.col("source_name")
    is_creation = source == CREATED
    is_transaction = source == TRANSACTIONS
    time_field = F.coalesce(
        *(F.when(source == m.source, m.raw_time) for m in STAGING_MODELS)
    )
    # Creations, closures and reopens share a timestamp format, so all are parsed as created_ts.
    raw_df = parse_payloads(messages).withColumns(
        {
            RAW_ACCOUNT_ID: _extract_field_text(RAW_ACCOUNT_ID),
            "user_id_hashed": F.when(
                is_creation, _extract_field_text("user_id_hashed")
            ),
            "account_type": F.when(is_creation, _extract_field_text("account_type")),
            "created_ts": F.when(~is_transaction, _extract_field_text(time_field)),
            "date": F.when(is_transaction, _extract_field_text("date")),
            "transactions_num": F.when(
                is_transaction, _extract_field_text("transactions_num")
            ),
        }
    )
    staged = raw_df.withColumns(
        STG_CREATED.columns(raw_df) | STG_TRANSACTIONS.columns(raw_df)
    )
    converted = staged.withColumns(
        {
            "event_at": F.coalesce("created_at", utc_midnight("transaction_date")),
            "account_type": F.when(is_creation, F.col("account_type")),
        }
    )
    status = (
        F.when(source.isNull() | ~source.isin(*ACCOUNT_SOURCES), "unknown_source")
        .when(~F.col("is_object"), "malformed")
        .when(F.isnull("account_id"), "null_account")
        .when(F.isnull("event_at"), "bad_time")
        .when(is_transaction & F.isnull("number_of_transactions"), "bad_count")
        .otherwise(ACCEPTED)
    )
    # The explode blocks predicate pushdown, so filtering on status does not re-parse the payloads.
    return converted.withColumn("status", F.explode(F.array(status))).select(
        *messages.columns,
        "status",
        *(
            F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name)
            for name in EVENT_COLUMNS
        ),
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop redeliveries, which are exact duplicates, and cast ``sent_at`` to a timestamp."""
    sent_at = as_timestamp(feed, "sent_at").alias("sent_at")
    return feed.select("message_id", "source_name", "payload", sent_at).distinct()


def profile_payload_fields(feed: DataFrame) -> DataFrame:
    """Return message counts and first/last send times per source, top-level field and JSON type."""
    known_fields = F.map_from_arrays(
        F.lit(list(ACCOUNT_SOURCES)),
        F.array(*(F.lit(list(COLUMNS[name])) for name in ACCOUNT_SOURCES)),
    )
    messages = deduplicate_messages(feed).where(
        F.col("source_name").isin(*ACCOUNT_SOURCES)
    )
    fields = F.explode(F.when(F.col("is_object"), F.col("values"))).alias(
        "field_name", "value"
    )
    return (
        parse_payloads(messages)
        .select("source_name", "sent_at", fields)
        .groupBy(
            "source_name", "field_name", _json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .withColumn(
            "is_known_field",
            F.array_contains(known_fields[F.col("source_name")], F.col("field_name")),
        )
    )


def _extract_field_text(field_name: Column | str) -> Column:
    """Extract a JSON string or integer field as text. Return null for any other value."""
    text = F.col("texts")[field_name]
    is_string = F.schema_of_variant(F.col("values")[field_name]) == "STRING"
    # The parsers drop the sign of -0. Replace it with -1 and re-parse to detect a negative zero.
    patched_payload = F.replace("payload", F.lit("-0"), F.lit("-1"))
    reparsed = F.call_function(
        "get_json_object", patched_payload, F.concat(F.lit("$."), F.lit(field_name))
    )
    return (
        F.when(is_string, text)
        .when(text == "0", F.when(reparsed == "-1", "-0").otherwise("0"))
        .when(text.rlike(r"^-?\d+\z"), text)
    )


def _json_type(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
