"""Deduplicate account creations to the one record per account that every model expects.

Creation events include duplicates, retries and secondary account holders. Joining them without
deduplication would fan out downstream rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT_ATTRIBUTES = ("user_id", "account_type", "created_at")


def creation_rank(created_at: str = "created_at") -> Column:
    """Build a sort-key struct of account attributes whose minimum identifies the row to keep.

    Rows are ordered by creation time, then user ID, then account type, with nulls last.
    """
    return F.struct(
        F.isnull(created_at).alias("undated"),
        created_at,
        F.isnull("user_id").alias("unowned"),
        "user_id",
        "account_type",
    )


def deduplicate_accounts(created: DataFrame) -> DataFrame:
    """Return the earliest creation per non-null account ID, with a ``creation_rows`` count."""
    return (
        created.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min(creation_rank()).alias("first"), F.count("*").alias("creation_rows"))
        .select(
            "account_id",
            *(f"first.{name}" for name in ACCOUNT_ATTRIBUTES),
            "creation_rows",
        )
    )


def count_dropped_creations(created: DataFrame) -> dict[str, int]:
    """Count the staged creations dropped for having a null or duplicate account ID."""
    counts = created.agg(
        F.count_if(F.isnull("account_id")).alias("null_id"),
        (F.count("account_id") - F.count_distinct("account_id")).alias("repeated_id"),
    )
    return counts.first().asDict()
