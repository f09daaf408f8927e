"""Change data capture (CDC) by diffing two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_net_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with ``change_type`` 'insert', 'update' or 'delete'.

    Inserts and updates contain the new values, and deletes contain the old values. Both keys and
    values are compared with null-safe equality.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*old_df.columns).alias(alias)
        )

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        to_keyed_struct(old_df, "before")
        .join(to_keyed_struct(new_df, "after"), "key", "full")
        .where(~before.eqNullSafe(after))
        .select(
            change_type.alias("change_type"), F.coalesce(after, before).alias("row")
        )
        .select("change_type", "row.*")
    )


def get_updated_or_deleted_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the updates and deletes in the output of ``compute_net_changes``."""
    return changes.where(F.col("change_type") != "insert").select(*keys)


def added_rows(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: the inserts and updates from ``compute_net_changes``."""
    return changes.where(F.col("change_type") != "delete").drop("change_type")
