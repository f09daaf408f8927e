"""Find users connected by shared accounts, and build account replacement chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.numbers import zero_if_null
from daybook.functions.times import MICROS_PER_HOUR
from daybook.operators.graphs import connected_components, find_roots
from daybook.operators.running import as_of_join
from daybook.operators.skew import with_group_aggregates
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize


def find_connected_users(created: DataFrame) -> DataFrame:
    """Assign each user to a connected component of users linked by shared accounts.

    Each holder of an account is linked to the holder with the smallest user id rather than to
    every other holder, so the graph has at most one edge per user-account pair.
    """
    user_id = F.col("user_id")
    user_accounts = (
        created.where(user_id.isNotNull()).select("user_id", "account_id").distinct()
    )
    holdings = materialize(
        with_group_aggregates(
            user_accounts, ["account_id"], "user_id", first_holder=(F.min, user_id)
        )
    )
    components = connected_components(
        holdings.select(user_id.alias("node"), F.col("first_holder").alias("neighbour"))
    )
    # Count each account only for its smallest user id, so group totals do not double count.
    members = (
        holdings.groupBy("user_id")
        .agg(F.count_if(user_id == F.col("first_holder")).alias("accounts"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("group_id", F.coalesce("component", "user_id"))
    )
    return with_group_aggregates(
        members,
        ["group_id"],
        "user_id",
        group_users=(F.sum, F.lit(1)),
        group_accounts=(F.sum, F.col("accounts")),
    ).select("user_id", "group_id", "group_users", "group_accounts")


def find_replacements(staged: StagedSources, within_hours: int) -> DataFrame:
    """Match each account to the one it replaces, as ``replaced.account_id`` and ``.created_at``.

    An account replaces an older one of the same user and type that first closed at most
    ``within_hours`` before its creation. If several match, the most recently closed is used. The
    as-of join avoids generating every pair of a user's accounts.
    """
    first_closures = staged.closed.groupBy("account_id").agg(
        F.min("closed_at").alias("closed_at")
    )
    just_after_creation = F.timestamp_micros(F.unix_micros("created_at") + 1)
    candidates = (
        staged.accounts.join(first_closures, "account_id")
        .dropna(subset=["created_at", "closed_at"])
        .select(
            "user_id",
            "account_type",
            F.greatest("closed_at", just_after_creation).alias("created_at"),
            # Negate the timestamp so min() picks the latest closure, then the smallest id on ties.
            F.struct(
                (-F.unix_micros("closed_at")).alias("negated_closure"),
                "account_id",
                "created_at",
            ).alias("replaced"),
        )
    )
    matched = as_of_join(
        staged.accounts,
        candidates,
        ["user_id", "account_type"],
        "created_at",
        "account_id",
        replaced=F.min,
    )
    gap_micros = F.unix_micros("created_at") + F.col("replaced.negated_closure")
    replaced_in_window = F.when(
        gap_micros <= within_hours * MICROS_PER_HOUR, F.col("replaced")
    )
    return matched.select(
        "account_id",
        "created_at",
        replaced_in_window.dropFields("negated_closure").alias("replaced"),
    )


def build_replacement_chains(
    staged: StagedSources, within_hours: int = 168
) -> DataFrame:
    """Return each account with the account it replaces and the root of its replacement chain."""
    accounts = materialize(find_replacements(staged, within_hours))
    # Include the creation time in the node to avoid an extra lookup for the root's.
    account_node = F.struct("account_id", "created_at")
    edges = accounts.where(F.isnotnull("replaced")).select(
        account_node.alias("node"), F.col("replaced").alias("parent")
    )
    roots = find_roots(edges).select("node.account_id", "root", "depth")
    root = F.coalesce("root", account_node)
    return accounts.join(roots, "account_id", "left").select(
        "account_id",
        F.col("replaced.account_id").alias("replaced_account_id"),
        root["account_id"].alias("root_account_id"),
        zero_if_null("depth").alias("depth"),
        root["created_at"].alias("root_created_at"),
    )
