"""Impute the account type for accounts that were ingested without one."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_date
from daybook.learning.features import build_account_snapshots, usage_features
from daybook.learning.linear import fit_classifier, softmax_probability
from daybook.operators.skew import with_group_aggregates
from daybook.settings import ACCEPTED_TYPES, PRODUCT_TYPES, UNASSIGNED
from daybook.staging.staged import StagedSources
from daybook.storage.scratch import materialize


def impute_types(staged: StagedSources, as_of: date) -> DataFrame:
    """Predict the most likely product, with a ``confidence``, for each account of an accepted type.

    Accounts created on every fifth day of the month are held out to measure accuracy. No feature
    uses any account's type, so holdout labels cannot leak into the predictions.
    """
    holder_counts = staged.created.groupBy("account_id").agg(
        F.count_distinct("user_id").alias("holders")
    )
    user_stats = with_group_aggregates(
        staged.accounts,
        ["user_id"],
        "account_id",
        user_accounts=(F.sum, F.lit(1)),
        signed_up_at=(F.min, F.col("created_at")),
    ).select("account_id", "user_accounts", "signed_up_at")
    split = (
        F.when(F.col("account_type") == UNASSIGNED, "impute")
        .when(F.dayofmonth(utc_date("created_at")) % 5 == 0, "holdout")
        .otherwise("train")
    )
    accounts = materialize(
        build_account_snapshots(staged, [as_of])
        .where(F.col("account_type").isin(*ACCEPTED_TYPES))
        .join(holder_counts, "account_id")
        .join(user_stats, "account_id")
        .withColumn("split_name", split)
    )
    features = [
        *usage_features(),
        F.col("days_used_on_weekends") / F.greatest("days_used_ever", F.lit(1)),
        F.log1p("closures"),
        F.col("is_open"),
        F.col("holders") > 1,
        F.log(F.coalesce("user_accounts", F.lit(1))),
        F.col("created_at").eqNullSafe(F.col("signed_up_at")),
    ]
    training = accounts.where(F.col("split_name") == "train")
    logits_expr = fit_classifier(
        training, features, F.col("account_type"), PRODUCT_TYPES, penalty=0.001
    )
    logits = F.col("logits")
    argmax_position = F.array_position(logits, F.array_max(logits)).cast("int")
    return accounts.withColumn("logits", logits_expr).select(
        "account_id",
        "account_type",
        "split_name",
        F.element_at(F.lit(list(PRODUCT_TYPES)), argmax_position).alias(
            "predicted_type"
        ),
        softmax_probability(logits, F.array_max(logits)).alias("confidence"),
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of a majority-class baseline."""
    counts_by_type = (
        predictions.where(F.col("split_name") == "holdout")
        .groupBy("account_type")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("predicted_type") == F.col("account_type")).alias(
                "correct"
            ),
        )
    )
    return counts_by_type.agg(
        F.try_divide(F.sum("correct"), F.sum("accounts")).alias("accuracy"),
        F.try_divide(F.max("accounts"), F.sum("accounts")).alias(
            "commonest_type_share"
        ),
    )
