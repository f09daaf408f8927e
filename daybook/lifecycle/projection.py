"""Forecast the number of active, idle and closed accounts with a Markov chain."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATES = ("active", "idle", "closed")


def project_states(
    monthly_states: DataFrame, as_of: date, months_ahead: int = 12
) -> DataFrame:
    """Return expected counts of the report month's accounts by type, month ahead and state.

    ``monthly_states`` has columns ``account_id, account_type, month_start, month_end_state``.
    Transition probabilities are estimated per account type from consecutive months. A state with
    no observed transitions, including self-transitions, is treated as absorbing.
    """
    state = F.col("month_end_state")
    next_state = F.col("next_state")
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    is_current = F.col("month_start") == F.lit(as_of.replace(day=1))

    def transition_probability(source: str, target: str) -> Column:
        transition_count = F.count_if((state == source) & (next_state == target))
        total_count = F.count_if((state == source) & next_state.isNotNull())
        return F.coalesce(
            F.try_divide(transition_count, total_count), F.lit(float(source == target))
        )

    initial_counts = F.array(
        *(F.count_if(is_current & (state == name)).cast("double") for name in STATES)
    )
    transition_matrix = F.array(
        *(
            F.array(*(transition_probability(source, target) for source in STATES))
            for target in STATES
        )
    )
    markov_chains = (
        monthly_states.withColumn("next_state", F.lead(state).over(account_window))
        .groupBy("account_type")
        .agg(
            initial_counts.alias("stock"),
            transition_matrix.alias("inflows"),
            F.max(is_current).alias("is_current"),
        )
        .where("is_current")
    )
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead),
        F.array("stock").cast("array<array<double>>"),
        lambda acc, _: F.array_append(acc, _advance_one_month(F.element_at(acc, -1))),
    )
    return markov_chains.select(
        "account_type", F.posexplode(forecast).alias("ahead", "stock")
    ).select(
        "account_type",
        F.col("ahead").cast("bigint").alias("months_ahead"),
        F.explode(F.map_from_arrays(F.lit(list(STATES)), "stock")).alias(
            "account_state", "expected_accounts"
        ),
    )


def _advance_one_month(state_counts: Column) -> Column:
    def expected_count(probabilities: Column) -> Column:
        products = F.zip_with(
            state_counts, probabilities, lambda count, probability: count * probability
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform("inflows", expected_count)
