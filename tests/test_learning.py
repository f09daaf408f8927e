"""Models must outperform their baselines on held-out data, without data leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.definitions import build_standalone_sql
from daybook.learning import queries
from daybook.learning.closure_risk import evaluate_risk_scores
from daybook.learning.features import build_account_snapshots, build_period_snapshots
from daybook.learning.linear import fit_classifier
from daybook.learning.rhythms import WEEKDAY_SHARE_COLUMNS
from daybook.learning.volume_forecast import forecast_error
from daybook.staging.staged import stage_folder
from tests.support import (
    connect_duckdb,
    run_reference_sql,
    collect_sorted,
    write_source_rows,
    write_sources,
)

JOBS = [
    queries.closure_risk_scores,
    queries.account_type_imputation,
    queries.account_volume_forecast,
    queries.user_behaviour_clusters,
    queries.unusual_account_behaviour,
]


def write_modified_sources(
    folder: str, destination: Path, where="true", **overrides: str
) -> str:
    """Write a reordered copy of the sources, with an optional filter and column overrides."""
    rows = (
        connect_duckdb(folder)
        .sql(build_standalone_sql("source_rows"))
        .filter(where)
        .order("hash(raw_time)")
    )
    return write_source_rows(destination, rows, **overrides)


def test_closure_risk_meets_auc_threshold_without_future_leakage(
    spark, medium_sample, tmp_path
):
    result_df = queries.closure_risk_scores(spark, medium_sample)
    scores = collect_sorted(result_df)
    daily_snapshots = connect_duckdb(medium_sample).sql(
        build_standalone_sql("fct_accounts_snapshot_day_exact")
    )
    open_accounts = daily_snapshots.filter(
        "date_day = '2024-04-30' AND is_account_open"
    ).select("account_id")
    closed_accounts = {
        account
        for account, closed_at in run_reference_sql(medium_sample, "stg_account_closed")
        if closed_at and "2024-05-01" <= str(closed_at.date()) <= "2024-06-29"
    }
    assert [(row[0], row[2]) for row in scores] == sorted(
        (account, account in closed_accounts) for (account,) in open_accounts.fetchall()
    )

    risk = np.array([row[1] for row in scores])
    labels = np.array([row[2] for row in scores])
    auc = (risk[labels][:, None] > risk[~labels]).mean()
    assert auc >= 0.6
    assert labels.mean() / 2 <= risk.mean() <= labels.mean() * 2
    metrics = evaluate_risk_scores(
        result_df.toDF("account_id", "risk", "closes_next")
    ).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)

    pre_cutoff_folder = write_modified_sources(
        medium_sample, tmp_path, "event_at < '2024-05-01'"
    )
    pre_cutoff_scores = collect_sorted(
        queries.closure_risk_scores(spark, pre_cutoff_folder)
    )
    assert [row[:2] for row in pre_cutoff_scores] == [row[:2] for row in scores]


def test_forecast_beats_naive_baseline_without_future_leakage(
    spark, medium_sample, tmp_path
):
    result_df = queries.account_volume_forecast(spark, medium_sample)
    forecasts = collect_sorted(result_df)
    expected_volumes = {
        account: [0, 0]
        for account, _, _, created_at, _ in run_reference_sql(
            medium_sample, "account_register"
        )
        if created_at and str(created_at.date()) <= "2024-06-02"
    }
    for account, day, count in run_reference_sql(medium_sample, "account_uses"):
        if account in expected_volumes and "2024-05-06" <= str(day) <= "2024-06-30":
            expected_volumes[account][str(day) > "2024-06-02"] += count
    assert {row[0]: list(row[1:3]) for row in forecasts} == expected_volumes

    previous, actual, forecast = np.log1p([row[1:] for row in forecasts]).T
    assert forecast.min() >= 0
    errors = [np.mean((estimate - actual) ** 2) for estimate in (forecast, previous)]
    assert errors[0] < errors[1]
    assert list(forecast_error(result_df).first()) == pytest.approx(errors)

    pre_cutoff_folder = write_modified_sources(
        medium_sample, tmp_path, "event_at < '2024-06-03'"
    )
    pre_cutoff_forecasts = collect_sorted(
        queries.account_volume_forecast(spark, pre_cutoff_folder)
    )
    assert [row[3] for row in pre_cutoff_forecasts] == [row[3] for row in forecasts]


def test_imputation_beats_majority_class_baseline_without_holdout_leakage(
    spark, medium_sample, tmp_path
):
    predictions_df = queries.account_type_imputation(spark, medium_sample)
    holdout_pdf = predictions_df.where("split_name = 'holdout'").toPandas()
    baseline_accuracy = holdout_pdf.account_type.value_counts(normalize=True).max()
    assert (
        holdout_pdf.predicted_type == holdout_pdf.account_type
    ).mean() >= baseline_accuracy + 0.1
    assert holdout_pdf.confidence.between(1 / 3, 1).all()

    holdout_ids = holdout_pdf.account_id.tolist()
    masked_type_expr = (
        f"if(account_id_hashed IN {holdout_ids}, 'uk_retail_joint', account_type)"
    )
    masked_folder = write_modified_sources(
        medium_sample, tmp_path, account_type=masked_type_expr
    )
    masked_predictions_df = queries.account_type_imputation(spark, masked_folder)
    assert collect_sorted(masked_predictions_df.drop("account_type")) == collect_sorted(
        predictions_df.drop("account_type")
    )


def test_clusters_are_compact_and_independent_of_row_order(
    spark, medium_sample, tmp_path
):
    clusters_df = queries.user_behaviour_clusters(spark, medium_sample)
    users_pdf = clusters_df.toPandas().set_index("user_id").sort_index()
    active_days_pdf = (
        connect_duckdb(medium_sample).sql(build_standalone_sql("user_active_days")).df()
    )
    weekday_counts = (
        active_days_pdf.groupby(["user_id", active_days_pdf.used_on.dt.weekday])
        .size()
        .unstack(fill_value=0)
    )
    eligible_user_counts = weekday_counts[weekday_counts.sum(axis=1) >= 20]
    shares = users_pdf[list(WEEKDAY_SHARE_COLUMNS)]
    assert users_pdf.active_days.to_dict() == eligible_user_counts.sum(axis=1).to_dict()
    assert np.allclose(shares.mul(users_pdf.active_days, axis=0), eligible_user_counts)

    within_cluster_sse = (
        ((shares - shares.groupby(users_pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users_pdf.cluster_id) == {0, 1, 2, 3}
    assert within_cluster_sse <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2

    reordered_df = queries.user_behaviour_clusters(
        spark, write_modified_sources(medium_sample, tmp_path)
    )
    assert collect_sorted(reordered_df) == collect_sorted(clusters_df)


def test_multiple_anomaly_signals_rank_above_a_single_signal(spark, tmp_path):
    anomalous_accounts = ["mixed", "bursting", "flapping", "ghostly"]
    accounts = anomalous_accounts + [f"plain{i}" for i in range(40)]
    folder = write_sources(
        tmp_path,
        account_created=[
            (account, "u", "uk_retail", "2024-01-01") for account in accounts
        ],
        account_closed=[("mixed", "2024-02-02"), ("ghostly", "2024-02-02")],
        account_reopened=[
            (a, f"2024-03-0{n}") for a in ("mixed", "flapping") for n in (1, 2, 3)
        ],
        account_transactions=[
            *(
                (f"2024-02-0{n}", account, "2")
                for account in accounts
                for n in range(1, 7)
            ),
            *(("2024-02-01", account, "90") for account in ("mixed", "bursting")),
        ],
    )
    ranking_df = queries.unusual_account_behaviour(spark, folder)
    rows = collect_sorted(ranking_df.select("review_rank", "account_id", "main_reason"))
    assert rows[0][:2] == (1, "mixed")
    assert rows[1:4] == [
        (2, "bursting", "bursts"),
        (2, "flapping", "reopenings"),
        (2, "ghostly", "activity_while_closed"),
    ]
    assert [(rank, reason) for rank, _, reason in rows[4:]] == [(5, None)] * 40


@pytest.mark.parametrize("job", JOBS)
def test_single_account_produces_result_without_nulls(spark, tmp_path, job):
    folder = write_sources(
        tmp_path,
        account_created=[("a", "u", None, "2024-04-01")],
        account_transactions=[(f"2024-4-{day}", "a", "1") for day in range(1, 25)],
    )
    (row,) = collect_sorted(job(spark, folder).drop("main_reason"))
    assert None not in row


def test_period_snapshots_match_account_snapshots_at_each_cutoff(spark, small_sample):
    staged = stage_folder(spark, small_sample)
    last_cutoff = date(2024, 6, 2)
    by_period_df = build_period_snapshots(staged, last_cutoff, 28).where(
        "period IN (0, 1, 9)"
    )
    cutoffs = [last_cutoff - timedelta(28 * period) for period in (0, 1, 9)]
    by_cutoff_df = build_account_snapshots(staged, cutoffs, 28).where("age >= 0")
    common_columns = [
        name for name in by_period_df.columns if name in by_cutoff_df.columns
    ]
    assert collect_sorted(by_period_df.select(*common_columns)) == collect_sorted(
        by_cutoff_df.select(*common_columns)
    )


def test_classifier_warns_when_it_does_not_converge(spark):
    feature = F.col("id")
    with pytest.warns(UserWarning, match="did not converge"):
        fit_classifier(
            spark.range(20),
            [feature],
            feature > 5,
            [False, True],
            0.01,
            max_iterations=1,
        )
