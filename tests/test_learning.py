"""Tests that evaluate models on held-out dates and compare them with simple baselines."""

import numpy as np
import pandas as pd
import pytest

from afterglow.learning.forecasts import predict_app_duration, predict_app_failure
from afterglow.learning.profiles import FEATURE_SOURCES, learn_workload_profiles
from afterglow.tables import APP_KEY, APPLICATIONS, STAGES
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import assert_same_rows, read_rows, values, write_tables

SCORING_START_DATE = "2026-03-01"


def predict_baseline_by_app_name(
    examples: pd.DataFrame, label: pd.Series
) -> tuple[pd.Series, pd.Series]:
    """Return the holdout labels and their baseline predictions: the mean training label per app name."""
    is_train = examples["dt"] < SCORING_START_DATE
    means = label[is_train].groupby(examples.app_name).mean()
    return label[~is_train], examples.app_name[~is_train].map(means).fillna(
        label[is_train].mean()
    )


def compute_roc_auc(failed: pd.Series, risk: pd.Series) -> float:
    failures = failed.sum()
    successes = (~failed).sum()
    return (risk.rank()[failed].sum() - failures * (failures + 1) / 2) / (
        failures * successes
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def run_reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(60):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_failure_auc_is_within_tolerance_of_baseline(spark, data_dir, size):
    apps = pd.DataFrame(read_rows(data_dir / size, APPLICATIONS))
    completed_apps = apps[apps.status.isin(["FINISHED", "FAILED"])]
    failed, baseline = predict_baseline_by_app_name(
        completed_apps, completed_apps.status == "FAILED"
    )
    predictions = predict_app_failure(
        spark, data_dir / size, score_from=SCORING_START_DATE
    ).toPandas()
    assert (
        len(predictions) == len(failed) and predictions.failure_risk.between(0, 1).all()
    )
    model_auc = compute_roc_auc(predictions.failed, predictions.failure_risk)
    assert model_auc >= compute_roc_auc(failed, baseline) - 0.04


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_duration_error_is_within_tolerance_of_baseline(spark, data_dir, size):
    apps = pd.DataFrame(read_rows(data_dir / size, APPLICATIONS))
    finished_apps = apps[(apps.status == "FINISHED") & (apps.duration_ms > 0)]
    actual, baseline = predict_baseline_by_app_name(
        finished_apps, np.log(finished_apps.duration_ms)
    )
    predictions = predict_app_duration(
        spark, data_dir / size, score_from=SCORING_START_DATE
    ).toPandas()
    errors = np.log(predictions.predicted_ms / predictions.duration_ms).abs()
    assert len(predictions) == len(actual) and np.isfinite(errors).all()
    assert errors.mean() <= 1.2 * (baseline - actual).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    rows = generate_edge_case_tables(seed=4)[APPLICATIONS]
    flipped_status = {"FINISHED": "FAILED", "FAILED": "FINISHED"}
    perturbations = {
        predict_app_failure: lambda row: {
            "status": flipped_status.get(row["status"]),
            "duration_ms": 1,
        },
        predict_app_duration: lambda row: {
            "duration_ms": 7 * (row["duration_ms"] or 0)
        },
    }
    original_source = write_tables(tmp_path / "original", {APPLICATIONS: rows})
    for predict, perturb in perturbations.items():
        perturbed_rows = [
            row | perturb(row) if row["dt"] >= SCORING_START_DATE else row
            for row in rows
        ]
        sources = (
            original_source,
            write_tables(tmp_path / predict.__name__, {APPLICATIONS: perturbed_rows}),
        )
        before_df, after_df = (
            predict(spark, source, score_from=SCORING_START_DATE) for source in sources
        )
        prediction_col = before_df.columns[-1]
        assert None not in values(before_df, prediction_col)
        assert_same_rows(
            values(after_df, *APP_KEY, prediction_col),
            values(before_df, *APP_KEY, prediction_col),
        )


@pytest.mark.parametrize(
    "past", [[], ["FINISHED"], ["FINISHED", "FAILED", "FINISHED"]], ids=len
)
def test_predicts_with_little_or_no_training_data(spark, tmp_path, past):
    rows = [
        {"dt": "2026-02-01", "status": status, "duration_ms": duration_ms}
        for duration_ms, status in enumerate(past, 1)
    ]
    rows.append({"status": "FINISHED", "duration_ms": 5, "app_name": "never seen"})
    source = write_tables(tmp_path, {APPLICATIONS: rows})
    (risk,) = values(
        predict_app_failure(spark, source, score_from=SCORING_START_DATE),
        "failure_risk",
    )
    (predicted_ms,) = values(
        predict_app_duration(spark, source, score_from=SCORING_START_DATE),
        "predicted_ms",
    )
    assert 0 <= risk <= 1 and 0 < predicted_ms < float("inf")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_profile_inertia_is_within_tolerance_of_reference_k_means(
    spark, data_dir, size
):
    stages = pd.DataFrame(read_rows(data_dir / size, STAGES)).set_index(list(APP_KEY))
    totals = (
        stages[list(FEATURE_SOURCES.values())]
        .clip(lower=0)
        .groupby(list(APP_KEY))
        .sum()
    )
    profiles = (
        learn_workload_profiles(spark, data_dir / size).orderBy(*APP_KEY).toPandas()
    )
    points = profiles[list(FEATURE_SOURCES)].to_numpy()
    assert np.allclose(points, np.log1p(totals)) and set(profiles.profile) == set(
        range(5)
    )
    best_inertia = min(
        compute_inertia(points, run_reference_k_means(points, seed))
        for seed in range(10)
    )
    assert compute_inertia(points, profiles.profile.to_numpy()) <= 1.2 * best_inertia


@pytest.mark.parametrize("distinct", [0, 2, 5])
def test_few_distinct_workloads_get_separate_profiles(spark, tmp_path, distinct):
    sizes = [0] * 500 + [1, 2, 3, 10**12][: distinct - 1] if distinct else []
    rows = [{"app_id": str(i), "input_bytes": size} for i, size in enumerate(sizes)]
    profiles_df = learn_workload_profiles(spark, write_tables(tmp_path, {STAGES: rows}))
    assignments = values(profiles_df.select("log_input", "profile").distinct())
    assert [profile for _, profile in assignments] == list(range(distinct))
