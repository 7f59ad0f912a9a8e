"""Tests for model queries on application data with edge-case values in every column."""

import numpy as np
import pytest

from lendloom.queries import models, splits, streams
from lendloom.queries.budgets import BUDGET_ENV_VAR, Budget
from tests.support import assert_same_table, compute_pairwise_auc

SMALL_BUDGET = Budget(trees=4)


def test_budget_uses_defaults_unless_overridden_by_argument_or_env_var(monkeypatch):
    monkeypatch.delenv(BUDGET_ENV_VAR, raising=False)
    assert Budget.given(None) == Budget(300, 300, 80, 2000, 80)
    monkeypatch.setenv(BUDGET_ENV_VAR, '{"trials": 3}')
    assert Budget.given(None) == Budget(300, 300, 3, 2000, 80)
    assert Budget.given(SMALL_BUDGET) == SMALL_BUDGET


def test_sample_and_fold_queries_have_exact_sizes(spark, small_folder):
    folds = splits.stratified_folds(spark, small_folder).toPandas()
    assert list(folds.columns) == ["sk_id_curr", "target", "fold"]
    fold_sizes = folds.groupby(["target", "fold"]).sk_id_curr.nunique().unstack()
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
    assert np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1

    samples = splits.uniform_sample(spark, small_folder).toPandas()
    assert list(samples.columns) == ["sample_size", "sk_id_curr", "sampled"]
    sampled_counts = samples.groupby("sample_size").sampled.sum().to_dict()
    assert sampled_counts == {size: min(size, len(folds)) for size in (3000, 50_000)}


def test_boosted_model_scores_stratified_split_and_reports_auc(spark, rough_folder):
    scored_df = models.boosted_model(spark, rough_folder, Budget(trees=10))
    split_df = splits.stratified_split(spark, rough_folder)
    assert_same_table(scored_df.select(split_df.columns), split_df)

    scores = scored_df.toPandas()
    valid = scores[scores.split == "valid"]
    assert scores.score.between(0, 1).all()
    assert scores.valid_auc.max() == pytest.approx(
        compute_pairwise_auc(valid.target, valid.score)
    )
    assert scores.valid_auc.min() > 0.6


def test_split_counts_cover_every_feature(spark, rough_folder):
    report = (
        models.feature_split_counts(spark, rough_folder, SMALL_BUDGET)
        .toPandas()
        .sort_values("rank")
    )
    counts_by_fold = report.filter(like="fold_")
    assert list(report["rank"]) == list(range(1, 96))
    assert report.mean_importance.is_monotonic_decreasing
    assert (counts_by_fold == counts_by_fold.round()).all(axis=None)
    np.testing.assert_allclose(report.std_importance, counts_by_fold.std(axis=1))


def test_shapley_values_reconstruct_streamed_scores(spark, rough_folder):
    shap_values = (
        models.shapley_values(spark, rough_folder, SMALL_BUDGET).toArrow().to_pandas()
    )
    scores = (
        streams.stream_scoring(spark, rough_folder, SMALL_BUDGET)
        .toPandas()
        .sort_values("sk_id_curr")
    )
    assert len(shap_values) == 95 * len(scores)
    log_odds = (
        shap_values.groupby("sk_id_curr").attribution.sum() + shap_values.base_value[0]
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), scores.score)
