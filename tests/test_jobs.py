"""Tests for the outputs published by batch jobs run through the CLI."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lendloom import cli
from lendloom.ml import search
from lendloom.queries import exploration_sql
from lendloom.sources.tables import read_table
from tests.support import (
    assert_row_contains,
    assert_same_table,
    collect_by_key,
    compute_pairwise_auc,
    run_sql,
    values,
)

MINIMAL_SEARCH_CONFIG = {
    "trials": 3,
    "max_trees": 2,
    "patience": 1,
    "shortlist": 2,
    "folds": 2,
}


@pytest.fixture
def run(store):
    def run_job(job, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([job, f"--output={store.root}", *flags], store.spark)

    return run_job


@pytest.fixture
def params(tmp_path):
    path = tmp_path / "params.json"
    path.write_text(
        json.dumps({"n_estimators": 2, "num_leaves": 4, "min_child_samples": 5})
    )
    return path


def list_commit_files(store):
    return set(Path(store.root).rglob("_commit.json"))


def test_profile_publishes_every_report(run, store, tiny_folder):
    run("profile", input=tiny_folder)
    report_names = {path.name for path in Path(store.root).iterdir()} - {"summary"}
    assert len(report_names) == 10
    for name in report_names:
        expected = run_sql(tiny_folder, getattr(exploration_sql, name.upper()))
        assert_same_table(store.read_table(name), expected)


def test_baseline_ranks_models_by_validation_auc(run, store, tiny_folder, params):
    run("baseline", input=tiny_folder, params=params, forest_trees=3)
    comparison_df = store.read_table("comparison")
    rows = collect_by_key(comparison_df, "model")
    scores = store.read_table("valid_scores").toPandas()
    for model, num_trees in {"logistic": None, "forest": 3, "boosted": 2}.items():
        model_scores = scores[scores.model == model]
        auc = compute_pairwise_auc(model_scores.target, model_scores.score)
        assert_row_contains(
            rows[model], trees=num_trees, valid_rows=len(model_scores), roc_auc=auc
        )
    assert np.all(np.diff(values(comparison_df, "roc_auc", "rank")) <= 0)
    assert store.read_table("roc_curve").count() == model_scores.score.nunique()
    assert (
        store.read_table("precision_recall_curve").count()
        == model_scores.score.nunique()
    )


def test_diagnose_reports_are_consistent_with_error_cases(
    run, store, small_folder, params
):
    run("diagnose", input=small_folder, params=params, folds=2)
    error_cases = store.read_table("error_cases").toPandas()
    false_negatives = error_cases[error_cases.error_group == "false_negative"]
    profile = collect_by_key(store.read_table("error_profile"), "column_name")
    assert 0 < len(profile) <= 10
    for column, row in profile.items():
        median = (
            false_negatives[column].median()
            if false_negatives[column].count()
            else None
        )
        assert_row_contains(
            row, false_negatives=len(false_negatives), false_negative_median=median
        )
    worst_errors = store.read_table("worst_errors").toPandas()
    assert set(worst_errors.sk_id_curr) == set(
        error_cases[error_cases["rank"] <= 10].sk_id_curr
    )
    assert values(store.read_table("top_features"), "rank", "rank") == list(
        range(1, 21)
    )
