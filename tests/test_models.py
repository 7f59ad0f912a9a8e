"""Tests for training, validation and tuning on synthetic applicants with a known signal."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from lendloom.ml import early_stopping, search
from lendloom.ml.baselines import build_coefficient_table, fit_forest, fit_logistic
from lendloom.ml.boosting import BoostingParams, TrainingTable, fit_boosted
from lendloom.ml.design_matrix import DesignMatrix
from lendloom.ml.early_stopping import StoppingRule, fit_with_early_stopping
from lendloom.ml.model import RiskModel, repartition_for_training, with_score
from lendloom.ml.tree_input import FeatureLayout
from lendloom.ml.validation import cross_validate, fit_holdout
from lendloom.operators.frames import with_columns
from lendloom.operators.sampling import with_split
from tests.support import assert_same_table, compute_pairwise_auc

PARAMS = BoostingParams(
    n_estimators=4, num_leaves=8, learning_rate=0.3, min_child_samples=5
)

parametrize_model_families = pytest.mark.parametrize(
    "fit",
    [fit_logistic, partial(fit_forest, trees=8), partial(fit_boosted, params=PARAMS)],
    ids=["logistic", "forest", "boosted"],
)


@pytest.fixture(scope="module")
def split(planted):
    return with_split(planted, "sk_id_curr", "target")


@pytest.fixture(scope="module")
def validated(planted):
    return cross_validate(planted, PARAMS, folds=3)


@parametrize_model_families
def test_model_learns_signal_and_scores_identically_after_reload(split, store, fit):
    result = fit_holdout(split, fit)
    valid = result.valid_scores.toPandas()
    assert result.valid_auc() == pytest.approx(
        compute_pairwise_auc(valid.target, valid.score)
    )
    assert result.valid_auc() > 0.8

    store.write_model("model", result.model)
    rescored_df = store.read_model("model", RiskModel).transform(split)
    assert_same_table(rescored_df.select(result.scores.columns), result.scores)


@parametrize_model_families
def test_scores_are_low_when_trained_without_positive_labels(planted, fit):
    scored_df = fit(planted.where("target = 0")).transform(planted)
    assert scored_df.where("score < 0.1").count() == 3000


def test_fit_is_independent_of_validation_rows_and_row_order(split):
    fit = partial(
        fit_boosted, params=replace(PARAMS, subsample=0.7, colsample=0.7, balanced=True)
    )
    perturbed_df = with_columns(
        split.repartition(5),
        {
            "ext_source_2": "if(split = 'valid', NULL, ext_source_2)",
            "occupation_type": "if(split = 'valid', 'acrobat', occupation_type)",
        },
    )
    before, after = (
        fit_holdout(df, fit).scores.where("split = 'train'")
        for df in (split, perturbed_df)
    )
    assert_same_table(before, after)


def test_string_columns_stay_categorical_at_any_cardinality(spark):
    def compute_holdout_auc(cardinality):
        risk_expr = f"if(pmod(hash(id % {cardinality}), 2) = 0, 2, 8)"
        df = spark.range(20_000).selectExpr(
            "id AS sk_id_curr",
            f"string(id % {cardinality}) AS employer",
            f"int(pmod(xxhash64(id), 10) < {risk_expr}) AS target",
        )
        fit = partial(fit_boosted, params=replace(PARAMS, n_estimators=2))
        return fit_holdout(with_split(df, "sk_id_curr", "target"), fit).valid_auc()

    auc_255, auc_256, auc_3000 = map(compute_holdout_auc, (255, 256, 3000))
    assert auc_255 == pytest.approx(0.8, abs=0.02)
    assert auc_255 == pytest.approx(auc_256, abs=0.02)
    assert auc_3000 > 0.7


def test_unweighted_model_mean_score_converges_to_default_rate(planted):
    model = fit_boosted(planted, replace(PARAMS, n_estimators=15, num_leaves=2))
    means = model.transform(planted).selectExpr("avg(score)", "avg(target)").first()
    assert means[0] == pytest.approx(means[1], abs=0.01)


def test_forest_growth_is_limited_only_by_min_leaf_size(planted):
    forest = fit_forest(planted, trees=1, max_rows=100).classifier
    assert (forest.getMinInstancesPerNode(), forest.getMinWeightFractionPerNode()) == (
        20,
        0,
    )
    assert 1 < forest.totalNumNodes < 10


def test_training_partition_count_depends_on_data_size_not_core_count(planted):
    assert repartition_for_training(planted, 370_000, 10).rdd.getNumPartitions() == 37


def test_forest_trains_on_all_rows_with_few_partitions(spark, monkeypatch):
    fit_inputs = []
    monkeypatch.setattr(
        "pyspark.ml.classification.RandomForestClassifier.fit",
        lambda _, df: fit_inputs.append(df),
    )
    fit_forest(
        spark.range(370_000).selectExpr(
            "id AS sk_id_curr", "1 AS x", "id % 2 AS target"
        )
    )
    assert (fit_inputs[0].count(), fit_inputs[0].rdd.getNumPartitions()) == (
        370_000,
        12,
    )


def test_projected_training_table_matches_table_built_from_column_subset(planted):
    subset_df = planted.drop("ext_source_2", "occupation_type")
    projected = TrainingTable.of(planted).narrowed(FeatureLayout.of(subset_df))
    assert (
        projected.prepare().train.collect()
        == TrainingTable.of(subset_df).prepare().train.collect()
    )


def test_logistic_objective_matches_newton_method_minimum(planted):
    rows = DesignMatrix(scaleNumeric=True).fit(planted).transform(planted).collect()
    x = np.array([[1, *row.features.toArray()] for row in rows])
    y = np.array([row.target for row in rows])
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1] * (x.shape[1] - 1))

    def objective(beta):
        return beta @ penalty @ beta / 2 + weights @ np.logaddexp(
            0, (1 - 2 * y) * (x @ beta)
        )

    newton_beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ newton_beta))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        newton_beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + penalty @ newton_beta
        )

    coefficient_rows = sorted(build_coefficient_table(planted).collect())
    fitted_objective = objective(
        np.array([row.coefficient for row in coefficient_rows])
    )
    assert (coefficient_rows[0].position, coefficient_rows[0].feature) == (
        -1,
        "intercept",
    )
    assert coefficient_rows[0].objective == pytest.approx(fitted_objective, rel=1e-9)
    assert fitted_objective == pytest.approx(objective(newton_beta), rel=1e-3)


def test_single_class_yields_no_coefficients_and_empty_input_raises(planted):
    assert build_coefficient_table(planted.where("target = 0")).isEmpty()
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_boosted(planted.limit(0), PARAMS)


def test_each_applicant_gets_an_out_of_fold_prediction(planted, validated):
    scores = validated.scores.toPandas()
    assert sorted(scores.sk_id_curr) == list(range(3000))
    report = validated.report()
    assert report.oof_auc == pytest.approx(
        compute_pairwise_auc(scores.target, scores.oof_pred)
    )
    assert min(report.fold_aucs) > 0.8

    second_fold_df = planted.join(
        validated.scores.where("fold = 2").drop("target"), "sk_id_curr"
    )
    assert (
        validated.models[1]
        .transform(second_fold_df)
        .where("score != oof_pred")
        .isEmpty()
    )


def test_random_labels_yield_chance_level_auc(planted):
    df = with_columns(planted, {"target": "int(pmod(hash(sk_id_curr), 2))"})
    deep_params = replace(PARAMS, n_estimators=2, num_leaves=64, min_child_samples=1)
    assert cross_validate(df, deep_params, folds=2).report().oof_auc == pytest.approx(
        0.5, abs=0.04
    )


def test_early_stopping_patience_resets_only_on_strict_improvement():
    steps = StoppingRule(max_trees=9, patience=2).follow([0.6, 0.5, 0.7, 0.7, 0.6, 0.9])
    assert [step.best_iteration for step in steps] == [1, 1, 3, 3, 3]
    assert StoppingRule(max_trees=2, patience=5).follow([0.6, 0.7, 0.8])[-1] == (
        2,
        0.7,
        0.7,
        2,
    )
    assert StoppingRule(max_trees=9, patience=1).follow([None] * 4)[-1] == (
        2,
        None,
        None,
        1,
    )


def test_early_stopping_returns_model_from_best_iteration(planted, store):
    stump_params = replace(PARAMS, num_leaves=2)
    rule = StoppingRule(max_trees=40, patience=2)
    with search.validation_split(planted) as data:
        result = fit_with_early_stopping(data, stump_params, rule)
        last_step = result.steps[-1]
        refitted = data.fit(
            replace(stump_params, n_estimators=last_step.best_iteration)
        )
        valid = (
            with_score(refitted.classifier, data.held_out)
            .select("target", "score")
            .toPandas()
        )

    assert last_step.iteration == last_step.best_iteration + 2
    assert last_step.best_auc == pytest.approx(
        compute_pairwise_auc(valid.target, valid.score)
    )
    store.write_model("model", result.model)
    loaded_model = store.read_model("model", RiskModel)
    assert loaded_model.trees == last_step.best_iteration
    assert_same_table(loaded_model.transform(planted), refitted.transform(planted))


def test_sampled_params_are_distinct_reproducible_and_within_bounds():
    sampled_params = [
        search.sample_params(trial_number, seed=42) for trial_number in range(80)
    ]
    assert len(set(sampled_params)) == 80
    assert (
        sampled_params[7]
        == search.sample_params(7, seed=42)
        != search.sample_params(7, seed=1)
    )
    assert all(
        24 <= p.num_leaves <= 72 and 0.008 <= p.learning_rate <= 0.035
        for p in sampled_params
    )
    assert {p.depth for p in sampled_params} == {4, 5, 6, 7}
    assert {p.balanced for p in sampled_params[:2]} == {False, True}


def test_shortlist_skips_failed_trials_and_breaks_ties_by_trial_order():
    results = [(None, None), (0.7, 10), (0.8, 400), (0.7, 20)]
    trials = [
        search.Trial(number, PARAMS, *result) for number, result in enumerate(results)
    ]
    best = search.shortlist(trials, 8)
    assert [trial.number for trial in best] == [2, 1, 3]
    assert [trial.candidate_params(max_trees=300).n_estimators for trial in best] == [
        300,
        50,
        50,
    ]
    with pytest.raises(RuntimeError, match="None of the 1 tuning trials completed"):
        search.shortlist(trials[:1], 8)


def test_params_from_dict_overrides_defaults_and_rejects_unsupported_keys():
    assert BoostingParams.from_dict({"max_depth": 3}) == BoostingParams(
        300, max_depth=3
    )
    with pytest.raises(ValueError, match="reg_alpha"):
        BoostingParams.from_dict({"reg_alpha": 1.0})
