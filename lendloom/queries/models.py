"""Queries for model training, validation, tuning, scoring and explanation.

Queries that train tree models take a ``Budget``, which defaults to the full training budget.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, TARGET
from lendloom.features.cleaning import clean
from lendloom.ml import baselines
from lendloom.ml.boosting import BoostingParams, fit_boosted
from lendloom.ml.early_stopping import fit_with_early_stopping
from lendloom.ml.explanation import attributions
from lendloom.ml.model import RiskModel
from lendloom.ml.search import validation_split
from lendloom.ml.validation import fit_holdout, prepare_folds
from lendloom.operators.frames import small_frame, with_constants
from lendloom.operators.sampling import with_split
from lendloom.plans import (
    ablation,
    baseline,
    diagnosis,
    end_to_end,
    scoring,
    tuning,
    validation,
)
from lendloom.plans.feature_table import build_feature_tables
from lendloom.queries.budgets import Budget
from lendloom.queries.inputs import (
    read_cleaned_train,
    create_scratch_store,
    materialize_training_features,
    build_training_features,
)
from lendloom.sources.store import Store
from lendloom.sources.tables import read_table


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit class-balanced logistic regression and return its scores and 20% holdout AUC."""
    return _evaluate_holdout(spark, folder, baselines.fit_logistic).drop("trees")


def forest_model(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Fit a class-balanced random forest and return its scores and 20% holdout AUC."""
    num_trees = Budget.given(budget).forest_trees
    return _evaluate_holdout(
        spark, folder, partial(baselines.fit_forest, trees=num_trees)
    )


def boosted_model(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Fit boosted trees on application features and return their scores and 20% holdout AUC."""
    return _evaluate_holdout(
        spark, folder, partial(fit_boosted, params=Budget.given(budget).boosting)
    )


def boosted_validation_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full boosted model's ROC and precision-recall curves on the 20% holdout set."""
    return baseline.validation_curves(
        read_cleaned_train(spark, folder), create_scratch_store(spark)
    )


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression on the full training set and return its coefficients."""
    return baselines.build_coefficient_table(read_cleaned_train(spark, folder))


def compare_baseline_models(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Rank the three model families on the same holdout set."""
    train_df = read_cleaned_train(spark, folder)
    store = create_scratch_store(spark)
    budget = Budget.given(budget)
    return baseline.compare_models(
        train_df, store, budget.boosting, budget.forest_trees
    )


def cross_validate_oof(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Compute each training applicant's out-of-fold score using the full feature table."""
    features = build_training_features(spark, folder)
    return validation.validate_model(
        features, create_scratch_store(spark), Budget.given(budget).boosting
    )


def feature_set_ablation(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Measure the cross-validated AUC after adding each history table's features."""
    features = materialize_training_features(spark, folder)
    store = create_scratch_store(spark)
    return ablation.measure_feature_sets(features, store, Budget.given(budget).boosting)


def feature_importance(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Rank application features by split gain across five cross-validation folds."""
    return _compute_importance(spark, folder, "gain", Budget.given(budget))


def feature_split_counts(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Rank application features by split count across five cross-validation folds."""
    return _compute_importance(spark, folder, "split", Budget.given(budget))


def analyze_model_errors(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Report how misclassified applicants differ on the model's most important input columns."""
    train_df = read_cleaned_train(spark, folder)
    return diagnosis.diagnose_errors(
        train_df, create_scratch_store(spark), Budget.given(budget).boosting
    )


def early_stopping(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Train with early stopping and return the validation AUC at each boosting iteration."""
    stopping_rule = Budget.given(budget).stopping
    with validation_split(build_training_features(spark, folder)) as split:
        result = fit_with_early_stopping(split, BoostingParams(), stopping_rule)
    create_scratch_store(spark).write_model(scoring.MODEL, result.model)
    schema = "iteration int, valid_auc double, best_auc double, best_iteration int"
    metrics_df = small_frame(spark, result.steps, schema)
    return with_constants(
        metrics_df,
        "max_trees int, patience int",
        [stopping_rule.max_trees, stopping_rule.patience],
    )


def parameter_search(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Run a random search over boosting hyperparameters and rank the trials by validation AUC.

    The estimator has no L1/L2 leaf regularization, so ``reg_alpha`` and ``reg_lambda`` are null.
    """
    store = create_scratch_store(spark)
    tuning.search_parameters(
        build_training_features(spark, folder), store, Budget.given(budget).search
    )
    return store.read_table(tuning.TRIAL_TABLE).selectExpr(
        "trial_number",
        "rank",
        "fast_auc",
        "best_iteration",
        "max_trees",
        "patience",
        "num_leaves",
        "learning_rate",
        "min_child_samples",
        "subsample",
        "colsample",
        "max_depth",
        "balanced",
        "double(NULL) AS reg_alpha",
        "double(NULL) AS reg_lambda",
        "sample_rows",
        "valid_rows",
    )


def tune_and_confirm(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Return cross-validated AUCs for the top hyperparameter candidates and identify the best."""
    features = materialize_training_features(spark, folder)
    return tuning.tune(
        features, create_scratch_store(spark), Budget.given(budget).search
    )


def fit_and_score(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Fit the final model and predict each test applicant's probability of payment difficulty."""
    store = create_scratch_store(spark)
    features = build_feature_tables(folder, store.within("features"), find_labels=False)
    model = _fit_final_model(features.train, store, Budget.given(budget))
    scores = scoring.export_scores(model, features.test, store)
    return with_constants(scores, "trees int", [model.trees])


def explain_final_model(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Return the 20 features that contribute most to the final model's scores."""
    store = create_scratch_store(spark)
    features = materialize_training_features(spark, folder)
    model = _fit_final_model(features, store, Budget.given(budget))
    return scoring.explain_model(model, features, store)


def shapley_values(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Decompose each test applicant's log-odds into Shapley values for the application features."""
    model = fit_boosted(
        read_cleaned_train(spark, folder), Budget.given(budget).boosting
    )
    test_df = clean(read_table(spark, folder, "application_test"))
    return with_constants(
        attributions(model, test_df, [APPLICANT_ID]), "trees int", [model.trees]
    )


def raw_tables_to_scores(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Build features, tune, score and explain in one run, and return the test scores."""
    return end_to_end.run_all(
        folder, create_scratch_store(spark), Budget.given(budget).search
    )


def _evaluate_holdout(
    spark: SparkSession, folder: str, fit_fn: Callable[[DataFrame], RiskModel]
) -> DataFrame:
    result = fit_holdout(
        with_split(read_cleaned_train(spark, folder), APPLICANT_ID, TARGET), fit_fn
    )
    model_stats = [result.valid_auc(), result.model.trees]
    return with_constants(result.scores, "valid_auc double, trees int", model_stats)


def _compute_importance(
    spark: SparkSession, folder: str, importance_type: str, budget: Budget
) -> DataFrame:
    models = prepare_folds(read_cleaned_train(spark, folder)).fit(budget.boosting)
    importances = validation.publish_importance(
        models, create_scratch_store(spark), importance_type
    )
    return with_constants(importances, "trees int", [budget.trees])


def _fit_final_model(train_df: DataFrame, store: Store, budget: Budget) -> RiskModel:
    store.write_json("params", asdict(budget.boosting))
    return scoring.fit_final_model(train_df, store, store.json_path("params"))
