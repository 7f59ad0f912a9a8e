"""Run a batch job and publish its results in an output folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.features.cleaning import clean
from lendloom.ml.baselines import FOREST_TREES
from lendloom.ml.boosting import BoostingParams
from lendloom.ml.model import RiskModel
from lendloom.ml.search import SearchBudget
from lendloom.ml.validation import CONCURRENT_FITS
from lendloom.plans import (
    ablation,
    baseline,
    diagnosis,
    end_to_end,
    feature_table,
    intake,
    profile,
    raw_tables,
    scoring,
    tuning,
    validation,
)
from lendloom.session import create_session
from lendloom.sources.deliveries import read_delivered_lines
from lendloom.sources.schemas import APPLICATION_TABLES
from lendloom.sources.store import Store
from lendloom.sources.tables import read_table, read_tables

_DEFAULT_BUDGET = SearchBudget()
_OPTIONS = {
    "input": {"required": True, "help": "folder of raw tables, as Parquet or CSV"},
    "files": {"required": True, "help": "folder or glob of delivered CSV files"},
    "features": {"required": True, "help": "output folder of the features job"},
    "scoring": {"required": True, "help": "output folder of the score job"},
    "tuning": {"help": "output folder of the tune job, for its importance report"},
    "params": {"help": "JSON file of boosting parameters that override the defaults"},
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "format to write",
    },
    "forest_trees": {
        "default": FOREST_TREES,
        "type": int,
        "help": "trees in the random forest",
    },
    "explained_rows": {
        "default": scoring.EXPLAINED_ROWS,
        "type": int,
        "help": "rows to explain",
    },
    "folds": {
        "default": _DEFAULT_BUDGET.folds,
        "type": int,
        "help": "cross-validation folds",
    },
    "trials": {
        "default": _DEFAULT_BUDGET.trials,
        "type": int,
        "help": "parameter sets to try",
    },
    "max_trees": {
        "default": _DEFAULT_BUDGET.max_trees,
        "type": int,
        "help": "most trees in a trial",
    },
    "patience": {
        "default": _DEFAULT_BUDGET.patience,
        "type": int,
        "help": "trees to wait for a gain",
    },
    "sample_rows": {
        "default": _DEFAULT_BUDGET.sample_rows,
        "type": int,
        "help": "rows that trials use",
    },
    "shortlist": {
        "default": _DEFAULT_BUDGET.shortlist,
        "type": int,
        "help": "trials to confirm",
    },
    "concurrent_fits": {
        "default": CONCURRENT_FITS,
        "type": int,
        "help": "fits at a time",
    },
    "seed": {
        "default": _DEFAULT_BUDGET.seed,
        "type": int,
        "help": "seed of all random choices",
    },
}
_SEARCH_OPTIONS = (
    "trials",
    "max_trees",
    "patience",
    "sample_rows",
    "shortlist",
    "folds",
    "seed",
)
_CV_OPTIONS = ("params", "folds", "concurrent_fits")


def _run_intake(args: argparse.Namespace, store: Store) -> DataFrame:
    """Parse delivered application files and quarantine their bad lines."""
    return intake.ingest_applications(
        read_delivered_lines(store.spark, args.files), store
    )


def _run_load(args: argparse.Namespace, store: Store) -> DataFrame:
    """Check the raw CSV tables, store them as typed Parquet tables and report what arrived."""
    return raw_tables.load_raw_tables(store.spark, args.input, store.root)


def _run_profile(args: argparse.Namespace, store: Store) -> DataFrame:
    """Write the exploration reports on the raw applications."""
    train_df, test_df = read_tables(
        store.spark, args.input, APPLICATION_TABLES
    ).values()
    return profile.profile_applications(train_df, test_df, store)


def _run_features(args: argparse.Namespace, store: Store) -> DataFrame:
    """Build the train and test feature tables."""
    tables = feature_table.build_feature_tables(args.input, store, args.format)
    return profile.dataset_overview(*tables)


def _run_baseline(args: argparse.Namespace, store: Store) -> DataFrame:
    """Compare logistic regression, a random forest and boosted trees."""
    cleaned_df = _load_cleaned_train(args, store)
    return baseline.compare_models(
        cleaned_df, store, _load_params(args, store), args.forest_trees
    )


def _run_curves(args: argparse.Namespace, store: Store) -> DataFrame:
    """Write the ROC and precision-recall curves of the boosted model on held-out applicants."""
    return baseline.validation_curves(
        _load_cleaned_train(args, store), store, _load_params(args, store)
    )


def _run_diagnose(args: argparse.Namespace, store: Store) -> DataFrame:
    """Show how the applicants that the model misjudges differ."""
    cleaned_df = _load_cleaned_train(args, store)
    params = _load_params(args, store)
    return diagnosis.diagnose_errors(
        cleaned_df, store, params, args.folds, concurrent_fits=args.concurrent_fits
    )


def _run_validate(args: argparse.Namespace, store: Store) -> DataFrame:
    """Cross-validate the boosted model on the feature table."""
    train_df = _load_feature_tables(args, store).train
    params = _load_params(args, store)
    return validation.validate_model(
        train_df, store, params, args.folds, args.concurrent_fits
    )


def _run_ablate(args: argparse.Namespace, store: Store) -> DataFrame:
    """Measure what each history table adds."""
    train_df = _load_feature_tables(args, store).train
    params = _load_params(args, store)
    return ablation.measure_feature_sets(
        train_df, store, params, args.folds, args.concurrent_fits
    )


def _run_tune(args: argparse.Namespace, store: Store) -> DataFrame:
    """Search boosting parameters and confirm the best by cross-validation."""
    return tuning.tune(
        _load_feature_tables(args, store).train,
        store,
        _build_search_budget(args),
        args.concurrent_fits,
    )


def _score(args: argparse.Namespace, store: Store) -> DataFrame:
    """Fit the final model and export the scores of the test applicants."""
    train_df, test_df = _load_feature_tables(args, store)
    return scoring.export_scores(
        scoring.fit_final_model(train_df, store, args.params), test_df, store
    )


def _run_explain(args: argparse.Namespace, store: Store) -> DataFrame:
    """Rank the features that move the final model's scores most."""
    model = Store(store.spark, args.scoring).read_model(scoring.MODEL, RiskModel)
    importance_df = None
    if args.tuning:
        importance_df = Store(store.spark, args.tuning).read_table(
            validation.IMPORTANCE
        )
    train_df = _load_feature_tables(args, store).train
    return scoring.explain_model(
        model, train_df, store, args.explained_rows, args.seed, importance_df
    )


def _run_pipeline(args: argparse.Namespace, store: Store) -> DataFrame:
    """Build features, tune, score and explain, resuming after the last finished stage."""
    budget = _build_search_budget(args)
    return end_to_end.run_all(
        args.input, store, budget, args.explained_rows, args.concurrent_fits
    )


_JOBS: dict[str, tuple[Callable, Sequence[str]]] = {
    "intake": (_run_intake, ["files"]),
    "load": (_run_load, ["input"]),
    "profile": (_run_profile, ["input"]),
    "features": (_run_features, ["input", "format"]),
    "baseline": (_run_baseline, ["input", "params", "forest_trees"]),
    "curves": (_run_curves, ["input", "params"]),
    "diagnose": (_run_diagnose, ["input", *_CV_OPTIONS]),
    "validate": (_run_validate, ["features", *_CV_OPTIONS]),
    "ablate": (_run_ablate, ["features", *_CV_OPTIONS]),
    "tune": (_run_tune, ["features", *_SEARCH_OPTIONS, "concurrent_fits"]),
    "score": (_score, ["features", "params"]),
    "explain": (
        _run_explain,
        ["features", "scoring", "tuning", "explained_rows", "seed"],
    ),
    "run": (
        _run_pipeline,
        ["input", *_SEARCH_OPTIONS, "explained_rows", "concurrent_fits"],
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    parser = argparse.ArgumentParser("lendloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="folder to publish results in"
        )
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(args, Store(spark or create_session(), args.output)).show()


def _load_cleaned_train(args: argparse.Namespace, store: Store) -> DataFrame:
    return clean(read_table(store.spark, args.input, "application_train"))


def _load_feature_tables(
    args: argparse.Namespace, store: Store
) -> feature_table.FeatureTables:
    return feature_table.load_feature_tables(Store(store.spark, args.features))


def _load_params(args: argparse.Namespace, store: Store) -> BoostingParams:
    return scoring.load_params(store.spark, args.params)


def _build_search_budget(args: argparse.Namespace) -> SearchBudget:
    return SearchBudget(**{name: getattr(args, name) for name in _SEARCH_OPTIONS})
