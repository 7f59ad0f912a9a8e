"""Seeded random search over boosting hyperparameters.

Random search trials (Bergstra and Bengio, 2012) are independent, so they can run concurrently and
an interrupted search can resume with the remaining trials.
"""

import logging
import math
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, TARGET
from lendloom.ml.boosting import BoostingParams, PreparedSplit, TrainingTable
from lendloom.ml.early_stopping import StoppingRule, fit_with_early_stopping
from lendloom.ml.validation import FOLDS
from lendloom.operators.frames import small_frame
from lendloom.operators.sampling import SEED, with_split, with_stratified_sample
from lendloom.runtime import cached

logger = logging.getLogger(__name__)

# Hyperparameter search space. Bounds are inclusive.
NUM_LEAVES_RANGE = (24, 72)
LEARNING_RATE_RANGE = (0.008, 0.035)
MIN_CHILD_SAMPLES_RANGE = (80, 260)
SUBSAMPLE_RANGE = (0.6, 1.0)
COLSAMPLE_RANGE = (0.5, 1.0)
MAX_DEPTH_CHOICES = (-1, 4, 6, 8, 10)
MIN_SPLIT_GAIN_RANGE = (1e-8, 1e-3)

# Minimum number of trees for a shortlisted trial, regardless of how early it stopped.
MIN_CANDIDATE_TREES = 50


@dataclass(frozen=True)
class SearchBudget:
    """Compute budget for hyperparameter tuning.

    Attributes:
        sample_rows: The size of the stratified sample that trials run on; None for all rows.
        shortlist: The number of top trials to cross-validate on the full dataset.
    """

    trials: int = 80
    max_trees: int = 2000
    patience: int = 80
    sample_rows: int | None = 180_000
    valid_share: float = 0.2
    shortlist: int = 8
    folds: int = FOLDS
    seed: int = SEED


@dataclass(frozen=True)
class Trial:
    """One evaluated parameter set. ``fast_auc`` and ``best_iteration`` are None if it failed."""

    number: int
    params: BoostingParams
    fast_auc: float | None = None
    best_iteration: int | None = None

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Self:
        """Build a trial from the output of ``dataclasses.asdict``."""
        return cls(**{**data, "params": BoostingParams.from_dict(data["params"])})

    @property
    def completed(self) -> bool:
        """Whether the trial produced an AUC."""
        return self.fast_auc is not None

    @property
    def n_estimators(self) -> int:
        """The recommended number of trees: the best iteration, at least ``MIN_CANDIDATE_TREES``."""
        return max(MIN_CANDIDATE_TREES, self.best_iteration)

    def candidate_params(self, max_trees: int) -> BoostingParams:
        """Return the parameters to cross-validate, with ``n_estimators`` capped at ``max_trees``."""
        return replace(self.params, n_estimators=min(self.n_estimators, max_trees))


def sample_params(trial_number: int, seed: int) -> BoostingParams:
    """Sample hyperparameters deterministically from the trial number and seed.

    Class weighting is enabled on alternate trials so that even a short search covers both settings.
    """
    rng = random.Random(f"{seed}:{trial_number}")

    def log_uniform(low: float, high: float) -> float:
        return math.exp(rng.uniform(math.log(low), math.log(high)))

    return BoostingParams(
        num_leaves=rng.randint(*NUM_LEAVES_RANGE),
        learning_rate=log_uniform(*LEARNING_RATE_RANGE),
        min_child_samples=rng.randint(*MIN_CHILD_SAMPLES_RANGE),
        subsample=rng.uniform(*SUBSAMPLE_RANGE),
        colsample=rng.uniform(*COLSAMPLE_RANGE),
        max_depth=rng.choice(MAX_DEPTH_CHOICES),
        balanced=trial_number % 2 == 1,
        min_split_gain=log_uniform(*MIN_SPLIT_GAIN_RANGE),
        seed=seed,
    )


@contextmanager
def validation_split(
    labelled: DataFrame, valid_share: float = 0.2, seed: int = SEED
) -> Iterator[PreparedSplit]:
    """Yield a stratified split whose training set stays cached for all fits in the ``with`` block."""
    table = TrainingTable.of(
        labelled, lambda df: with_split(df, APPLICANT_ID, TARGET, valid_share, seed)
    )
    split = table.prepare(held_out="valid")
    with cached(split.train):
        yield split


def sample_for_search(labelled: DataFrame, budget: SearchBudget) -> DataFrame:
    """Return the stratified sample that trials run on."""
    flagged_df = with_stratified_sample(
        labelled, APPLICANT_ID, TARGET, budget.sample_rows, budget.seed
    )
    return flagged_df.filter("sampled").drop("sampled")


def run_trial(split: PreparedSplit, trial_number: int, budget: SearchBudget) -> Trial:
    """Run one trial. A failed fit is logged and recorded so that the search can continue."""
    params = sample_params(trial_number, budget.seed)
    try:
        result = fit_with_early_stopping(
            split, params, StoppingRule(budget.max_trees, budget.patience)
        )
    except (Py4JJavaError, PySparkException):
        logger.exception("Trial %d failed", trial_number)
        return Trial(trial_number, params)
    final_metrics = result.steps[-1]
    if final_metrics.best_auc is None:
        return Trial(trial_number, params)
    return Trial(
        trial_number, params, final_metrics.best_auc, final_metrics.best_iteration
    )


def rank_trials(trials: Sequence[Trial]) -> list[Trial]:
    """Sort trials by descending AUC, with failed trials last and ties broken by trial number."""
    return sorted(
        trials,
        key=lambda trial: (not trial.completed, -(trial.fast_auc or 0), trial.number),
    )


def shortlist(trials: Sequence[Trial], top_n: int) -> list[Trial]:
    """Return the ``top_n`` completed trials by AUC."""
    completed = [trial for trial in rank_trials(trials) if trial.completed]
    if not completed:
        raise RuntimeError(
            f"None of the {len(trials)} tuning trials completed; see the log."
        )
    return completed[:top_n]


def build_trial_report(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its rank, result and tuned hyperparameters."""
    param_types = {
        "num_leaves": "int",
        "learning_rate": "double",
        "min_child_samples": "int",
        "subsample": "double",
        "colsample": "double",
        "max_depth": "int",
        "balanced": "boolean",
        "min_split_gain": "double",
    }
    rows = [
        (
            trial.number,
            rank,
            trial.fast_auc,
            trial.best_iteration,
            *map(asdict(trial.params).get, param_types),
        )
        for rank, trial in enumerate(rank_trials(trials), start=1)
    ]
    param_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in param_types.items()
    )
    return small_frame(
        spark,
        rows,
        f"trial_number int, rank int, fast_auc double, best_iteration int, {param_schema}",
    )
