"""Early stopping: select the number of trees from the validation AUC at each iteration."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from lendloom.columns import TARGET
from lendloom.ml.boosting import BoostingParams, PreparedSplit
from lendloom.ml.model import RiskModel
from lendloom.ml.trees import staged_log_odds, tree_range
from lendloom.operators.metrics import roc_auc

# Number of boosting iterations evaluated per job.
TREE_BLOCK_SIZE = 80


class IterationMetrics(NamedTuple):
    """The validation AUC after ``iteration`` trees, and the best so far."""

    iteration: int
    valid_auc: float | None
    best_auc: float | None
    best_iteration: int


@dataclass(frozen=True)
class StoppingRule:
    """Stop after ``patience`` iterations without improvement, or at ``max_trees``."""

    max_trees: int = 2000
    patience: int = 80

    def stops_at(self, metrics: IterationMetrics) -> bool:
        """Return whether boosting should stop at this iteration."""
        iterations_since_best = metrics.iteration - metrics.best_iteration
        return (
            iterations_since_best >= self.patience
            or metrics.iteration >= self.max_trees
        )

    def follow(self, aucs: Sequence[float | None]) -> list[IterationMetrics]:
        """Return metrics up to the stopping iteration, or for all iterations if it isn't reached."""
        history = []
        best_auc, best_iteration = aucs[0], 1
        for iteration, auc in enumerate(aucs, start=1):
            if auc is not None and auc > best_auc:
                best_auc, best_iteration = auc, iteration
            history.append(IterationMetrics(iteration, auc, best_auc, best_iteration))
            if self.stops_at(history[-1]):
                break
        return history


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The validation history and the model truncated to its best iteration."""

    steps: list[IterationMetrics]
    model: RiskModel


def fit_with_early_stopping(
    split: PreparedSplit, params: BoostingParams, rule: StoppingRule
) -> EarlyStoppingResult:
    """Fit a boosted model on the training set until the validation AUC stops improving.

    MLlib can neither monitor AUC during training nor warm-start a fit, so this fits a small model
    and refits with twice as many trees until the stopping rule is met. The fixed seed reproduces
    the earlier trees, and the total cost stays within a small multiple of training to the stopping
    point. Each iteration is evaluated once, and evaluation ends with the block that meets the rule.
    """
    aucs, num_trees = [], 0
    while True:
        if len(aucs) == num_trees:
            num_trees = min(rule.max_trees, max(2 * num_trees, 4 * rule.patience, 4))
            model = split.fit(replace(params, n_estimators=num_trees))
        iterations = range(
            len(aucs) + 1, min(len(aucs) + TREE_BLOCK_SIZE, num_trees) + 1
        )
        staged_df = staged_log_odds(model, split.held_out, TARGET, iterations)
        auc_df = roc_auc(staged_df, TARGET, "log_odds", ["iteration"]).select(
            "iteration", "roc_auc"
        )
        aucs += [auc for _, auc in sorted(auc_df.collect())]
        history = rule.follow(aucs)
        if rule.stops_at(history[-1]):
            best_model = tree_range(
                staged_df.sparkSession, model, 0, history[-1].best_iteration
            )
            return EarlyStoppingResult(history, best_model)
