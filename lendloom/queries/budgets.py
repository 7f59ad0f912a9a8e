"""Training budgets (tree and trial counts) for the model queries."""

import json
import os
from dataclasses import dataclass
from typing import Self

from lendloom.ml.baselines import FOREST_TREES
from lendloom.ml.boosting import BoostingParams
from lendloom.ml.early_stopping import StoppingRule
from lendloom.ml.search import SearchBudget

BUDGET_ENV_VAR = "LENDLOOM_BUDGET"


@dataclass(frozen=True)
class Budget:
    """Training limits that default to a full run and can be lowered for a quick one.

    Results report the limits used. A budget never changes the input rows or the shape of a tree.
    """

    trees: int = BoostingParams.n_estimators
    forest_trees: int = FOREST_TREES
    trials: int = SearchBudget.trials
    max_trees: int = SearchBudget.max_trees
    patience: int = SearchBudget.patience

    @classmethod
    def given(cls, budget: Self | None) -> Self:
        """Return ``budget`` if set, else the defaults overridden by ``$LENDLOOM_BUDGET`` (JSON)."""
        return budget or cls(**json.loads(os.environ.get(BUDGET_ENV_VAR, "{}")))

    @property
    def boosting(self) -> BoostingParams:
        """The default boosting parameters with this budget's tree count."""
        return BoostingParams(n_estimators=self.trees)

    @property
    def stopping(self) -> StoppingRule:
        """The early stopping rule for this budget."""
        return StoppingRule(self.max_trees, self.patience)

    @property
    def search(self) -> SearchBudget:
        """The default hyperparameter search settings with this budget's limits."""
        return SearchBudget(self.trials, self.max_trees, self.patience)
