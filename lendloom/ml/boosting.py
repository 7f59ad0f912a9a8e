"""Gradient-boosted trees on cleaned applicants."""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any, Self

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, TARGET
from lendloom.ml.model import RiskModel, repartition_for_training
from lendloom.ml.tree_input import (
    MAX_BINS,
    FeatureCounts,
    FeatureLayout,
    TreePreprocessorModel,
)
from lendloom.operators.frames import require_columns
from lendloom.operators.sampling import SEED, ClassCounts, with_balanced_weights
from lendloom.runtime import checkpointed

# From this many trees on, a single fit repays a stored copy of its vectors.
LONG_FIT_TREES = 50


@dataclass(frozen=True)
class BoostingParams:
    """Settings of a boosted model.

    Attributes:
        n_estimators: The number of trees.
        num_leaves: Leaves per tree. Trees grow level by level, so this is rounded up to a power
            of two.
        min_child_samples: The fewest rows in a leaf.
        subsample: The share of rows that each tree learns from.
        colsample: The share of features that each split chooses from.
        max_depth: A further limit on the depth, or -1 for none.
        balanced: Whether both classes carry the same total weight.
        min_split_gain: The least reduction in variance per row that justifies a split. This
            takes the place of penalties on leaf values, which the learner does not have.
    """

    n_estimators: int = 300
    num_leaves: int = 31
    learning_rate: float = 0.1
    min_child_samples: int = 20
    subsample: float = 1.0
    colsample: float = 1.0
    max_depth: int = -1
    balanced: bool = False
    min_split_gain: float = 0.0
    seed: int = SEED

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """The defaults, overridden by ``settings``. Unknown names fail rather than go unheeded."""
        known = [field.name for field in fields(cls)]
        if unknown := sorted(set(settings) - set(known)):
            raise ValueError(
                f"Unsupported boosting parameters {unknown}; known are {known}."
            )
        return cls(**settings)

    @property
    def depth(self) -> int:
        """The depth that both ``num_leaves`` and ``max_depth`` allow."""
        depth = math.ceil(math.log2(self.num_leaves))
        return min(depth, self.max_depth) if self.max_depth > 0 else depth


@dataclass(frozen=True)
class PreparedSplit:
    """Training and held-out vectors behind preprocessing that saw the training rows only.

    ``train_classes`` is the number of training rows by label.
    """

    preprocessor: TreePreprocessorModel
    train: DataFrame
    held_out: DataFrame
    train_classes: ClassCounts

    def fit(self, params: BoostingParams) -> RiskModel:
        """Boost trees for log loss on the training vectors."""
        learner = GBTClassifier(
            labelCol=TARGET,
            maxIter=params.n_estimators,
            maxDepth=params.depth,
            stepSize=params.learning_rate,
            minInstancesPerNode=params.min_child_samples,
            minInfoGain=params.min_split_gain,
            subsamplingRate=params.subsample,
            featureSubsetStrategy=(
                "all" if params.colsample == 1 else str(params.colsample)
            ),
            maxBins=MAX_BINS,
            seed=params.seed,
        )
        rows = self.train
        if params.balanced:
            rows = with_balanced_weights(rows, TARGET, self.train_classes)
            learner.setWeightCol("weight")
        return RiskModel(self.preprocessor, learner.fit(rows))


@dataclass(frozen=True)
class TrainingTable:
    """Cleaned, labelled applicants, packed, divided and counted once for any number of fits.

    The packed ``rows`` are checkpointed. Otherwise each of a fit's many small jobs would ship the
    plan of the whole wide table to its tasks, and a lost executor would have to run it again. They
    are the only copy: a fit encodes them on the fly into the learner's own compact form.
    """

    layout: FeatureLayout
    rows: DataFrame
    part: str
    counts: FeatureCounts

    @classmethod
    def of(
        cls, labelled: DataFrame, divide: Callable[[DataFrame], DataFrame] | None = None
    ) -> Self:
        """``divide`` adds a last column that names each row's part, such as its fold."""
        require_columns(labelled, (APPLICANT_ID, TARGET), "The training table")
        layout = FeatureLayout.of(labelled)
        packed = layout.pack(labelled, keep=(APPLICANT_ID, TARGET))
        # Dividing takes several scans of keys and labels. A checkpoint would be read whole in each.
        divided = divide(packed) if divide else packed.selectExpr("*", "0 AS _part")
        rows = repartition_for_training(divided, labelled.count(), len(layout.names))
        part = rows.columns[-1]
        return cls(layout, rows, part, FeatureCounts.of(layout, rows, part))

    def narrowed(self, layout: FeatureLayout) -> Self:
        """The same rows and parts with only some of the features. This runs no job."""
        return replace(self, layout=layout, rows=self.layout.narrow(self.rows, layout))

    def prepare(self, held_out: int | str | None = None) -> PreparedSplit:
        """Learn the preprocessing from all parts but one, and encode both sides with it."""
        preprocessor = self.counts.preprocessor(self.layout, held_out)
        is_held_out = self.rows[self.part].eqNullSafe(held_out)
        sides = self.rows.filter(~is_held_out), self.rows.filter(is_held_out)
        classes = Counter()
        for (part, label), size in self.counts.rows.items():
            if part != held_out:
                classes[label] += size
        return PreparedSplit(preprocessor, *map(preprocessor.encode, sides), classes)


def fit_boosted(
    labelled: DataFrame, params: BoostingParams = BoostingParams()
) -> RiskModel:
    """Fit preprocessing and boosted trees on all given rows.

    Each level of each tree is a job whose tasks all load the plan behind the vectors. A long fit
    therefore starts from a checkpoint of them, which keeps every row in its place.
    """
    prepared = TrainingTable.of(labelled).prepare()
    if params.n_estimators >= LONG_FIT_TREES:
        prepared = replace(prepared, train=checkpointed(prepared.train))
    return prepared.fit(params)
