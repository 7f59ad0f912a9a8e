"""A fitted classifier bundled with the preprocessor used to train it."""

import math
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, lit

from lendloom.columns import APPLICANT_ID, SCORE
from lendloom.functions.sql import quote
from lendloom.ml.design_matrix import DesignMatrixModel
from lendloom.ml.persistence import JsonPersistence
from lendloom.ml.tree_input import TreePreprocessorModel
from lendloom.runtime import checkpointed
from lendloom.sources import files

# Each training task returns a gradient or a set of histograms. Below this many rows, that overhead
# outweighs processing the rows. Above this many cells (128 MB), a cached partition is too large.
MIN_ROWS_PER_TASK = 10_000
MAX_CELLS_PER_TASK = 1 << 24
# At this task count, partitions grow to MAX_CELLS_PER_TASK before more are added.
MAX_SMALL_TASKS = 64

_STAGE_CLASSES = {
    stage_class.__name__: stage_class
    for stage_class in (
        DesignMatrixModel,
        TreePreprocessorModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
    )
}


class RiskModel(Model, JsonPersistence):
    """Adds ``score``, the probability of payment difficulty, to cleaned batch or streaming data."""

    def __init__(
        self,
        preprocessor: DesignMatrixModel | TreePreprocessorModel,
        classifier: ProbabilisticClassificationModel,
    ):
        super().__init__()
        self.preprocessor = preprocessor
        self.classifier = classifier

    @property
    def trees(self) -> int | None:
        """The number of trees, or None if the classifier is not a tree ensemble."""
        return getattr(self.classifier, "getNumTrees", None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.preprocessor.transform(dataset)
        if isinstance(self.classifier, RandomForestClassificationModel):
            # Each task loads its own copy of the forest, whose size grows with the training set.
            # With one task per input split, total load time would be quadratic in the row count.
            features_df = features_df.coalesce(
                dataset.sparkSession.sparkContext.defaultParallelism
            )
        scored_df = with_score(self.classifier, features_df)
        return scored_df.selectExpr(
            *map(quote, dict.fromkeys([*dataset.columns, SCORE]))
        )

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        stages = {"preprocessor": self.preprocessor, "classifier": self.classifier}
        for name, stage in stages.items():
            stage.save(files.join(path, name))
        return {name: type(stage).__name__ for name, stage in stages.items()}

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        stages = {
            name: _STAGE_CLASSES[class_name].load(files.join(path, name))
            for name, class_name in state.items()
        }
        return cls(**stages)


def with_score(
    classifier: ProbabilisticClassificationModel,
    features_df: DataFrame,
    output_col: str = SCORE,
) -> DataFrame:
    """Add the positive-class probability to a DataFrame that already has feature vectors."""
    # A forest trained without positive examples has no probability entry for label 1.
    score = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    scorer = _strip_training_summary(features_df.sparkSession, classifier)
    return scorer.transform(features_df).withColumn(output_col, score)


def _strip_training_summary(
    spark: SparkSession, classifier: ProbabilisticClassificationModel
) -> ProbabilisticClassificationModel:
    """Return the classifier without its training summary so it can be serialised for executors.

    A training summary references the session, which cannot be serialised once it has run an
    ``Observation``. PySpark has no API to drop the summary, so this calls the JVM method directly.
    """
    if not getattr(classifier, "hasSummary", False):
        return classifier
    classifier_copy = classifier.copy()
    classifier_copy._java_obj.setSummary(getattr(spark._jvm, "scala.Option").empty())
    return classifier_copy


def repartition_for_training(
    df: DataFrame, row_count: int, width: int, max_small_tasks: int = MAX_SMALL_TASKS
) -> DataFrame:
    """Repartition the training data evenly, sort each partition by applicant ID and checkpoint.

    Random sampling during training depends on row position. A deterministic layout gives the same
    samples when a partition is reloaded after executor loss, and makes them independent of input
    order and cluster size.
    """
    if row_count == 0:
        raise ValueError("There are no labelled rows to learn from.")
    num_partitions = max(
        min(math.ceil(row_count / MIN_ROWS_PER_TASK), max_small_tasks),
        math.ceil(row_count * width / MAX_CELLS_PER_TASK),
        1,
    )
    return checkpointed(
        df.repartition(num_partitions, APPLICANT_ID).sortWithinPartitions(APPLICANT_ID)
    )
