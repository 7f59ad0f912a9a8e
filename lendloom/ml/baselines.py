"""Class-balanced logistic regression and random forest on the design matrix."""

from collections.abc import Callable

from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, FEATURES, TARGET
from lendloom.ml.design_matrix import DesignMatrix, DesignMatrixModel
from lendloom.ml.model import MAX_SMALL_TASKS, RiskModel, repartition_for_training
from lendloom.operators.frames import small_frame, with_constants
from lendloom.operators.sampling import (
    SEED,
    with_balanced_weights,
    with_stratified_sample,
)

FOREST_TREES = 300
FOREST_MIN_LEAF_ROWS = 20
MAX_LOGISTIC_ITERATIONS = 1000

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# Every task sends one histogram per node, and a forest's node count grows with the row count. If
# the task count grew too, the cost would be quadratic in the row count.
MAX_SMALL_FOREST_TASKS = 12


def fit_on_design_matrix(
    labelled: DataFrame,
    design: DesignMatrixModel,
    make_estimator: Callable[[int], ProbabilisticClassifier],
    max_small_tasks: int = MAX_SMALL_TASKS,
) -> RiskModel:
    """Fit an MLlib classifier with balanced class weights.

    ``make_estimator`` receives the training row count, since some hyperparameters depend on it.
    """
    row_count = labelled.count()
    vectors = design.transform(with_balanced_weights(labelled, TARGET))
    vectors = vectors.select(APPLICANT_ID, TARGET, "weight", FEATURES)
    train_df = repartition_for_training(
        vectors, row_count, len(design.states), max_small_tasks
    )
    estimator = make_estimator(row_count).setLabelCol(TARGET).setWeightCol("weight")
    return RiskModel(design, estimator.fit(train_df))


def fit_logistic(labelled: DataFrame) -> RiskModel:
    """Fit a logistic regression minimising total weighted log loss plus ``0.5 * ||w||^2``."""

    def make_estimator(row_count: int) -> LogisticRegression:
        # MLlib adds the penalty to the mean loss, and the sample weights sum to the row count.
        return LogisticRegression(
            maxIter=MAX_LOGISTIC_ITERATIONS,
            regParam=1 / row_count,
            standardization=False,
        )

    design = DesignMatrix(scaleNumeric=True).fit(labelled)
    return fit_on_design_matrix(labelled, design, make_estimator)


def fit_forest(
    labelled: DataFrame,
    trees: int = FOREST_TREES,
    seed: int = SEED,
    max_rows: int | None = None,
) -> RiskModel:
    """Fit a random forest whose trees are limited by minimum leaf size rather than depth.

    Model size therefore grows with the row count. To bound it, set ``max_rows`` to fit on a
    stratified sample.
    """
    if max_rows is not None:
        flagged_df = with_stratified_sample(
            labelled, APPLICANT_ID, TARGET, max_rows, seed
        )
        labelled = flagged_df.filter("sampled").drop("sampled")
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=FOREST_MIN_LEAF_ROWS,
        featureSubsetStrategy="sqrt",
        # Cache each row's node IDs to avoid sending the forest to the executors at every level.
        cacheNodeIds=True,
        seed=seed,
    )
    design = DesignMatrix().fit(labelled)
    return fit_on_design_matrix(
        labelled, design, lambda _: estimator, MAX_SMALL_FOREST_TASKS
    )


def build_coefficient_table(labelled: DataFrame) -> DataFrame:
    """Fit the logistic model and return its coefficients, with the intercept at position -1.

    Every row also includes the final ``objective`` and the number of ``iterations``. With a single
    class the objective has no minimum, so the result is empty.
    """
    spark = labelled.sparkSession
    fit_schema = "objective double, iterations int"
    row_count, class_count = labelled.selectExpr(
        "count(1)", f"count(DISTINCT {TARGET})"
    ).first()
    if class_count < 2:
        return small_frame(
            spark, [], f"position int, feature string, coefficient double, {fit_schema}"
        )

    model = fit_logistic(labelled)
    classifier = model.classifier
    summary = model.classifier.summary
    intercept = small_frame(spark, [(-1, "intercept")], "position int, feature string")
    values = enumerate(
        [classifier.intercept, *classifier.coefficients.toArray().tolist()], start=-1
    )
    table = intercept.union(model.preprocessor.slots(spark)).join(
        small_frame(spark, values, "position int, coefficient double"), "position"
    )
    objective = summary.objectiveHistory[-1] * row_count
    return with_constants(table, fit_schema, [objective, summary.totalIterations])
