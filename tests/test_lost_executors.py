"""Results are unchanged when an executor's shuffle output and cached blocks are lost."""

import pytest

from lendloom.ml.boosting import BoostingParams
from lendloom.ml.validation import prepare_folds
from lendloom.operators import metrics
from tests.support import assert_same_table


@pytest.fixture
def lose_executor(spark):
    """Simulate executor loss by unregistering all shuffle output and dropping all cached blocks."""

    def simulate_executor_loss():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    return simulate_executor_loss


def test_roc_curve_and_auc_survive_executor_loss(
    planted, lose_executor, many_partitions
):
    counts = metrics.threshold_counts(planted, "target", "ext_source_2")
    for result in (
        metrics.roc_curve(counts),
        metrics.roc_auc(planted, "target", "ext_source_2"),
    ):
        snapshot = result.toArrow()
        lose_executor()
        assert_same_table(result, snapshot)


def test_randomized_fits_are_reproducible_after_executor_loss(planted, lose_executor):
    params = BoostingParams(n_estimators=2, num_leaves=4, subsample=0.6, colsample=0.6)
    folds = prepare_folds(planted, folds=2)
    first_run = folds.cross_validate(params)
    lose_executor()
    second_run = folds.cross_validate(params)
    lose_executor()
    assert_same_table(second_run.scores, first_run.scores)
