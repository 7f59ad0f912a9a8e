"""Models can score data in a SparkSession that has already used `DataFrame.observe`."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lendloom.ml import baselines


@pytest.fixture(scope="module")
def applicants(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    return spark.range(400).selectExpr(
        "id AS sk_id_curr", "id AS debt", "int(id >= 200) AS target"
    )


def test_logistic_model_scores_and_retains_summary_after_observe(applicants):
    model = baselines.fit_logistic(applicants)
    assert model.transform(applicants).filter("round(score) = target").count() > 380
    assert model.classifier.summary.totalIterations > 0


def test_forest_scores_after_observe(applicants):
    model = baselines.fit_forest(applicants, trees=2)
    assert model.transform(applicants).filter("round(score) = target").count() > 380
