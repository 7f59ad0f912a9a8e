"""Tests for materializing the training input of boosted fits with many iterations."""

from lendloom.ml.boosting import BoostingParams, TrainingTable, fit_boosted
from tests.support import get_physical_plan


def test_long_fit_materializes_vectors_and_preserves_partitioning_and_order(
    spark, monkeypatch
):
    fit_inputs = []
    monkeypatch.setattr("lendloom.ml.model.MIN_ROWS_PER_TASK", 20)
    monkeypatch.setattr(
        "pyspark.ml.classification.GBTClassifier.fit",
        lambda _, df: fit_inputs.append(df),
    )
    train_df = spark.range(60).selectExpr(
        "id AS sk_id_curr", "id AS x", "string(id % 3) AS kind", "id % 2 AS target"
    )
    fit_boosted(train_df, BoostingParams(300))
    fit_df = fit_inputs[0]
    encoded_df = TrainingTable.of(train_df).prepare().train

    assert "Project" not in get_physical_plan(fit_df)
    assert fit_df.schema["features"].metadata == encoded_df.schema["features"].metadata
    actual, expected = (
        df.selectExpr("*", "spark_partition_id()") for df in (fit_df, encoded_df)
    )
    assert actual.collect() == expected.collect()
