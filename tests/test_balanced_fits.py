"""Test that gradient boosting derives class weights from the fold table's precomputed counts."""

import pytest

from lendloom.ml.boosting import BoostingParams
from lendloom.ml.validation import build_fold_table
from lendloom.operators import sampling


def test_balanced_fit_weights_rows_without_recomputing_class_counts(spark, monkeypatch):
    df = spark.range(103).selectExpr(
        "id AS sk_id_curr", "id AS x", "int(id % 7 = 0) AS target"
    )
    fold_table = build_fold_table(df, folds=4)
    splits = [fold_table.prepare(held_out) for held_out in (None, 2)]
    expected = [
        sampling.with_balanced_weights(split.train, "target").collect()
        for split in splits
    ]

    fit_inputs = []
    monkeypatch.setattr(
        "pyspark.ml.classification.GBTClassifier.fit",
        lambda _, train_df: fit_inputs.append(train_df.collect()),
    )
    monkeypatch.setattr(
        sampling, "class_counts", lambda *_: pytest.fail("counted again")
    )
    for split in splits:
        split.fit(BoostingParams(balanced=True))
    assert fit_inputs == expected
