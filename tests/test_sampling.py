"""Tests for the size, class balance and determinism of splits, samples and folds."""

import math
from collections import Counter

import numpy as np
import pytest

from lendloom.operators import sampling
from lendloom.queries import splits
from tests.support import assert_same_table, get_physical_plan

# (total row count, number of rows with label 1)
POPULATIONS = [(0, 0), (1, 1), (3, 1), (15, 0), (14, 7), (1003, 91)]


def make_population(spark, num_rows, num_positives):
    return spark.range(num_rows).selectExpr("id", f"int(id < {num_positives}) AS label")


def assert_stratified(population, sample, size):
    assert len(sample) == size
    for label, count in Counter(row.label for row in population).items():
        assert (
            abs(
                sum(row.label == label for row in sample)
                - size * count / len(population)
            )
            < 1
        )


@pytest.mark.parametrize(("size", "positives"), POPULATIONS)
def test_split_holds_out_stratified_20_percent(spark, size, positives):
    rows = sampling.with_split(
        make_population(spark, size, positives), "id", "label"
    ).collect()
    assert {row.split for row in rows} <= {"train", "valid"}
    assert_stratified(
        rows, [row for row in rows if row.split == "valid"], math.ceil(size / 5)
    )


@pytest.mark.parametrize(("size", "positives"), POPULATIONS)
def test_folds_are_balanced_overall_and_per_class(spark, size, positives):
    rows = sampling.with_folds(
        make_population(spark, size, positives), "id", "label"
    ).collect()
    for labels in ({0}, {1}, {0, 1}):
        folds = [row.fold for row in rows if row.label in labels]
        fold_sizes = [folds.count(fold) for fold in range(1, 6)]
        assert sum(fold_sizes) == len(folds)
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_samples_have_exact_sizes(spark, small_folder):
    df = splits.stratified_sample(spark, small_folder).withColumnRenamed(
        "target", "label"
    )
    for size in splits.STRATIFIED_SIZES:
        population = df.where(f"sample_size = {size}").collect()
        assert_stratified(
            population,
            [row for row in population if row.sampled],
            min(size, len(population)),
        )
    for size, expected in ((0, 0), (1, 1), (499, 499), (501, 500)):
        sampled_df = sampling.with_uniform_sample(spark.range(500), "id", size).where(
            "sampled"
        )
        assert sampled_df.count() == expected


def test_stratified_sample_supports_string_and_null_labels(table):
    df = table(
        [(i, ["a", "it's", None][i % 3]) for i in range(30)], "id int, label string"
    )
    sampled_rows = (
        sampling.with_stratified_sample(df, "id", "label", 9).where("sampled").collect()
    )
    assert Counter(row.label for row in sampled_rows) == {"a": 3, "it's": 3, None: 3}


def test_folds_depend_on_seed_and_key_only(spark):
    df = make_population(spark, 5000, 500)
    folds_df = sampling.with_folds(df, "id", "label")
    reordered_df = df.repartition(7).sortWithinPartitions(df.id.desc())
    assert_same_table(sampling.with_folds(reordered_df, "id", "label"), folds_df)

    default_seed_pdf = folds_df.toPandas()
    other_seed_pdf = sampling.with_folds(df, "id", "label", seed=1).toPandas()
    assert abs(np.corrcoef(default_seed_pdf.id, default_seed_pdf.fold)[0, 1]) < 0.05
    assert (default_seed_pdf.fold == other_seed_pdf.fold).mean() == pytest.approx(
        0.2, abs=0.03
    )


def test_fold_assignment_does_not_shuffle(spark):
    folds_df = sampling.with_folds(make_population(spark, 99, 9), "id", "label")
    assert "Exchange" not in get_physical_plan(folds_df)


def test_balanced_weights(spark):
    weighted_rows = sampling.with_balanced_weights(
        make_population(spark, 10, 2), "label"
    ).collect()
    assert {(row.label, row.weight) for row in weighted_rows} == {(1, 2.5), (0, 0.625)}
    assert (
        sampling.with_balanced_weights(make_population(spark, 3, 0), "label")
        .first()
        .weight
        == 1
    )


def test_split_rejects_key_column_as_class_label(spark):
    with pytest.raises(ValueError, match="cannot be a class label"):
        sampling.with_split(spark.range(500), "id", "id")
