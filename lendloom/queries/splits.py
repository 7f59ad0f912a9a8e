"""Splits, samples, cross-validation folds and class weights for the training set."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, TARGET
from lendloom.operators import sampling
from lendloom.operators.frames import union_all
from lendloom.queries.inputs import read_raw_train
from lendloom.runtime import map_concurrently

# Stratified sizes are for tuning and quick trials; uniform sizes for charts and explanations.
STRATIFIED_SIZES = (180_000, 1000)
UNIFORM_SIZES = (50_000, 3000)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each applicant to train or validation using a stratified 80/20 split."""
    return sampling.with_split(_read_labels(spark, folder), APPLICANT_ID, TARGET)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each applicant to one of five shuffled, stratified folds."""
    return sampling.with_folds(_read_labels(spark, folder), APPLICANT_ID, TARGET)


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each applicant is in the stratified sample, for each sample size."""
    labels = _read_labels(spark, folder)
    return _sample_per_size(
        spark,
        STRATIFIED_SIZES,
        lambda size: sampling.with_stratified_sample(
            labels, APPLICANT_ID, TARGET, size
        ),
    )


def uniform_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each applicant is in the uniform sample, for each sample size."""
    applicant_keys = read_raw_train(spark, folder).select(APPLICANT_ID)
    return _sample_per_size(
        spark,
        UNIFORM_SIZES,
        lambda size: sampling.with_uniform_sample(applicant_keys, APPLICANT_ID, size),
    )


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each applicant so that both classes have the same total weight."""
    return sampling.with_balanced_weights(_read_labels(spark, folder), TARGET)


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_train(spark, folder).select(APPLICANT_ID, TARGET)


def _sample_per_size(
    spark: SparkSession, sizes: Sequence[int], sample_fn: Callable[[int], DataFrame]
) -> DataFrame:
    samples = zip(sizes, map_concurrently(spark, sample_fn, sizes))
    return union_all(
        sample.selectExpr(f"{size} AS sample_size", "*") for size, sample in samples
    )
