"""Queries for features derived only from the application form."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.features import engineered
from lendloom.features.cleaning import clean, nullify_placeholders
from lendloom.features.formulas import Feature, select_features
from lendloom.queries.inputs import ROW_KEY, read_raw_applications


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test applications with sentinels nulled and the five basic ratios added."""
    return clean(read_raw_applications(spark, folder))


def external_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics, interactions and cross products of the three external scores."""
    return _build_feature_family(spark, folder, engineered.outside_score_features)


def burden_and_tenure_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age, tenure, credit burden, per-person, social circle and region rating features."""
    return _build_feature_family(
        spark, folder, lambda _: engineered.burden_and_tenure_features()
    )


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and contact channels each applicant supplied."""
    return _build_feature_family(spark, folder, engineered.flag_count_features)


def _build_feature_family(
    spark: SparkSession,
    folder: str,
    feature_factory: Callable[[Sequence[str]], list[Feature]],
) -> DataFrame:
    applications = nullify_placeholders(read_raw_applications(spark, folder))
    return select_features(applications, ROW_KEY, feature_factory(applications.columns))
