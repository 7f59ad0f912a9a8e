"""Input readers and feature builders shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, DATASET
from lendloom.features.cleaning import clean, union_train_test
from lendloom.features.history import with_history_features
from lendloom.runtime import create_scratch_folder
from lendloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from lendloom.sources.store import Store
from lendloom.sources.tables import repartition_if_small, read_table, read_tables

ROW_KEY = (DATASET, APPLICANT_ID)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared folder."""
    return Store(spark, create_scratch_folder(spark))


def read_raw_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw training applications."""
    return read_table(spark, folder, "application_train")


def read_raw_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the raw train and test applications."""
    return union_train_test(*read_tables(spark, folder, APPLICATION_TABLES).values())


def read_repartitioned_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw training applications, repartitioned if small to parallelise per-value work."""
    return repartition_if_small(read_raw_train(spark, folder), APPLICANT_ID)


def read_repartitioned_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw applications, repartitioned if small to parallelise per-value work."""
    return repartition_if_small(read_raw_applications(spark, folder), APPLICANT_ID)


def read_cleaned_train(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training applications and clean them for modelling."""
    return clean(read_repartitioned_train(spark, folder))


def build_applicant_history_features(
    spark: SparkSession, folder: str, history_tables: Sequence[str]
) -> DataFrame:
    """Join features from the given history tables to every train and test applicant key."""
    tables = read_tables(spark, folder, [*APPLICATION_TABLES, *history_tables])
    applicant_keys = union_train_test(
        *(tables.pop(name).select(APPLICANT_ID) for name in APPLICATION_TABLES)
    )
    return with_history_features(applicant_keys, tables)


def build_all_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for train and test applicants without materializing it."""
    tables = read_tables(spark, folder, [*APPLICATION_TABLES, *HISTORY_TABLES])
    applications = union_train_test(*(tables.pop(name) for name in APPLICATION_TABLES))
    return with_history_features(
        clean(repartition_if_small(applications, APPLICANT_ID)), tables
    )


def build_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for training applicants without materializing it."""
    tables = read_tables(spark, folder, ["application_train", *HISTORY_TABLES])
    train_df = repartition_if_small(tables.pop("application_train"), APPLICANT_ID)
    return with_history_features(clean(train_df), tables)


def materialize_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training features to a scratch store and read them back to avoid recomputation."""
    store = create_scratch_store(spark)
    store.write_table("train", build_training_features(spark, folder))
    return store.read_table("train")
