"""Queries for CSV ingestion and export."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.features.cleaning import union_train_test
from lendloom.plans.intake import ingest_applications
from lendloom.queries.inputs import create_scratch_store
from lendloom.runtime import map_concurrently
from lendloom.sources.csv_tables import read_csv
from lendloom.sources.deliveries import infer_file_types
from lendloom.sources.schemas import APPLICATION_TABLES
from lendloom.sources.tables import read_table


def load_application_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid rows of all input files into one typed, cleaned table."""
    return ingest_applications(
        read_table(spark, folder, "application_csv"), create_scratch_store(spark)
    )


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each input file to reveal schema drift between files."""
    return infer_file_types(read_table(spark, folder, "application_csv"))


def csv_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the train and test applications to CSV, read them back and return their union."""
    store = create_scratch_store(spark)

    def round_trip_table(name: str) -> DataFrame:
        df = read_table(spark, folder, name)
        store.write_table(name, df, "csv")
        return read_csv(spark, store.latest(name).path, dict(df.dtypes), multiline=True)

    return union_train_test(
        *map_concurrently(spark, round_trip_table, APPLICATION_TABLES)
    )
