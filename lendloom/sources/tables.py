"""Read input tables, each stored as a ``<table>.parquet`` or ``<table>.csv`` file or folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.sql import alias_expressions, quote
from lendloom.operators.frames import require_columns
from lendloom.runtime import map_concurrently
from lendloom.sources import files
from lendloom.sources.csv_tables import read_csv
from lendloom.sources.schemas import SCHEMAS

# Table sizes in bytes. Smaller tables are not worth a shuffle; larger ones have many row groups.
_REPARTITION_BYTES_RANGE = range(4 << 20, 256 << 20)


def read_table(
    spark: SparkSession, folder: str, table: str, multiline: bool = True
) -> DataFrame:
    """Read one input table with lowercase column names and its declared types.

    ``multiline`` is forwarded to ``read_csv``.
    """
    path = files.join(folder, find_table(spark, folder, table))
    if path.lower().endswith(".csv"):
        return conform_to_schema(
            read_csv(spark, path, SCHEMAS[table].types, multiline), table
        )
    return conform_to_schema(spark.read.parquet(path), table)


def read_tables(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several input tables concurrently, validating their columns before processing starts."""
    dfs = map_concurrently(
        spark, lambda table: read_table(spark, folder, table), tables
    )
    return dict(zip(tables, dfs))


def input_digest(spark: SparkSession, folder: str, tables: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading them."""
    paths = [files.join(folder, find_table(spark, folder, table)) for table in tables]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return listing.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table across all cores only if it is too small to be read in parallel.

    The shuffle is worthwhile before transformations that process every cell individually.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(paths) < parallelism
        and sum(files.size(spark, path) for path in paths) in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(parallelism, key)
    return df


def find_table(spark: SparkSession, folder: str, table: str) -> str:
    """Return the table's entry name in ``folder``, ignoring case and preferring Parquet."""
    parquet_name = f"{table}.parquet"
    csv_name = f"{table}.csv"
    if files.exists(spark, files.join(folder, parquet_name)):
        return parquet_name
    names = {name.lower(): name for name in files.list_names(spark, folder)}
    matched_name = names.get(parquet_name) or names.get(csv_name)
    if matched_name is None:
        raise FileNotFoundError(
            f"{folder} holds neither {parquet_name} nor {csv_name}."
        )
    return matched_name


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform a batch or streaming DataFrame to the names and types declared for ``table``."""
    schema = SCHEMAS[table]
    target_dtypes = [
        (name.lower(), schema.types.get(name.lower(), data_type))
        for name, data_type in df.dtypes
    ]
    if target_dtypes != df.dtypes:
        cast_exprs = {
            name: f"CAST({quote(source)} AS {data_type})"
            for source, (name, data_type) in zip(df.columns, target_dtypes)
        }
        df = df.selectExpr(alias_expressions(cast_exprs))
    require_columns(df, schema.required, table)
    return df
