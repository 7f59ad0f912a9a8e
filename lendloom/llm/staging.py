"""Materialize intermediate results so that they survive executor loss."""

from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql.functions import struct

from lendloom.runtime import create_scratch_folder
from lendloom.session import set_if_unset
from lendloom.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint, the table is compressed and has size statistics. Spark therefore
    broadcasts it only if it is small, and can otherwise apply skew join optimization. Upstream
    shuffle files are cleaned up as soon as the table is written.
    """
    spark = df.sparkSession
    path = files.join(create_scratch_folder(spark), "table")
    changed_keys = set_if_unset(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key in changed_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, object]:
    """Stage ``df`` and compute one aggregate over its rows in the same pass."""
    observation = Observation()
    staged_df = staged(df.observe(observation, aggregate.alias("value")))
    return staged_df, observation.get["value"]


def group_by_struct_key(joined: DataFrame, *keys: Column | str) -> GroupedData:
    """Group a join result by a struct ``key`` whose columns include the join key.

    Grouping by plain columns would make Spark reuse the join's partitioning, which prevents it
    from splitting skewed keys.
    """
    return joined.groupBy(struct(*keys).alias("key"))
