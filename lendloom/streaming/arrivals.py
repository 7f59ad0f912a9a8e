"""Streaming file sources and helpers for starting checkpointed streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendloom.functions.sql import quote
from lendloom.session import set_if_unset
from lendloom.sources.schemas import SCHEMAS
from lendloom.sources.store import Store

# State is retained for every key ever seen, so store it in RocksDB rather than on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_arrivals(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int | None = None,
    extra_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the declared schema of ``table_name``.

    ``extra_types`` maps the names of additional columns to read to their data types.
    """
    types = {**SCHEMAS[table_name].types, **(extra_types or {})}
    reader = spark.readStream.schema(
        ", ".join(f"{quote(name)} {dtype}" for name, dtype in types.items())
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, store: Store, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint in ``store``.

    With a ``trigger_interval`` such as '1 minute', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", store.path(f"progress/{name}")
    )
    # The query copies the session config on start, so the config can be restored right after.
    applied_keys = set_if_unset(store.spark, _STATE_SETTINGS)
    try:
        return writer.start()
    finally:
        for key in applied_keys:
            store.spark.conf.unset(key)
