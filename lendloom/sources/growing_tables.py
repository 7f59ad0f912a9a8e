"""Incrementally loaded tables whose write cost is roughly proportional to the delivery size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from lendloom.functions.sql import quote
from lendloom.sources import files
from lendloom.sources.store import Store, Version

_BUCKET, _VERSION = "bucket_no", "_version"

# A layer is compacted with all newer layers once they reach this fraction of its row count.
_COMPACTION_RATIO = 0.5


class Layer(NamedTuple):
    """Metadata for the rows that one version wrote to one bucket."""

    version: int
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, hash-bucketed by that key.

    As in an LSM tree, each bucket is a list of layers, ordered oldest to newest. An upsert adds one
    layer to each affected bucket. Layers of similar size are compacted first, so sizes halve from
    older to newer layers and a row is rewritten a logarithmic number of times. Other buckets are
    not rewritten. The latest commit lists all live layers, so the cost of a call does not depend
    on the length of the table's history.

    ``buckets`` is fixed by the first upsert and defaults to the number of shuffle partitions.
    """

    store: Store
    name: str
    key: str
    buckets: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.store.has(self.name)

    def deliveries(self) -> list[int]:
        """Return the recorded delivery IDs in the order they were applied."""
        latest = next(self.store.versions(self.name), None)
        return latest.notes["deliveries"] if latest else []

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to ``keys`` and scanning only their buckets.

        Raises FileNotFoundError before the first upsert, since the table has no schema yet.
        """
        latest = self.store.latest(self.name)
        bucket_layers = _parse_bucket_layers(latest.notes)
        if keys is not None:
            keys = keys.select(self.key)
            key_buckets = (
                keys.select(self._bucket(latest.notes["buckets"])).distinct().collect()
            )
            bucket_layers = {
                bucket: bucket_layers.get(bucket, []) for (bucket,) in key_buckets
            }
        return self._newest_rows(latest, bucket_layers, keys)

    def upsert(self, df: DataFrame, delivery_id: int | None = None) -> None:
        """Insert or replace rows, one per key, and record ``delivery_id`` in the same commit."""
        latest = next(self.store.versions(self.name), None)
        metadata = self._merge_layers(latest).notes if latest else self._first_notes()
        deliveries = metadata["deliveries"] + (
            [] if delivery_id is None else [delivery_id]
        )
        self._push(df, _parse_bucket_layers(metadata), metadata["buckets"], deliveries)

    def _merge_layers(self, latest: Version) -> Version:
        """Compact each bucket's newest layers where needed and return the resulting version."""
        bucket_layers = _parse_bucket_layers(latest.notes)
        to_compact = {}
        for bucket, layers in bucket_layers.items():
            start = len(layers) - 1
            while (
                start
                and _total_rows(layers[start:])
                >= _COMPACTION_RATIO * layers[start - 1].rows
            ):
                start -= 1
            if start < len(layers) - 1:
                bucket_layers[bucket], to_compact[bucket] = (
                    layers[:start],
                    layers[start:],
                )
        if not to_compact:
            return latest
        compacted_df = self._newest_rows(latest, to_compact)
        self._push(
            compacted_df,
            bucket_layers,
            latest.notes["buckets"],
            latest.notes["deliveries"],
        )
        return self.store.latest(self.name)

    def _push(
        self,
        df: DataFrame,
        bucket_layers: dict,
        num_buckets: int,
        deliveries: list[int],
    ) -> None:
        """Commit ``df`` as new layers, adding them to ``bucket_layers`` once rows are counted."""
        version_number = self.store.last_number(self.name) + 1
        layer_df = df.withColumn(_VERSION, lit(version_number))
        metadata = {
            "buckets": num_buckets,
            "deliveries": deliveries,
            "schema": layer_df.schema.jsonValue(),
        }
        with self.store.publishing(
            self.name, format="parquet", stacks=bucket_layers, **metadata
        ) as path:
            bucketed_df = layer_df.withColumn(_BUCKET, self._bucket(num_buckets))
            bucketed_df.hint("rebalance", _BUCKET).write.parquet(
                path, partitionBy=_BUCKET
            )
            written_df = self.store.spark.read.schema(bucketed_df.schema).parquet(path)
            for bucket, row_count in written_df.groupBy(_BUCKET).count().collect():
                bucket_layers.setdefault(bucket, []).append(
                    Layer(version_number, row_count)
                )

    def _first_notes(self) -> dict:
        num_buckets = self.buckets or int(
            self.store.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return {"buckets": num_buckets, "deliveries": [], "stacks": {}}

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(num_buckets))

    def _newest_rows(
        self,
        latest: Version,
        bucket_layers: Mapping[int, Sequence[Layer]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key by merging newer layers over each bucket's base layer."""

        def read_layers(layer_slice: slice) -> DataFrame:
            paths = [
                files.join(
                    self.store.version_path(self.name, layer.version),
                    f"{_BUCKET}={bucket}",
                )
                for bucket, layers in bucket_layers.items()
                for layer in layers[layer_slice]
            ]
            df = self.store.spark.read.schema(latest.schema).parquet(*paths)
            return df if keys is None else df.join(keys, self.key, "left_semi")

        df = read_layers(slice(1))
        if any(len(layers) > 1 for layers in bucket_layers.values()):
            changes = read_layers(slice(1, None))
            version_rank = row_number().over(
                Window.partitionBy(self.key).orderBy(desc(_VERSION))
            )
            latest_changes = changes.withColumn(_VERSION, version_rank).filter(
                col(_VERSION) == 1
            )
            df = df.join(changes, self.key, "left_anti").unionByName(latest_changes)
        return df.select(
            *(quote(name) for name in latest.schema.names if name != _VERSION)
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that stores each batch exactly once. Batch IDs must be increasing."""

    store: Store
    name: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping replays of committed batches."""
        latest = next(self.store.versions(self.name), None)
        if latest is None or latest.notes["batch"] < batch_id:
            # Record uncommitted versions so readers do not have to check every commit file.
            abandoned = latest.notes["abandoned"] if latest else []
            abandoned += range(latest.number + 1 if latest else 1, self._next_number())
            self.store.write_table(self.name, df, batch=batch_id, abandoned=abandoned)

    def read(self) -> DataFrame:
        """Read all committed rows. Raises FileNotFoundError before the first batch."""
        latest = self.store.latest(self.name)
        committed_versions = sorted(
            set(range(1, latest.number + 1)) - set(latest.notes["abandoned"])
        )
        paths = [
            self.store.version_path(self.name, number) for number in committed_versions
        ]
        return self.store.spark.read.schema(latest.schema).parquet(*paths)

    def _next_number(self) -> int:
        return self.store.last_number(self.name) + 1


def _total_rows(layers: Sequence[Layer]) -> int:
    return sum(layer.rows for layer in layers)


def _parse_bucket_layers(metadata: Mapping) -> dict[int, list[Layer]]:
    return {
        int(bucket): [Layer(*entry) for entry in layers]
        for bucket, layers in metadata["stacks"].items()
    }
