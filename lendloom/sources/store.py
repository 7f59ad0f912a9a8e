"""Versioned storage for job outputs.

Each write goes to a new folder ``<root>/<name>/v<number>`` and is committed by writing a small
``_commit.json`` file last. Readers use the latest committed version. As a result, partial output
is never read, a rerun replaces an earlier result atomically, a restarted job can detect completed
outputs, and nothing has to be deleted. Each name supports only one writer at a time.
"""

import json
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendloom.sources import files
from lendloom.sources.csv_tables import read_written_csv, write_csv

# Fields may contain line breaks, so one task reads a whole CSV file. This is <100 MB of numbers.
MAX_CSV_FILE_CELLS = 4_000_000

_COMMIT_FILE = "_commit.json"
_JSON_FILE = "value.json"
_VERSION_FOLDER = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed version of an output, with its commit metadata in ``notes``."""

    path: str
    notes: dict[str, Any]

    @property
    def number(self) -> int:
        """The 1-based version number. Uncommitted versions also consume a number."""
        return int(self.path.rpartition("/v")[2])

    @property
    def schema(self) -> StructType:
        """The table schema recorded in the commit."""
        return StructType.fromJson(self.notes["schema"])


@dataclass(frozen=True)
class Store:
    """A versioned store of named tables, JSON values and models under one root folder."""

    spark: SparkSession
    root: str
    _last_seen: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        """Return the folder that holds everything stored under ``name``."""
        return files.join(self.root, name)

    def within(self, name: str) -> "Store":
        """Return a nested store for a sub-job."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return next(self.versions(name), None) is not None

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self.last_number(name), 0, -1):
            path = self.version_path(name, number)
            commit_path = files.join(path, _COMMIT_FILE)
            if files.exists(self.spark, commit_path):
                yield Version(
                    path, json.loads(files.read_text(self.spark, commit_path))
                )

    def latest(self, name: str) -> Version:
        """Return the latest committed version."""
        version = next(self.versions(name), None)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} holds no finished output named {name}."
            )
        return version

    @contextmanager
    def publishing(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        path = self.version_path(name, self.last_number(name) + 1)
        yield path
        files.write_text(
            self.spark, files.join(path, _COMMIT_FILE), json.dumps(metadata)
        )

    def write_table(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Write a table as 'parquet' or as 'csv' with headers, recording its schema in the commit.

        ``check`` receives the written data and can abort the commit by raising.
        """
        metadata |= {"format": file_format, "schema": df.schema.jsonValue()}
        with self.publishing(name, **metadata) as path:
            if file_format == "parquet":
                df.write.parquet(path, partitionBy=list(partition_by))
            elif file_format == "csv" and not partition_by:
                write_csv(df, path, MAX_CSV_FILE_CELLS)
            else:
                raise ValueError(
                    "Tables are written as Parquet or as unpartitioned CSV."
                )
            if check:
                check(self._read_version(Version(path, metadata)))

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a table as a single CSV file. Its size should not grow with the input row count."""
        self.write_table(name, df.repartition(1), "csv")

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a table, using the format recorded in its commit."""
        return self._read_version(self.latest(name))

    def publish_partition(
        self, name: str, table: str, partition: str, schema: StructType
    ) -> None:
        """Publish one partition, such as 'dataset=train', of a Parquet table without copying it."""
        version = self.latest(table)
        if not files.exists(self.spark, folder := files.join(version.path, partition)):
            files.make_new_folder(self.spark, folder)
        metadata = {"format": "parquet", "schema": schema.jsonValue()}
        relative_path = posixpath.relpath(folder, posixpath.dirname(self.path(name)))
        with self.publishing(name, stored_beside=relative_path, **metadata):
            pass

    def write_json(self, name: str, value: Any) -> None:
        """Write and commit a small JSON value, such as parameters or a stage's result."""
        with self.publishing(name, format="json") as path:
            files.write_text(
                self.spark, files.join(path, _JSON_FILE), json.dumps(value, indent=2)
            )

    def json_path(self, name: str) -> str:
        """Return the file path of the latest version of a JSON value."""
        return files.join(self.latest(name).path, _JSON_FILE)

    def read_json(self, name: str) -> Any:
        """Read the latest version of a JSON value."""
        return json.loads(files.read_text(self.spark, self.json_path(name)))

    def write_model(self, name: str, model: MLWritable) -> None:
        """Save and commit a fitted model or pipeline."""
        with self.publishing(name, format="model") as path:
            model.save(path)

    def read_model[M](self, name: str, model_class: type[M]) -> M:
        """Load the latest version of a model."""
        return model_class.load(self.latest(name).path)

    def pin_settings(self, **settings: Any) -> None:
        """Record a resumable job's initial settings, and raise if it resumes with other ones."""
        if not self.has("settings"):
            self.write_json("settings", settings)
            return
        pinned = self.read_json("settings")
        requested = json.loads(json.dumps(settings))
        if pinned != requested:
            mismatches = {
                name: value
                for name, value in pinned.items()
                if requested.get(name) != value
            }
            raise ValueError(
                f"{self.root} belongs to a run with other settings or input ({mismatches}). "
                "Repeat them to resume that run, or choose a new output folder."
            )

    def last_number(self, name: str) -> int:
        """Return the highest version number, committed or not, or 0 if there is none.

        The number is cached to avoid repeated folder listings.
        """
        number = self._last_seen.get(name)
        if not number or not files.exists(self.spark, self.version_path(name, number)):
            matches = map(
                _VERSION_FOLDER.fullmatch, files.list_names(self.spark, self.path(name))
            )
            number = max((int(match[1]) for match in matches if match), default=0)
        while files.exists(self.spark, self.version_path(name, number + 1)):
            number += 1
        self._last_seen[name] = number
        return number

    def version_path(self, name: str, number: int) -> str:
        """Return the folder path of the given version."""
        return files.join(self.path(name), f"v{number:05d}")

    def _read_version(self, version: Version) -> DataFrame:
        if version.notes["format"] == "csv":
            return read_written_csv(self.spark, version.path, version.schema)
        path = version.path
        if relative_path := version.notes.get("stored_beside"):
            path = files.join(posixpath.dirname(posixpath.dirname(path)), relative_path)
        return self.spark.read.schema(version.schema).parquet(path)
