"""``save`` and ``load`` support for fitted stages, standalone or inside a ``PipelineModel``."""

import json
from typing import Any, Self

from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from lendloom.sources import files

# Spark ML reads a saved stage's class name from this file.
_METADATA_FILE = "metadata/part-00000"


class JsonPersistence(MLWritable, MLReadable):
    """Mixin that persists a stage's fitted state as JSON, plus any artifacts in its directory."""

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write any large artifacts under ``path`` and return the remaining state."""
        raise NotImplementedError

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        """Restore the stage from the files and state produced by ``save_state``."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _JsonWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _JsonReader(cls)


class _JsonWriter(MLWriter):
    def __init__(self, stage: JsonPersistence):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self.stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "state": self.stage.save_state(self.sparkSession, path),
        }
        files.write_text(
            self.sparkSession, files.join(path, _METADATA_FILE), json.dumps(metadata)
        )


class _JsonReader(MLReader):
    def __init__(self, stage_class: type[JsonPersistence]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> JsonPersistence:
        metadata = json.loads(
            files.read_text(self.sparkSession, files.join(path, _METADATA_FILE))
        )
        return self.stage_class.load_state(self.sparkSession, path, metadata["state"])
