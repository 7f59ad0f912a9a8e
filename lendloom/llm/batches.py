"""Arrow batches inside tasks: bounded slices, whole groups and state that tasks share."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    frame: DataFrame,
    task: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``task`` on each partition. It yields columns: arrays or lists, in the schema's order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = getattr(task, "func", task).__name__
    return frame.mapInArrow(run, struct)


def build_output_schema(
    frame: DataFrame, columns: Sequence[str], added: str
) -> StructType:
    """The schema of some of a frame's columns, followed by the columns of a DDL string."""
    return StructType([*frame.select(*columns).schema, *StructType.fromDDL(added)])


def split_by_bytes(
    batches: Batches, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes besides its first value."""
    for batch in batches:
        part = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // limit
        )
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` at group borders, and tell where groups start."""
    rest = None
    for batch in filter(len, batches):
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        values = [rows[key].to_numpy() for key in keys]
        changes = np.logical_or.reduce([value[1:] != value[:-1] for value in values])
        starts = np.flatnonzero(np.append(True, changes))
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield rest, np.zeros(1, np.int64)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where values of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def cache_per_worker[A, T](
    spark: SparkSession, build: Callable[[A], T], argument: A
) -> Callable[[], T]:
    """A getter for ``build(argument)`` that builds it once in each Python worker.

    ``argument`` is broadcast, so its size must not depend on the data.
    """
    shared = spark.sparkContext.broadcast({"argument": argument})

    def get() -> T:
        state = shared.value
        if "built" not in state:
            state["built"] = build(state["argument"])
        return state["built"]

    return get
