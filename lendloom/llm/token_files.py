"""Read and write a tokenized corpus as flat files that a training loop can memory-map.

A folder holds one shard per ``doc_id`` range, ordered by shard name. All values are little-endian.

    part-N.bin   concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
    part-N.idx   uint64: each document's token offset in the shard, plus the final end offset
    part-N.ids   int64: document ids; documents beyond the last entry have null ids
    manifest/    Parquet, written last: shard, id_type, n_documents, n_tokens and base

``base`` is the total token count of all preceding shards, so ``base`` plus a shard offset gives a
document's global offset in the corpus.
"""

import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
)
from lendloom.llm.corpus import valid_text_bytes
from lendloom.llm.segments import SLICE_BYTES, SegmentEncoder, read_tokenizer
from lendloom.llm.staging import staged
from lendloom.llm.task_files import creating, opened, get_partition_file_stem
from lendloom.operators.ranking import with_running_sums
from lendloom.sources import files

_MANIFEST_SCHEMA = "shard string, id_type string, n_documents bigint, n_tokens bigint"
_READ_BATCH_TOKENS = 1 << 21


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` library file. No special tokens are added, and
    truncation and padding are disabled. ``folder`` must not already exist. Returns the manifest.

    Every row is written in full, including duplicates. Null and empty texts produce only
    ``end_id``. Null ids sort last, and ties are broken by text hash. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a non-negative 32-bit integer.")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    folder = files.make_new_folder(spark, folder)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("body")]
    rows = documents.select(
        col("doc_id").cast("bigint"), valid_text_bytes().alias("body")
    )
    write_partition = partial(
        _write_shard,
        folder=folder,
        encoder=cache_per_worker(spark, library_encoder, definition),
        end_id=end_id,
        id_type="<u2" if max_token_id < 2**16 else "<u4",
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = staged(map_batches(sorted_rows, write_partition, _MANIFEST_SCHEMA))
    shards_with_offsets = with_running_sums(shards, ["shard"], {"stop": "n_tokens"})
    manifest = shards_with_offsets.selectExpr(
        *shards.columns, "stop - n_tokens AS base"
    )
    manifest.write.parquet(files.join(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written folder, with one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base bigint").parquet(
        files.join(folder, "manifest")
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read token files into a DataFrame of ``doc_id, start, n_tokens, token_ids``.

    ``start`` is the global token offset across all shards. ``token_ids`` is an integer array or,
    if ``packed`` is true, a binary column of little-endian uint32 values.
    """
    manifest = read_manifest(spark, folder)
    shards = manifest.repartition(max(1, manifest.count()))
    read_partition = partial(
        _read_shards, folder=files.qualify_path(spark, folder), packed=packed
    )
    token_ids_field = "token_ids binary" if packed else "token_ids array<int>"
    return map_batches(
        shards,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, {token_ids_field}",
    )


def memmap_shard(stem: str, id_type: str) -> tuple[np.memmap, np.memmap]:
    """Memory-map a local shard's token ids and offsets.

    Document ``i`` is ``token_ids[offsets[i] : offsets[i + 1]]``.
    """
    return np.memmap(f"{stem}.bin", id_type, "r"), np.memmap(f"{stem}.idx", "<u8", "r")


def library_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder that tokenizes Arrow text arrays with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> pa.ListArray:
        token_ids, lengths = [], []
        for batch in batched(segments, 1024):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(token_ids, pa.int32())
        )

    return SegmentEncoder(definition, encode)


def _write_shard(
    batches: Batches, folder: str, encoder, end_id: int, id_type: str
) -> Iterator:
    slices = split_by_bytes(batches, "body", SLICE_BYTES)
    if (first_batch := next(slices, None)) is None:
        return
    shard = get_partition_file_stem()
    n_documents = 0
    n_tokens = 0
    stem = posixpath.join(folder, shard)
    with (
        creating(f"{stem}.bin") as token_file,
        creating(f"{stem}.idx") as offset_file,
        creating(f"{stem}.ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], slices):
            token_ids = encoder()(batch["body"])
            batch_ends = np.cumsum(token_ids.value_lengths().to_numpy())
            token_file.write(
                np.insert(
                    token_ids.flatten().to_numpy().astype(id_type), batch_ends, end_id
                )
            )
            end_offsets = n_tokens + batch_ends + np.arange(1, len(batch) + 1)
            offset_file.write(end_offsets.astype("<u8"))
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
    yield [[shard], [id_type], [n_documents], [n_tokens]]


def _read_shards(batches: Batches, folder: str, packed: bool) -> Iterator[list]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        stem = posixpath.join(folder, shard["shard"])
        id_type = np.dtype(shard["id_type"])
        with opened(f"{stem}.idx") as offset_file, opened(f"{stem}.ids") as doc_id_file:
            offsets = np.frombuffer(offset_file.read(), "<i8")
            doc_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(shard["n_documents"] - len(doc_ids), pa.int64())]
        )
        with opened(f"{stem}.bin") as token_file:
            expected_sizes = (
                shard["n_tokens"] * id_type.itemsize,
                shard["n_documents"] + 1,
            )
            if (token_file.size(), len(offsets)) != expected_sizes:
                raise OSError(f"The files of {stem} do not match the manifest.")
            start_row = 0
            while start_row < len(doc_ids):
                stop_row = np.searchsorted(
                    offsets[:-1], offsets[start_row] + _READ_BATCH_TOKENS
                )
                batch_offsets = offsets[start_row : stop_row + 1] - offsets[start_row]
                token_ids = np.frombuffer(
                    token_file.read_buffer(batch_offsets[-1] * id_type.itemsize),
                    id_type,
                )
                starts = shard["base"] + offsets[start_row:stop_row]
                yield [
                    doc_ids[start_row:stop_row],
                    starts,
                    np.diff(batch_offsets),
                    _build_token_id_array(token_ids, batch_offsets, packed),
                ]
                start_row = stop_row


def _build_token_id_array(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
