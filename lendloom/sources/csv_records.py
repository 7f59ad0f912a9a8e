"""Parallel reader for CSV files with multiline quoted fields. Large files are split across tasks.

A line with an odd number of quotes opens or closes a multiline record. Each task groups its lines
into blocks and counts such lines per block. The running count over a file's earlier blocks shows
whether a block starts mid-record and therefore continues the previous block. Blocks are
materialized and shuffled once, in compressed form.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from lendloom.functions import csv_text
from lendloom.functions.sql import (
    alias_expressions,
    array,
    literal,
    quote,
    string_array,
)
from lendloom.operators.frames import aggregate, with_columns
from lendloom.runtime import create_scratch_folder
from lendloom.sources import files

BLOCK_BYTES = 512 << 10
# Blocks are sorted and decompressed in memory, so each input split fans out to several tasks.
_TASKS_PER_SPLIT = 4
# Small row groups cap the batch size: Spark reads thousands of rows at once, but at most one group.
_BLOCK_STORAGE = {"compression": "none", "parquet.block.size": 8 << 20}

_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str], check_headers: bool
) -> DataFrame:
    """Read the records after each file's header as string ``columns``, in file order.

    Quotes must be balanced. Malformed quoting or a wrong field count fails the job regardless of
    which columns are selected. If ``check_headers`` is set, so does a header mismatch.
    """
    records = _split_records(spark, path)
    _, *partition_columns = records.schema["file"].dataType.names
    names = [name for name in columns if name not in partition_columns]
    expected_header = string_array(name.lower() for name in names)

    def error_expr(reason: str) -> str:
        return f"raise_error(concat(file._path, ': {reason}: ', left(record, 1000)))"

    validation_expr = f"""CASE
        WHEN fields IS NULL THEN {error_expr("unescaped quote")}
        WHEN is_header AND {check_headers} AND transform(fields, it -> lower(it)) != {expected_header}
        THEN {error_expr("the header does not conform to that of the other files")}
        WHEN size(fields) != {len(names)} THEN {error_expr(f"MALFORMED, not {len(names)} fields")}
        WHEN NOT is_header THEN array(fields)
    END"""
    # Spark never prunes a generator, so even a row count triggers validation.
    rows = with_columns(records, {"fields": _fields("record", len(names))}).selectExpr(
        "file", f"explode({validation_expr}) AS fields"
    )
    field_exprs = {name: f"fields[{i}]" for i, name in enumerate(names)}
    return rows.selectExpr(
        alias_expressions(
            field_exprs | {name: f"file.{quote(name)}" for name in partition_columns}
        )
    )


def _split_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty ``record`` with its ``file`` and an ``is_header`` flag."""
    line_sep = _detect_line_separator(spark, path)
    text_df = spark.read.text(path, lineSep=line_sep)
    # Materialize the blocks, since a second scan could produce different splits and line IDs.
    blocks = _compress_line_blocks(text_df, line_sep)
    blocks_path = files.join(create_scratch_folder(spark), "blocks")
    blocks.write.options(**_BLOCK_STORAGE).parquet(blocks_path)
    blocks = spark.read.schema(blocks.schema).parquet(blocks_path)

    # A run is a group of consecutive blocks that starts and ends on a record boundary.
    window = "OVER (PARTITION BY file ORDER BY split, line_id ROWS UNBOUNDED PRECEDING)"
    block_runs = with_columns(
        blocks, {"starts_run": f"(sum(odd) {window} - odd) % 2 = 0"}
    ).selectExpr(
        "line_id",
        f"count_if(starts_run) {window} AS run",
        f"has_text AND count_if(has_text) {window} = 1 AS has_header",
    )
    num_partitions = _TASKS_PER_SPLIT * text_df.rdd.getNumPartitions()
    runs = aggregate(
        blocks.join(block_runs.hint("broadcast"), "line_id").repartitionByRange(
            num_partitions, "file", "run"
        ),
        ["file", "run"],
        {
            "blocks": "sort_array(collect_list(struct(split, line_id, text)))",
            "has_header": "bool_or(has_header)",
        },
    )

    @udf(returnType="binary", useArrow=False)
    def decompress_blocks(compressed: Sequence[bytes]) -> bytes:
        streams = (
            pa.input_stream(pa.py_buffer(block), compression="zstd")
            for block in compressed
        )
        return line_sep.encode().join(stream.read() for stream in streams)

    # This also splits on other line separators, such as the CR in CRLF.
    split_expr = f"posexplode(regexp_extract_all(string(text), {literal(_RECORD)}, 0)) AS (place, record)"
    return (
        runs.sortWithinPartitions("file", "run")
        .withColumn("text", decompress_blocks("blocks.text"))
        .selectExpr("file", "has_header", split_expr)
        .selectExpr("file", "record", "has_header AND place = 0 AS is_header")
    )


def _compress_line_blocks(text_df: DataFrame, line_sep: str) -> DataFrame:
    """Compress a split's consecutive lines into ``text`` blocks keyed by the first ``line_id``."""
    file_fields = ["_metadata.file_path AS _path", *map(quote, text_df.columns[1:])]
    lines = text_df.selectExpr(
        f"struct({', '.join(file_fields)}) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_id",
        f"{csv_text.quote_parity('value')} AS odd",
        "binary(value) AS text",
    )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            path_ids = batch["file"].field("_path").dictionary_encode().indices
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BLOCK_BYTES
            )
            keys = np.stack([path_ids.to_numpy(), batch["split"].to_numpy(), block_ids])
            starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
            # A record that spans a block boundary ends at the next line with an odd quote count.
            parity = batch["odd"].to_numpy()
            ends = np.append(np.flatnonzero(parity) + 1, len(batch))
            offsets = np.union1d(
                [*starts, len(batch)], ends[np.searchsorted(ends, starts, "right")]
            )
            grouped = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["text"])
            columns = {
                name: batch[name].take(offsets[:-1])
                for name in ("file", "split", "line_id")
            }
            columns["odd"] = np.add.reduceat(parity, offsets[:-1], dtype=np.int32)
            blocks = pc.binary_join(
                grouped, pa.scalar(line_sep, batch["text"].type)
            ).to_pylist()
            compressed = [pa.compress(block, "zstd", asbytes=True) for block in blocks]
            columns["text"] = pa.array(compressed, batch["text"].type)
            columns["has_text"] = [bool(block.strip(b"\r\n")) for block in blocks]
            yield pa.record_batch(columns)

    return lines.mapInArrow(
        build_blocks, with_columns(lines, {"has_text": "true"}).schema
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the separator (CR or LF) to split the files on. Both yield the same records."""
    sample = files.read_first_bytes(
        spark, min(spark.read.text(path).inputFiles()), 1 << 16
    )
    is_compressed = b"\0" in sample
    return (
        "\r"
        if not is_compressed and re.match(_RECORD.encode() + rb"\r[^\n]", sample)
        else "\n"
    )


def _fields(record: str, width: int) -> str:
    """Build a SQL expression that splits a record into fields.

    As in Spark's reader, a single-line record may contain quotes in unquoted fields.
    """
    names = [f"f{i}" for i in range(width)]
    schema = literal(", ".join(f"{name} string" for name in names))
    options = """map('escape', '"', 'mode', 'FAILFAST', 'unescapedQuoteHandling', 'RAISE_ERROR')"""
    field_array = array(f"it.{name}" for name in names)
    lenient_expr = f"transform(array(from_csv({record}, {schema}, {options})), it -> {field_array})[0]"
    # from_csv uses U+FFFF as its line separator.
    is_multiline = f"{record} RLIKE {literal(r'[\r\n\uffff]')}"
    return f"coalesce({csv_text.split_fields(record)}, if({is_multiline}, NULL, {lenient_expr}))"
