"""Deduplicate long byte strings using suffix arrays, keeping the first occurrence.

A suffix array over the full corpus would be eight times its size. Instead, only suffixes that start
at an anchor (see ``passages``) are sorted. Each anchor's suffixes are sorted within a single task,
once forward and once backward. Two windows around an anchor are equal if they fall in the same run
of both arrays, comparing only as many bytes as the windows extend on each side of the anchor.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lendloom.llm.batches import flatten_binary
from lendloom.llm.corpus import (
    DOCUMENT_KEY,
    select_with_row_struct,
    document_sort_keys,
    text_bytes,
)
from lendloom.llm.passages import ByteUnit, Windows, find_repeated_spans, with_spans
from lendloom.llm.staging import staged
from lendloom.llm.suffix_sort import SuffixSorter

# Longer documents are split into overlapping chunks to bound per-task memory.
CHUNK_BYTES = 1 << 18


def find_repeated_byte_spans(
    documents: DataFrame, min_bytes: int = 100, max_group: int = 1024
) -> DataFrame:
    """Return the spans that ``deduplicate_bytes`` removes, keyed by ``document_sort_keys``.

    ``max_group`` is an approximate limit on the number of suffixes sorted together and does not
    affect the result.
    """
    windows = Windows(ByteUnit, min_bytes, max(1, min_bytes // 3), True, max_group)
    bodies = documents.select(*document_sort_keys(), text_bytes().alias("body"))
    max_start = (length("body") - min_bytes).cast("bigint")
    starts = when(
        max_start >= 0, sequence(lit(0).cast("bigint"), max_start, lit(CHUNK_BYTES))
    )
    chunk = substring(
        "body", (col("start") + 1).cast("int"), CHUNK_BYTES + min_bytes - 1
    )
    chunks = bodies.withColumn("start", explode(starts)).withColumn("body", chunk)
    return staged(
        find_repeated_spans(
            chunks, windows, partial(_mark_repeated_windows, SuffixSorter())
        )
    )


def deduplicate_bytes(
    documents: DataFrame, min_bytes: int = 100, max_group: int = 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower offset in
    the same document. Occurrences may overlap, never cross document boundaries, and are matched
    against the original input. The result is exact.

    Returns ``doc_id, n_bytes, n_removed, spans, kept`` for each input row. ``spans`` holds the
    maximal removed runs as half-open byte ranges, and ``kept`` holds the remaining bytes. Other
    columns are ignored.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last, and ties are
    broken by text hash. Duplicate rows count as one document and get the same result. Empty input
    produces empty output.
    """
    rows = documents.select("doc_id", *document_sort_keys(), text_bytes().alias("body"))
    rows_with_spans = with_spans(
        rows, find_repeated_byte_spans(documents, min_bytes, max_group)
    )
    n_removed = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return rows_with_spans.select(
        "doc_id",
        length("body").cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        "spans",
        _text_outside_spans().cast("binary").alias("kept"),
    )


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return the documents with the spans found by ``deduplicate_bytes`` removed from ``text``.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. A document is
    dropped if the removal leaves it blank. ``n_chars``, if present, is updated for modified texts.
    All other columns, and null or empty texts, are unchanged.
    """
    rows = select_with_row_struct(documents, *document_sort_keys())
    rows_with_spans = with_spans(rows, find_repeated_byte_spans(documents, min_bytes))
    aligned_spans = transform(
        "spans",
        lambda span: struct(
            _align_to_char_boundary(span.start, 1).alias("start"),
            _align_to_char_boundary(span.stop, -1).alias("stop"),
        ),
    )
    deduplicated = (
        rows_with_spans.withColumn("body", col("row.text").cast("binary"))
        .withColumn(
            "spans", F.filter(aligned_spans, lambda span: span.start < span.stop)
        )
        .withColumn("text", when(size("spans") > 0, _text_outside_spans()))
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    output_rows = when(col("text").isNull(), array("row"))
    return deduplicated.select(
        inline(output_rows.when(col("text").rlike(r"\S"), array(updated_row)))
    )


def _mark_repeated_windows(
    sorter: SuffixSorter,
    passages: pa.RecordBatch,
    group_starts: np.ndarray,
    windows: Windows,
) -> np.ndarray:
    """Flag repeated windows, adding each distinct passage to its group's suffix arrays only once.

    Later duplicates of a passage are flagged as fully repeated without sorting.
    """
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(passages))
    )
    body_ids = passages["body"].dictionary_encode().indices.to_numpy()
    passage_keys = pd.DataFrame(
        {"body": group_ids << 32 | body_ids, "lead": passages["lead"].to_numpy()}
    )
    is_duplicate = passage_keys.duplicated().to_numpy()
    n_repeated = np.where(
        is_duplicate, ByteUnit.lengths(passages["body"]) - windows.size + 1, 0
    )
    repeated = np.arange(windows.per_passage) < n_repeated[:, None]

    # Skip sorting for groups with only one suffix left after deduplication.
    rows = np.flatnonzero(
        ~is_duplicate & (np.bincount(group_ids[~is_duplicate])[group_ids] > 1)
    )
    if len(rows):
        starts = np.flatnonzero(np.diff(group_ids[rows], prepend=-1))
        repeated[rows] = _mark_adjacent_suffix_matches(
            sorter, passages.take(rows), starts, windows
        )
    return repeated


def _mark_adjacent_suffix_matches(
    sorter: SuffixSorter,
    passages: pa.RecordBatch,
    group_starts: np.ndarray,
    windows: Windows,
) -> np.ndarray:
    text, offsets = flatten_binary(passages["body"])
    lead = passages["lead"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + lead
    tail = np.diff(offsets) - lead
    forward_array = sorter.sort(text, anchors, tail, group_starts)
    backward_array = sorter.sort(text[::-1], len(text) - anchors, lead, group_starts)

    repeated = np.zeros((len(lead), windows.per_passage), bool)
    for bytes_before in range(lead.max() + 1):
        bytes_after = windows.size - bytes_before
        rows = np.flatnonzero((lead >= bytes_before) & (tail >= bytes_after))
        window_keys = (
            backward_array.classes(bytes_before)[rows] << 32
            | forward_array.classes(bytes_after)[rows]
        )
        duplicate_rows = rows[pd.Index(window_keys).duplicated()]
        repeated[duplicate_rows, lead[duplicate_rows] - bytes_before] = True
    return repeated


def _text_outside_spans() -> Column:
    """Return the bytes of ``body`` not covered by any span, as a string column."""
    starts = array_prepend(col("spans.stop"), lit(0).cast("bigint"))
    stops = array_append(col("spans.start"), length("body").cast("bigint"))

    def slice_body(start: Column, stop: Column) -> Column:
        segment = substring("body", (start + 1).cast("int"), (stop - start).cast("int"))
        return segment.cast("string")

    return array_join(zip_with(starts, stops, slice_body), "")


def _align_to_char_boundary(offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``body`` in the direction of ``step``."""

    def is_continuation_byte(pos: Column) -> Column:
        byte = substring("body", (pos + 1).cast("int"), 1)
        return byte.between(lit(b"\x80"), lit(b"\xbf"))

    candidates = [offset + distance * step for distance in range(4)]
    return coalesce(
        *(when(~is_continuation_byte(pos), pos) for pos in candidates), offset
    )
