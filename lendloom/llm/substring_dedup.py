"""Deduplicate long word sequences across documents using relative Lempel-Ziv parsing.

A document's reference consists of all earlier documents, split into blocks and indexed by anchor
(see ``passages``). Each passage is factorized against every earlier block with the same anchor,
since no other block can contain one of its windows.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    build_output_schema,
    map_batches,
)
from lendloom.llm.corpus import DOCUMENT_KEY, document_sort_keys, text_bytes
from lendloom.llm.passages import Windows, WordUnit, find_repeated_spans, with_spans
from lendloom.llm.relative_lz import ReferenceIndex, find_copied_windows
from lendloom.llm.staging import staged

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, "
    "text string"
)


def deduplicate_substrings(
    documents: DataFrame, min_words: int = 50, max_group: int = 1024
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs in an earlier document.

    Documents are ordered by ``doc_id``, and repeats within a single document are kept. Words are
    compared verbatim, ignoring the whitespace between them, and always against the original input.
    The result is exact. ``max_group`` is an approximate limit on the number of documents per
    reference and does not affect the result.

    Returns ``doc_id, n_words, n_removed, spans, text`` for each input row. ``spans`` holds the
    maximal removed runs as half-open word ranges, and ``text`` holds the remaining words joined by
    single spaces. Other columns are ignored.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last, and ties are
    broken by text hash. Duplicate rows count as one document and get the same result. Empty input
    produces empty output.
    """
    windows = Windows(WordUnit, min_words, max(1, min_words // 4), False, max_group)
    rows = documents.select("doc_id", *document_sort_keys(), text_bytes().alias("body"))
    # Use explode rather than a literal. Spark would drop a constant start from the grouping keys
    # but not from the join keys, and then shuffle the texts separately for each.
    start = explode(array(lit(0).cast("bigint"))).alias("start")
    chunks = rows.select(*DOCUMENT_KEY, start, "body")
    spans = staged(find_repeated_spans(chunks, windows, _mark_copied_windows))
    rows_with_spans = with_spans(rows, spans).select("doc_id", "body", "spans")
    return map_batches(
        rows_with_spans,
        _remove_spans,
        build_output_schema(rows_with_spans, ["doc_id"], _RESULT_SCHEMA),
    )


def _mark_copied_windows(
    passages: pa.RecordBatch, group_starts: np.ndarray, windows: Windows
) -> np.ndarray:
    blocks = list(
        zip(passages["body"].to_pylist(), passages["lead"].to_numpy().tolist())
    )
    doc_keys = list(zip(*(passages[name].to_numpy().tolist() for name in DOCUMENT_KEY)))
    copied = np.zeros((len(blocks), windows.per_passage), bool)
    exact_match_rows = []
    for group_start, group_stop in pairwise([*group_starts, len(blocks)]):
        reference = ReferenceIndex()
        seen_blocks = set()
        unindexed_blocks = []
        for _, rows in groupby(range(group_start, group_stop), doc_keys.__getitem__):
            doc_blocks = {}
            for row in rows:
                if blocks[row] in seen_blocks:
                    exact_match_rows.append(row)
                elif (first_row := doc_blocks.setdefault(blocks[row], row)) != row:
                    copied[row] = copied[first_row]
                elif seen_blocks:
                    # Index blocks lazily, since most groups contain only exact duplicates.
                    while unindexed_blocks:
                        body, lead = unindexed_blocks.pop()
                        reference.add(body.split(), lead)
                    body, lead = blocks[row]
                    matches = reference.matches(body.split(), lead)
                    for start, stop in find_copied_windows(matches, windows.size):
                        copied[row, start:stop] = True
            seen_blocks.update(doc_blocks)
            unindexed_blocks.extend(doc_blocks)
    n_windows = WordUnit.lengths(passages["body"])[exact_match_rows] - windows.size + 1
    copied[exact_match_rows] = np.arange(windows.per_passage) < n_windows[:, None]
    return copied


def _remove_spans(batches: Batches) -> Iterator[list]:
    for batch in split_by_bytes(batches, "body", 1 << 22):
        results = []
        for body, spans in zip(batch["body"].to_pylist(), batch["spans"].to_pylist()):
            words, kept_words, cursor = body.split(), [], 0
            for span in spans:
                kept_words += words[cursor : span["start"]]
                cursor = span["stop"]
            kept_words += words[cursor:]
            text = b" ".join(kept_words).decode(errors="replace")
            results.append((len(words), len(words) - len(kept_words), spans, text))
        yield [batch["doc_id"], *map(list, zip(*results))]
