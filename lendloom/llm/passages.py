"""Group the passages of a corpus that may contain the same text window.

Every fixed-size window of units (bytes or words) has an anchor: its substring with the smallest
hash (Schleimer et al., "Winnowing", 2003). Equal windows have equal anchors, and adjacent windows
usually share an anchor; those that do form a passage. Only anchor hashes are counted across the
corpus. Text is extracted and grouped only for anchors that occur more than once, and a duplicate
detector then compares the actual text within each group. There are no false negatives.

Anchors far outnumber documents, so they are shuffled as arrays rather than rows. The corpus is
hash-partitioned into slots of bounded size, one per task, and each slot receives the list of its
anchors that occur more than once.

Oversized groups are salted into subgroups (the ``share`` column). The first occurrence of a window
in a subgroup is unresolved and goes through another pass with longer anchors; from the third pass
on, each window is its own anchor. Each pass divides a window's copy count by the subgroup size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise, repeat
from math import ceil, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    flatten_binary,
    map_batches,
    lengths_to_offsets,
    rebatch_by_group,
)
from lendloom.llm.corpus import DOCUMENT_KEY
from lendloom.llm.staging import stage_with_aggregate

# Text size per slot (partition). Smaller slots are used only to keep all cores busy.
MAX_SLOT_BYTES = 32 << 20
MIN_SLOT_BYTES = 256 << 10
# Number of anchors a task buffers before aggregating their counts.
ANCHOR_COUNT_BUFFER_SIZE = 1 << 19

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_POSITION_SCHEMA = "rank bigint, tie bigint, start bigint"
_GROUP_KEY = ("anchor", "share")
_ANCHOR_COUNT_COLUMNS = ("anchor", "owner", "count")
_SHARED_ANCHOR_COLUMNS = ("anchor", "shares")
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Bounds memory use: a detector stores a flag for every window of every passage in its batch.
_MAX_WINDOW = 1 << 16

# Runs of windows as three arrays: passage row index, start window and exclusive stop window.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Takes complete groups of passages in corpus order and each group's start row. A passage has its
# document's ``rank`` and ``tie``, its ``body``, and ``lead``, the anchor's offset in units.
# Returns a boolean matrix marking the windows of each passage that duplicate earlier ones.
DuplicateDetector = Callable[[pa.RecordBatch, np.ndarray, "Windows"], np.ndarray]


class ByteUnit:
    """Text as a sequence of bytes."""

    slice_bytes = 1 << 16

    @staticmethod
    def symbols(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one integer per unit, and the offsets of the bodies in it."""
        return flatten_binary(bodies)

    @staticmethod
    def lengths(passages: pa.Array) -> np.ndarray:
        """Return the number of units in each passage produced by ``cut``."""
        return pc.binary_length(passages).to_numpy()

    @staticmethod
    def cut(body: bytes, starts: list[int], stops: list[int]) -> list[bytes]:
        """Extract the given ranges of units from a body."""
        return [body[start:stop] for start, stop in zip(starts, stops)]


class WordUnit:
    """Text as a sequence of words, with the same interface as ``ByteUnit``."""

    slice_bytes = 1 << 19

    @staticmethod
    def symbols(bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, body.split()), np.uint64)
            for body in bodies.to_pylist()
        ]
        return np.concatenate(word_hashes), lengths_to_offsets(
            [len(hashes) for hashes in word_hashes]
        )

    @staticmethod
    def lengths(passages: pa.Array) -> np.ndarray:
        return pc.count_substring(passages, " ").to_numpy() + 1

    @staticmethod
    def cut(body: bytes, starts: list[int], stops: list[int]) -> list[bytes]:
        words = body.split()
        return [b" ".join(words[start:stop]) for start, stop in zip(starts, stops)]


@dataclass(frozen=True)
class Windows:
    """Matching and partitioning settings for the duplicate window search.

    A match is ``size`` equal units. ``within_documents`` enables matches within one document.
    ``anchor`` (a length in units) and ``max_group`` affect performance but never the result.
    """

    unit: type[ByteUnit] | type[WordUnit]
    size: int
    anchor: int
    within_documents: bool
    max_group: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.size or self.max_group < 2:
            raise ValueError(
                "An anchor must fit into a window, and a group must hold two."
            )
        if self.size > _MAX_WINDOW:
            raise ValueError(
                f"The shortest repeat to look for may be {_MAX_WINDOW} units at most."
            )

    @property
    def per_passage(self) -> int:
        """The maximum number of windows that can share one anchor."""
        return self.size - self.anchor + 1

    def anchor_lengths(self) -> Iterator[int]:
        """Return each pass's anchor length. The second keeps most unresolved windows grouped."""
        return chain(
            [self.anchor, self.size - self.per_passage // 4], repeat(self.size)
        )


def find_repeated_spans(
    chunks: DataFrame, windows: Windows, judge: DuplicateDetector
) -> DataFrame:
    """Return the maximal ranges covered by duplicate windows as ``spans`` by ``rank`` and ``tie``.

    ``chunks`` holds the corpus as ``(rank, tie, start, body)``, where ``start`` is the body's
    offset in its document. Each window must lie within one chunk. Spans are sorted and half-open.
    """
    span_dfs = []
    for seed, anchor in enumerate(windows.anchor_lengths()):
        candidates_df = _group_candidate_passages(chunks, windows, anchor, seed)
        detect = partial(_detect_group_duplicates, windows=windows, judge=judge)
        results_df = map_batches(
            candidates_df, detect, f"{_POSITION_SCHEMA}, stop bigint, body binary"
        )
        results_df, n_unresolved = stage_with_aggregate(results_df, count("body"))
        span_dfs.append(results_df.where("body IS NULL").drop("body"))
        if not n_unresolved:
            return _merged(reduce(DataFrame.union, span_dfs))
        chunks = results_df.where("body IS NOT NULL").drop("stop")


def with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Join ``find_repeated_spans`` output to rows that have the ``document_sort_keys`` columns.

    Spans grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    joined_df = df.join(spans.hint("shuffle_hash"), list(DOCUMENT_KEY), "left")
    return joined_df.withColumn("spans", coalesce("spans", array()))


def find_anchors(
    symbols: np.ndarray, offsets: np.ndarray, size: int, anchor: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's anchor hash, body index, start offset, length and anchor offset."""
    if len(symbols) < size:
        return (np.empty(0, np.int64),) * 5
    hashes = _hash_windows(symbols, anchor, seed)
    # Pack the position into the low bits so each minimum carries its index and the leftmost wins ties.
    minimizers = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(size - anchor + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    eligible_bodies = np.flatnonzero(np.diff(offsets) >= size)
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[eligible_bodies]] = is_boundary[
        offsets[eligible_bodies + 1] - size + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    body_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + size <= offsets[body_indices + 1]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    body_indices = body_indices[in_bounds]
    anchor_starts = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    lengths = stops - starts + size - 1
    return (
        hashes[anchor_starts].view(np.int64),
        body_indices,
        starts - offsets[body_indices],
        lengths,
        anchor_starts - starts,
    )


def _group_candidate_passages(
    chunks: DataFrame, windows: Windows, anchor: int, seed: int
) -> DataFrame:
    """Return the passages with a non-unique anchor, sorted into groups of bounded size."""
    slots = _estimate_slot_count(chunks)
    # Anchors are needed twice, and are cheaper to recompute than to persist.
    find = partial(
        _find_batch_anchors,
        unit=windows.unit,
        size=windows.size,
        anchor=anchor,
        seed=seed,
    )

    # Candidates are the items that can duplicate each other. If they are documents, each is counted
    # separately and keeps all its passages in one subgroup. Otherwise a count per slot is enough.
    candidate_key = _POSITION_KEY if windows.within_documents else DOCUMENT_KEY
    slot = pmod(xxhash64(*candidate_key), lit(slots))
    owner = slot if windows.within_documents else xxhash64(*candidate_key)
    anchor_counts_df = map_batches(
        chunks.select(owner.alias("owner"), "body"),
        partial(_count_anchors, find=find, slots=slots),
        _build_packed_schema(_ANCHOR_COUNT_COLUMNS),
    )
    shared_anchors_df = map_batches(
        anchor_counts_df.repartitionById(slots, "slot"),
        partial(_route_shared_anchors, windows=windows, slots=slots),
        _build_packed_schema(_SHARED_ANCHOR_COLUMNS),
    )
    partitioned_df = (
        chunks.withColumn("slot", slot.cast("int"))
        .unionByName(shared_anchors_df, allowMissingColumns=True)
        .repartitionById(slots, "slot")
        .sortWithinPartitions(isnull("anchor"))
    )
    passages_df = map_batches(
        partitioned_df,
        partial(_extract_passages, find=find, unit=windows.unit),
        f"anchor bigint, {_POSITION_SCHEMA}, lead int, shares int, body binary",
    )
    salt = when(
        col("shares") > 1, pmod(xxhash64(lit(seed), *candidate_key), "shares") + 1
    )
    salted_df = passages_df.withColumn("share", salt.otherwise(0)).drop("shares")
    return salted_df.repartition(slots, *_GROUP_KEY).sortWithinPartitions(
        *_GROUP_KEY, *_POSITION_KEY
    )


def _estimate_slot_count(chunks: DataFrame) -> int:
    total_bytes = chunks.agg(F.sum(F.length("body"))).first()[0] or 1
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total_bytes / MAX_SLOT_BYTES),
        min(cores, ceil(total_bytes / MIN_SLOT_BYTES)),
    )


def _find_batch_anchors(
    batch: pa.RecordBatch, unit, size: int, anchor: int, seed: int
) -> np.ndarray:
    """Run ``find_anchors`` on a batch of chunks, in slices that fit the CPU cache."""
    results, row_offset = [], 0
    for batch_slice in split_by_bytes([batch], "body", unit.slice_bytes):
        columns = np.stack(
            find_anchors(*unit.symbols(batch_slice["body"]), size, anchor, seed)
        )
        columns[1] += row_offset
        results.append(columns)
        row_offset += len(batch_slice)
    return np.hstack(results)


def _count_anchors(batches: Batches, find: Callable, slots: int) -> Iterator[list]:
    """Count passages by anchor and owner, and partition the counts by anchor."""

    def build_initial_counts(batch: pa.RecordBatch) -> np.ndarray:
        anchors, rows, *_ = find(batch)
        return np.stack([anchors, batch["owner"].to_numpy()[rows], np.ones_like(rows)])

    for counts in map(
        _sum_anchor_counts,
        _buffer_anchor_counts(
            map(build_initial_counts, split_by_bytes(batches, "body", 1 << 20))
        ),
    ):
        yield _pack_by_slot(counts[0] % slots, counts)


def _route_shared_anchors(
    batches: Batches, windows: Windows, slots: int
) -> Iterator[list]:
    """Route each anchor with multiple candidates, and its subgroup count, to the slots holding it."""
    totals = np.empty((len(_ANCHOR_COUNT_COLUMNS), 0), np.int64)
    for partial_counts in _buffer_anchor_counts(
        _unpack_columns(batch, _ANCHOR_COUNT_COLUMNS) for batch in batches
    ):
        totals = _sum_anchor_counts(np.hstack([totals, partial_counts]))
    anchors, owners, counts = totals
    anchor_codes, _ = pd.factorize(anchors)
    n_passages = np.bincount(anchor_codes, counts)
    n_candidates = n_passages if windows.within_documents else np.bincount(anchor_codes)
    # A subgroup must hold several candidates for the passes to terminate.
    n_subgroups = np.minimum(
        n_passages / windows.max_group, n_candidates / max(2, isqrt(windows.max_group))
    )
    n_subgroups = np.ceil(n_subgroups).astype(np.int64)
    is_shared = n_candidates[anchor_codes] > 1
    yield _pack_by_slot(
        owners[is_shared] % slots,
        [anchors[is_shared], n_subgroups[anchor_codes[is_shared]]],
    )


def _extract_passages(batches: Batches, find: Callable, unit) -> Iterator[list]:
    """Extract the passages with a shared anchor, skipping duplicate chunks.

    A slot's shared anchors must arrive before its chunks.
    """
    anchor_arrays = []
    shared_index = None
    seen = set()
    for batch in batches:
        n_anchor_rows = len(batch) - batch["anchor"].null_count
        if n_anchor_rows:
            anchor_arrays.append(
                _unpack_columns(batch.slice(0, n_anchor_rows), _SHARED_ANCHOR_COLUMNS)
            )
        if not anchor_arrays:
            continue
        for chunks in split_by_bytes(
            [_deduplicate_chunks(batch.slice(n_anchor_rows), seen)], "body", 1 << 20
        ):
            if shared_index is None:
                anchors, n_subgroups = np.hstack(anchor_arrays)
                anchors, unique_indices = np.unique(anchors, return_index=True)
                shared_index = pd.Index(anchors)
                n_subgroups = n_subgroups[unique_indices]
            chunk_anchors = find(chunks)
            indexer = shared_index.get_indexer(chunk_anchors[0])
            anchors, rows, offsets, lengths, lead = chunk_anchors[:, indexer >= 0]
            starts, stops = offsets.tolist(), (offsets + lengths).tolist()
            matched_rows, counts = np.unique(rows, return_counts=True)
            bodies = chunks["body"].take(matched_rows).to_pylist()
            passages = [
                passage
                for body, (low, high) in zip(
                    bodies, pairwise(lengths_to_offsets(counts))
                )
                for passage in unit.cut(body, starts[low:high], stops[low:high])
            ]
            rank, tie, start = (chunks[name].to_numpy()[rows] for name in _POSITION_KEY)
            yield [
                anchors,
                rank,
                tie,
                start + offsets,
                lead,
                n_subgroups[indexer[indexer >= 0]],
                passages,
            ]


def _deduplicate_chunks(chunks: pa.RecordBatch, seen: set[tuple]) -> pa.RecordBatch:
    """Drop chunks whose position key is already in ``seen``, and add the new keys to it."""
    is_new = np.zeros(len(chunks), bool)
    for row, key in enumerate(
        zip(*(chunks[name].to_numpy().tolist() for name in _POSITION_KEY))
    ):
        is_new[row] = key not in seen
        seen.add(key)
    return chunks if is_new.all() else chunks.filter(is_new)


def _buffer_anchor_counts(count_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive count arrays until they hold ``ANCHOR_COUNT_BUFFER_SIZE`` entries."""
    buffer, size = [], 0
    for counts in count_arrays:
        buffer.append(counts)
        size += counts.shape[1]
        if size >= ANCHOR_COUNT_BUFFER_SIZE:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _sum_anchor_counts(tally: np.ndarray) -> np.ndarray:
    """Sum counts by anchor and owner. Sorting by their XOR makes equal pairs adjacent."""
    anchors, owners, counts = tally.take(np.argsort(tally[0] ^ tally[1]), axis=1)
    key_changed = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(np.append(True, key_changed))
    return np.stack([anchors[starts], owners[starts], np.add.reduceat(counts, starts)])


def _build_packed_schema(names: Iterable[str]) -> str:
    return ", ".join(["slot int", *(f"{name} array<bigint>" for name in names)])


def _pack_by_slot(slots: np.ndarray, columns: Iterable[np.ndarray]) -> list:
    """Return one row per slot, collecting its values from each column into an array."""
    order = np.argsort(slots)
    unique_slots, sizes = np.unique(slots, return_counts=True)
    offsets = lengths_to_offsets(sizes).astype(np.int32)
    return [
        unique_slots,
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]


def _unpack_columns(batch: pa.RecordBatch, names: Iterable[str]) -> np.ndarray:
    return np.stack([batch[name].flatten().to_numpy() for name in names])


def _detect_group_duplicates(
    batches: Batches, windows: Windows, judge: DuplicateDetector
) -> Iterator[list]:
    """Yield duplicate spans, which have a null body, and unresolved chunks for the next pass."""
    for batch, group_starts in rebatch_by_group(batches, _GROUP_KEY):
        is_duplicate = judge(batch, group_starts, windows)
        n_windows = windows.unit.lengths(batch["body"]) - windows.size + 1
        n_salted_windows = np.where(batch["share"].to_numpy() > 0, n_windows, 0)
        is_unresolved = (
            np.arange(is_duplicate.shape[1]) < n_salted_windows[:, None]
        ) & ~is_duplicate
        for mask in (is_duplicate, is_unresolved):
            rows, run_starts, run_stops = _mask_to_runs(mask)
            span_stops = run_stops + windows.size - 1
            bodies = pa.nulls(len(rows))
            if mask is is_unresolved:
                slices = zip(
                    batch["body"].take(rows).to_pylist(),
                    run_starts.tolist(),
                    span_stops.tolist(),
                )
                bodies = [
                    windows.unit.cut(body, [low], [high])[0]
                    for body, low, high in slices
                ]
            rank, tie, start = (batch[name].to_numpy()[rows] for name in _POSITION_KEY)
            yield [rank, tie, start + run_starts, start + span_stops, bodies]


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans.withColumn("apart", col("start") > previous_max_stop)
        .withColumn("run", count_if("apart").over(document_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
    )
    return merged_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _mask_to_runs(mask: np.ndarray) -> Runs:
    rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return rows[::2], edges[::2], edges[1::2]


def _hash_windows(symbols: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every window of ``length`` symbols to 64 bits by combining two shorter windows' hashes."""
    multipliers = iter(
        np.random.default_rng(seed).integers(2**64, size=64, dtype=np.uint64) | 1
    )
    hashes = symbols.astype(np.uint64)
    for step in _doubling_steps(length):
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes = combined
    hashes ^= hashes >> 32
    hashes *= next(multipliers)
    return hashes


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``length``, at most doubling it each time."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        covered += step
        yield step
