"""Test suffix sorting against ``sorted``, and suffix-array deduplication against brute force."""

import random
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import queries, suffix_dedup
from lendloom.llm.batches import map_batches
from lendloom.llm.passages import ByteUnit, Windows, find_anchors
from lendloom.llm.suffix_dedup import (
    CHUNK_BYTES,
    deduplicate_bytes,
    remove_repeated_bytes,
)
from lendloom.llm.suffix_sort import SuffixSorter
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    deduplicate_and_sort_documents,
    generate_text,
)


def sort_all_suffixes(sorter: SuffixSorter, text: bytes, group_starts=(0,)):
    starts = np.arange(len(text))
    data = np.frombuffer(text, np.uint8)
    return sorter.sort(data, starts, len(text) - starts, np.array(group_starts))


def kept_bytes(text: str | None, mask: list[bool]) -> bytes:
    return bytes(
        byte
        for byte, is_duplicate in zip((text or "").encode(), mask)
        if not is_duplicate
    )


def assert_matches_brute_force(result_df, rows, size):
    keys = deduplicate_and_sort_documents(rows)
    masks = dict(
        zip(
            keys,
            brute_force.compute_duplicate_byte_mask((text for _, text in keys), size),
        )
    )
    assert to_multiset(
        (*row[:3], tuple(row.spans), bytes(row.kept)) for row in result_df.collect()
    ) == to_multiset(
        (
            row[0],
            len(mask),
            sum(mask),
            tuple(brute_force.mask_to_spans(mask)),
            kept_bytes(row[1], mask),
        )
        for row, mask in ((row, masks[row[:2]]) for row in rows)
    )


@settings(deadline=None, database=None)
@given(
    st.text("ab\0", min_size=1, max_size=60).map(str.encode),
    st.sets(st.integers(0, 59)),
)
def test_builds_suffix_and_lcp_arrays_per_group(text, boundaries):
    group_starts = sorted(
        {0} | {boundary for boundary in boundaries if boundary < len(text)}
    )
    actual = sort_all_suffixes(SuffixSorter(), text, group_starts)
    for start, stop in pairwise([*group_starts, len(text)]):
        order = sorted(range(start, stop), key=lambda i: text[i:])
        lcp_lengths = [
            len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(order)
        ]
        assert actual.order[start:stop].tolist() == order
        assert actual.common[start:stop].tolist() == [-1, *lcp_lengths]


def test_sort_detects_hash_collisions_and_retries():
    weak_hash_sorter = SuffixSorter(modulus=251)
    for seed in range(20):
        text = bytes(random.Random(seed).choices(b"ab", k=80))
        order = sort_all_suffixes(weak_hash_sorter, text).order
        assert order.tolist() == sorted(range(80), key=lambda i: text[i:])
    assert weak_hash_sorter.collisions > 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1), st.integers(1, 9)
)
def test_each_window_belongs_to_one_passage_and_equal_windows_share_an_anchor(
    texts, anchor_size
):
    offsets = np.cumsum([0, *map(len, texts)])
    passages = find_anchors(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 9, anchor_size, seed=0
    )
    seen, anchors = [], {}
    for anchor_hash, text_index, passage_start, length, anchor_offset in zip(*passages):
        for start in range(passage_start, passage_start + length - 8):
            seen.append((text_index, start))
            anchor = (anchor_hash, passage_start + anchor_offset - start)
            assert (
                anchors.setdefault(texts[text_index][start : start + 9], anchor)
                == anchor
            )
    assert seen == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 8)
    ]


def test_handles_edge_case_rows_and_duplicate_spanning_chunk_boundary(corpus):
    boundary_text = LONG_TEXT.encode()[CHUNK_BYTES - 70 : CHUNK_BYTES + 70].decode(
        errors="ignore"
    )
    digits = "".join(random.Random(1).choices("0123456789", k=100))
    extra_texts = [boundary_text, f"<{digits}>", f"[{digits}]", f"({digits[1:]})"]
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(*doc) for doc in enumerate(extra_texts, start=20)
    ]
    assert_matches_brute_force(deduplicate_bytes(corpus(rows)), rows, 100)


def test_splits_hot_anchors_without_missing_duplicates(corpus):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(100)]
    rows = [make_document(*doc) for doc in enumerate(texts + [texts[7]] * 50)]
    assert_matches_brute_force(
        deduplicate_bytes(corpus(rows), 13, max_group=16), rows, 13
    )


def test_anchors_are_shuffled_as_arrays_and_partition_count_scales_with_corpus_size(
    corpus, monkeypatch
):
    outputs = []

    def map_batches_spy(df, batch_fn, schema):
        outputs.append(map_batches(df, batch_fn, schema))
        return outputs[-1]

    monkeypatch.setattr("lendloom.llm.passages.map_batches", map_batches_spy)
    monkeypatch.setattr("lendloom.llm.passages.MAX_SLOT_BYTES", 40_000, raising=False)
    texts = [random.Random(seed).randbytes(2000).hex() for seed in range(40)]
    rows = [make_document(i, text + texts[i - 1][:500]) for i, text in enumerate(texts)]
    rows += rows[:3]
    assert_matches_brute_force(deduplicate_bytes(corpus(rows)), rows, 100)
    anchor_counts_df, *_, duplicates_df = outputs
    assert anchor_counts_df.count() <= 5 * anchor_counts_df.rdd.getNumPartitions()
    assert duplicates_df.rdd.getNumPartitions() == 5


def test_duplicate_passages_are_sorted_once():
    suffix_counts = []

    class SuffixSorterSpy(SuffixSorter):
        def sort(self, text, starts, *args):
            suffix_counts.append(len(starts))
            return super().sort(text, starts, *args)

    batch = pa.record_batch({"body": [b"xabcy", b"xabcz"] * 50, "lead": [1] * 100})
    windows = Windows(ByteUnit, 4, 3, True, 1024)
    duplicate_mask = suffix_dedup._mark_repeated_windows(
        SuffixSorterSpy(), batch, np.array([0]), windows
    )
    assert (
        duplicate_mask.tolist() == [[False, False], [True, False]] + [[True, True]] * 98
    )
    assert suffix_counts == [2, 2]


def test_byte_removal_preserves_utf8_characters_and_all_columns(corpus):
    shared_text = generate_text(9, 30)
    texts = [f"ä{shared_text}é", f"xŤ{shared_text}èy", f"{shared_text} ", None, ""]
    expected = [
        make_document(0, texts[0]),
        make_document(1, "xŤèy"),
        make_document(3, None),
        make_document(4, ""),
    ]
    deduplicated_df = remove_repeated_bytes(
        corpus([make_document(*doc) for doc in enumerate(texts)])
    )
    assert deduplicated_df.dtypes == corpus([]).dtypes
    assert to_multiset(deduplicated_df) == to_multiset(corpus(expected))


def test_empty_input_returns_no_rows(corpus):
    assert deduplicate_bytes(corpus([])).collect() == []


def test_query_matches_brute_force_on_sample_documents(
    spark, tiny_folder, sample_texts
):
    masks = brute_force.compute_duplicate_byte_mask(sample_texts.values(), 100)
    retained_bytes = map(kept_bytes, sample_texts.values(), masks)
    assert any(map(any, masks))
    assert to_multiset(queries.suffix_array_dedup(spark, tiny_folder)) == to_multiset(
        (
            doc_id,
            len(mask),
            sum(mask),
            len(brute_force.mask_to_spans(mask)),
            sha256(content).hexdigest(),
        )
        for doc_id, mask, content in zip(sample_texts, masks, retained_bytes)
    )
