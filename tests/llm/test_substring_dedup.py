"""Test relative Lempel-Ziv parsing and substring deduplication against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import queries, queries_sql
from lendloom.llm.relative_lz import (
    ReferenceIndex,
    find_copied_windows,
    factorize_greedily,
)
from lendloom.llm.substring_dedup import deduplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    SHARED_PASSAGE,
    to_multiset,
    make_document,
    deduplicate_and_sort_documents,
)
from tests.support import assert_same_table, run_sql

blocks = st.tuples(st.text("ab", max_size=14), st.integers(0, 3))


def find_reference_matches(references, target, anchor_offset=0):
    index = ReferenceIndex()
    for block in references:
        index.add(*block)
    return index.matches(target, anchor_offset)


def assert_matches_brute_force(result_df, rows, size):
    keys = deduplicate_and_sort_documents(rows)
    expected = {}
    for key, mask in zip(
        keys, brute_force.compute_duplicate_word_mask((text for _, text in keys), size)
    ):
        retained_text = " ".join(
            word
            for word, is_duplicate in zip(brute_force.words_of(key[1]), mask)
            if not is_duplicate
        )
        expected[key] = (
            key[0],
            len(mask),
            sum(mask),
            tuple(brute_force.mask_to_spans(mask)),
            retained_text,
        )
    actual = to_multiset(
        (*row[:3], tuple(row.spans), row.text) for row in result_df.collect()
    )
    assert actual == to_multiset(expected[row[:2]] for row in rows)


def test_finds_window_spanning_greedy_factor_boundary():
    matches = find_reference_matches([("abc...", 0), (".bcde.", 0)], "abcdef")
    assert factorize_greedily(matches) == [(0, 3), (3, 5)]
    assert list(find_copied_windows(matches, 4)) == [(1, 2)]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(blocks, max_size=8), blocks, st.integers(1, 6))
def test_copied_windows_match_brute_force(references, target, size):
    def get_windows(words, anchor_offset):
        return [
            (i - anchor_offset, words[i : i + size])
            for i in range(len(words) - size + 1)
        ]

    reference_windows = {
        window for block in references for window in get_windows(*block)
    }
    ranges = find_copied_windows(find_reference_matches(references, *target), size)
    actual = sorted(i for start, stop in ranges for i in range(start, stop))
    assert actual == [
        i
        for i, window in enumerate(get_windows(*target))
        if window in reference_windows
    ]


def test_handles_edge_case_rows_and_matches_near_minimum_length(corpus):
    words = SHARED_PASSAGE.split()
    extra_texts = [
        "\t\n".join(words[:50]),
        " ".join(words[:49]),
        SHARED_PASSAGE.upper(),
        "echo " * 55,
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(*doc) for doc in enumerate(extra_texts, start=20)
    ]
    assert_matches_brute_force(deduplicate_substrings(corpus(rows)), rows, 50)


def test_splits_hot_anchors_without_missing_duplicates(corpus):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "bb"], k=rng.randrange(70))) for _ in range(100)
    ]
    rows = [
        make_document(*doc)
        for doc in enumerate(texts + [texts[5]] * 50 + ["a " * 400] * 2)
    ]
    assert_matches_brute_force(
        deduplicate_substrings(corpus(rows), 12, max_group=16), rows, 12
    )


def test_empty_input_returns_no_rows(corpus):
    assert deduplicate_substrings(corpus([])).collect() == []


def test_query_matches_reference_sql(spark, tiny_folder):
    expected = run_sql(tiny_folder, queries_sql.SUBSTRING_DEDUP)
    assert any(expected["n_removed"].to_pylist())
    assert_same_table(queries.substring_dedup(spark, tiny_folder), expected)
