"""Test SimHash fingerprints, covering masks and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from lendloom.llm import queries
from lendloom.llm.components import EDGE_SCHEMA, connected_components
from lendloom.llm.simhash import (
    link_similar_fingerprints,
    build_covering_masks,
    fingerprint,
    cluster_by_simhash,
    drop_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    deduplicate_and_sort_documents,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    make_document(20, f"One more line.\n{LONG_TEXT}"),
    make_document(21, "ONE"),
]


def get_group_representatives() -> dict[tuple, tuple]:
    keys = deduplicate_and_sort_documents(ROWS)
    fingerprints = {i: brute_force.simhash(text) for i, (_, text) in enumerate(keys)}
    return {
        keys[i]: keys[root]
        for i, root in brute_force.find_hamming_components(fingerprints, 4).items()
    }


@pytest.mark.parametrize(
    "text", ["", "a", "A b\tc", "a b c d e", "É é\u00a0x y z", "a " * 70_000]
)
def test_fingerprint_matches_brute_force(text):
    assert fingerprint(text.encode(), 4) % 2**64 == brute_force.simhash(text)


def test_fingerprint_uses_every_shingle_of_long_text():
    text = "a " * 70_000 + "b " * 70_010
    assert fingerprint(text.encode(), 4) == fingerprint(b"b b b b", 4)


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    uncovered = bits.sum(axis=1)
    for mask in build_covering_masks(4):
        uncovered = uncovered[uncovered & np.uint64(mask % 2**64) != 0]
    assert len(uncovered) == 0


def test_split_bucket_masks_ignore_at_most_sixteen_bits():
    refined_masks = [
        refined
        for mask in build_covering_masks(4)
        for refined in build_covering_masks(4, mask)
    ]
    assert min((mask % 2**64).bit_count() for mask in refined_masks) >= 48


def test_splitting_oversized_buckets_preserves_connectivity(table):
    rng = random.Random(4)
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(400)
    }
    edges_df = link_similar_fingerprints(
        table(zip(fingerprints), "node bigint"), 4, max_bucket=8
    ).distinct()
    expected = brute_force.find_hamming_components(
        dict(zip(fingerprints, fingerprints)), 4
    )
    assert 1 < len(set(expected.values())) < 100
    assert (
        brute_force.find_connected_components(fingerprints, edges_df.collect())
        == expected
    )


def test_connected_components_merges_chains_across_partitions(table, many_partitions):
    nodes = random.Random(5).sample(range(-500, 500), 120)
    edges = [(src, dst) for i, (src, dst) in enumerate(zip(nodes, nodes[1:])) if i % 40]
    actual_df = connected_components(table([*edges, (600, 600)], EDGE_SCHEMA))
    expected = brute_force.find_connected_components(nodes, edges)
    assert dict(actual_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_clusters_edge_case_rows(corpus):
    representatives = get_group_representatives()
    assert representatives[ROWS[-2][:2]][0] == 5
    clustered_rows = cluster_by_simhash(corpus(ROWS)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], brute_force.simhash(row[1]), representatives[row[:2]][0])
        for row in ROWS
    )


def test_keeps_exactly_one_row_per_cluster(corpus):
    representatives = set(get_group_representatives().values())
    expected_df = corpus({row for row in ROWS if row[:2] in representatives})
    assert to_multiset(drop_near_duplicates(corpus(ROWS))) == to_multiset(expected_df)


def test_empty_input_returns_no_rows(corpus):
    assert cluster_by_simhash(corpus([])).collect() == []


def test_query_matches_brute_force_on_sample_documents(
    spark, tiny_folder, sample_texts
):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    components = brute_force.find_hamming_components(fingerprints, 4)
    expected = to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert to_multiset(queries.simhash_near_dedup(spark, tiny_folder)) == expected
