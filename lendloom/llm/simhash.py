"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Similar fingerprints are found with covering locality-sensitive hashing (Pagh, "Locality-sensitive
Hashing without False Negatives", 2016). It uses a family of bit masks in which, for any pair within
the distance threshold, at least one mask clears all differing bits. Every similar pair is therefore
guaranteed to share a bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    map_from_arrays,
    min_by,
    struct,
    when,
    xxhash64,
)

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    build_output_schema,
    map_batches,
    rebatch_by_group,
)
from lendloom.llm.components import (
    EDGE_SCHEMA,
    EdgeBuffer,
    connected_components,
    with_component_id,
)
from lendloom.llm.corpus import (
    DOCUMENT_KEY,
    select_with_row_struct,
    document_sort_keys,
    text_bytes,
)
from lendloom.llm.staging import staged, stage_with_aggregate

SHINGLE_SEED = 42

_BUCKET_KEY = ("mask", "bits")
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` for each input row, including duplicate rows and
    ids. ``fingerprint`` is the 64-bit SimHash as a bigint, and ``component_id`` is the smallest
    ``doc_id`` in the cluster. Other columns are ignored.

    Null and blank texts have fingerprint 0 and are clustered like any other text. Texts are never
    truncated. Rows with null ids are included, and ``component_id`` is null only if every id in the
    cluster is null. Empty input produces empty output. ``max_bucket`` only affects how the work is
    partitioned; see ``link_similar_fingerprints``.
    """
    fingerprints = staged(
        _compute_fingerprints(documents, shingle_words).select("doc_id", "node")
    )
    nodes = staged(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("smallest_id"))
    )
    edges = link_similar_fingerprints(nodes.select("node"), max_distance, max_bucket)
    components = staged(with_component_id(nodes, edges).select("node", "component_id"))
    return fingerprints.join(components, "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text
    hash and then by row hash, so exact duplicates collapse to one row. Null and blank texts all
    belong to one cluster and are deduplicated together.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    min_key = F.min(struct(*DOCUMENT_KEY)).alias("first")
    nodes = staged(fingerprints.groupBy("node").agg(min_key))
    roots = connected_components(
        link_similar_fingerprints(nodes.select("node"), max_distance, max_bucket)
    )
    clusters = nodes.join(roots, "node", "left").groupBy(coalesce("root", "node"))
    keys_to_keep = staged(clusters.agg(F.min("first").alias("first")).select("first.*"))
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    rows = (
        select_with_row_struct(documents, *document_sort_keys())
        .groupBy(*DOCUMENT_KEY)
        .agg(canonical_row)
    )
    return rows.join(keys_to_keep, list(DOCUMENT_KEY), "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    hash_bytes = np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), signed=True
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks such that any ``max_distance`` free bits are cleared by some mask.

    Free bits are those not set in ``fixed_bits``. Each gets a non-zero label of
    ``max_distance + 1`` bits. The mask for a vector keeps the fixed bits and the free bits whose
    label has an odd dot product with that vector. No ``max_distance`` labels can span the vector
    space, so some vector is orthogonal to all of them.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "max_distance must be 0 to 8: each step doubles the number of masks."
        )
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    labels = np.resize(
        np.random.default_rng(0).permutation(vectors), len(free_bits)
    ).tolist()
    masks = [
        fixed_bits
        | sum(
            1 << bit
            for bit, label in zip(free_bits, labels)
            if (label & v).bit_count() % 2
        )
        for v in vectors
    ]
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges connecting distinct ``node`` fingerprints within ``max_distance`` bits.

    Each bucket emits spanning edges rather than all pairs, but the connected components are exact.
    Buckets larger than ``max_bucket`` are split using a second covering family over the bits that
    their mask clears. At Hamming distance 4 this leaves at most 16 free bits, which caps the bucket
    size at 65,536 fingerprints.
    """
    masks = build_covering_masks(max_distance)
    entries = _assign_buckets(nodes, _mask_array(masks))
    bucket_sizes, n_oversized = stage_with_aggregate(
        entries.groupBy(*_BUCKET_KEY).count().filter("count > 1"),
        count_if(col("count") > max_bucket),
    )
    entries = entries.join(bucket_sizes, list(_BUCKET_KEY))
    if n_oversized:
        refined_masks = map_from_arrays(
            _mask_array(masks),
            array(
                *(
                    _mask_array(build_covering_masks(max_distance, mask))
                    for mask in masks
                )
            ),
        )
        split_masks = when(col("count") > max_bucket, refined_masks[col("mask")])
        entries = _assign_buckets(entries, split_masks.otherwise(array("mask")))
    buckets = (
        entries.select(*_BUCKET_KEY, "node")
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return map_batches(
        buckets, partial(_link_buckets, max_distance=max_distance), EDGE_SCHEMA
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    keys = ["doc_id", *DOCUMENT_KEY]
    rows = documents.select("doc_id", *document_sort_keys(), text_bytes().alias("body"))

    def fingerprint_texts(batches: Batches) -> Iterator[list]:
        for batch in split_by_bytes(batches, "body", 1 << 22):
            fingerprints = [
                fingerprint(body, shingle_words) for body in batch["body"].to_pylist()
            ]
            yield [*batch.columns[: len(keys)], fingerprints]

    return map_batches(
        rows, fingerprint_texts, build_output_schema(rows, keys, "node bigint")
    )


def _mask_array(masks: list[int]) -> Column:
    return expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    entries = nodes.select("node", explode(masks).alias("mask"))
    return entries.withColumn("bits", col("node").bitwiseAND(col("mask")))


def _link_buckets(batches: Batches, max_distance: int) -> Iterator[tuple]:
    for batch, starts in rebatch_by_group(batches, _BUCKET_KEY):
        fingerprints = batch["node"].to_numpy()
        rows = np.arange(len(batch))
        sizes = np.diff(starts, append=len(batch))
        remaining_in_bucket = np.repeat(starts + sizes - 1, sizes) - rows
        edges = EdgeBuffer()
        for offset in range(1, sizes.max()):
            rows = rows[remaining_in_bucket[rows] >= offset]
            differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            matched_rows = rows[np.bitwise_count(differing_bits) <= max_distance]
            edges.add(fingerprints[matched_rows], fingerprints[matched_rows + offset])
        yield edges.spanning()
