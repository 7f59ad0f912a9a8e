"""Brute-force reference implementations of the operators, for inputs that fit in memory."""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def compute_duplicate_byte_mask(
    texts: Iterable[str | None], size: int
) -> list[list[bool]]:
    """Flag bytes in any ``size``-byte window already seen in the same or an earlier text."""
    seen, masks = set(), []
    for text in texts:
        data = (text or "").encode()
        masks.append([False] * len(data))
        for start in range(len(data) - size + 1):
            if (window := data[start : start + size]) in seen:
                masks[-1][start : start + size] = [True] * size
            seen.add(window)
    return masks


def compute_duplicate_word_mask(
    texts: Iterable[str | None], size: int
) -> list[list[bool]]:
    """Flag words in any ``size``-word window already seen in an earlier text."""
    seen, masks = set(), []
    for words in map(words_of, texts):
        windows = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        masks.append([False] * len(words))
        for start, window in enumerate(windows):
            if window in seen:
                masks[-1][start : start + size] = [True] * size
        seen.update(windows)
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def simhash(text: str | None, width: int = 4) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    shingles = (" ".join(words[i : i + width]) for i in starts)
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return find_connected_components(
        ids, ((node, ids[i]) for node, indices in zip(ids, neighbors) for i in indices)
    )


def find_cosine_components(
    rows: list[tuple], threshold: float
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and component ID, given (ID, valid vector, label) rows."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        node: (degree, components[node])
        for node, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for ``text``."""
    words = words_of(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(bool(words_of(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )
