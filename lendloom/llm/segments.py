"""Cache tokenization so that each distinct word is encoded once instead of at every occurrence.

A tokenizer never merges across the boundaries of its split pattern. Texts are split at positions
guaranteed to be such boundaries, the distinct segments are encoded, and their token ids are
reassembled with Arrow. The result is identical to encoding the full texts. Tokenizers with
unrecognised rules fall back to encoding full texts.
"""

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.batches import flatten_binary

# The normalizers and split pattern, besides the byte-level one, for which segmentation is safe.
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# The amount of text encoded at once and the per-worker cache limit, in bytes.
SLICE_BYTES = 4 << 20
MEMO_BYTES = 48 << 20


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. Bare filenames are resolved in ``$TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    with open(os.path.join(folder, path), encoding="utf-8") as file:
        return file.read()


class SegmentEncoder:
    """Caching wrapper for ``encode``, which maps a list of strings to an Arrow array of id lists."""

    def __init__(
        self, tokenizer_json: str, encode: Callable[[list[str]], pa.ListArray]
    ) -> None:
        config = json.loads(tokenizer_json)
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._cuts = (
            _build_safe_split_table(special_tokens)
            if _supports_segmentation(config)
            else np.zeros(2**16, bool)
        )
        self._encode = encode
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null, valid UTF-8."""
        data, offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        text_starts = ids.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_starts, ids.values)

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        uncached = segments.take(misses)
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode(uncached.to_pylist())]
        )
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._known, self._known_ids = segments, ids
        return ids


def _build_safe_split_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be safely split.

    A split is safe where whitespace starts or punctuation follows a letter, unless that pair occurs
    inside a special token.
    """
    whitespace_last_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(sorted(set(range(0x21, 0xC0)) - whitespace_last_bytes), list(b" \n"))
    ] = True
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    for token in special_tokens:
        can_split[list(token[:-1]), list(token[1:])] = False
    return can_split.ravel()


def _supports_segmentation(config: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    *splits, last_step = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(
            step in _KNOWN_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
    )
