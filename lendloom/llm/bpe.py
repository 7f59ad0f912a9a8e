"""Byte-pair encoding and decoding using the vocabulary from a ``tokenizers`` JSON file.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to the
``tokenizers`` library, because reproducing its token ids requires identical Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct
from tokenizers import Tokenizer

from lendloom.llm.batches import (
    Batches,
    split_by_bytes,
    build_output_schema,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
)
from lendloom.llm.bpe_merges import MergeRules
from lendloom.llm.corpus import valid_text_bytes
from lendloom.llm.segments import SLICE_BYTES, SegmentEncoder, read_tokenizer

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_DECODE_BATCH_ROWS = 512


def encode(
    documents: DataFrame,
    tokenizer: str,
    keep: Sequence[str] = ("doc_id",),
    decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns followed by ``token_ids``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    Special tokens that appear literally in the text map to their ids. If ``decoded`` is true, the
    result of ``decode`` is appended as a ``decoded`` column in the same pass. No shuffle is needed.

    Each row is encoded independently and in full, so duplicate rows and null keys are preserved,
    and empty input produces empty output. Null and empty texts produce an empty array of ids.
    Other columns not listed in ``keep`` are ignored.
    """
    get_codec = _broadcast_codec(documents, tokenizer)
    input_df = documents.select(
        struct(*keep).alias("row"), valid_text_bytes().alias("body")
    )

    def encode_texts(batches: Batches) -> Iterator[list]:
        for batch in split_by_bytes(batches, "body", SLICE_BYTES):
            ids = get_codec().encode(batch["body"])
            yield [batch["row"], ids, *([get_codec().decode(ids)] if decoded else [])]

    added_fields = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    encoded = map_batches(
        input_df, encode_texts, build_output_schema(input_df, ["row"], added_fields)
    )
    return encoded.select("row.*", *encoded.columns[1:])


def decode(
    encoded: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` and return the ``keep`` columns followed by the ``decoded`` text.

    As in the ``tokenizers`` library, tokens are joined with spaces if no decoder is configured, and
    out-of-vocabulary ids are skipped. Null ids are also skipped, and a null array decodes to an
    empty string. Special tokens are preserved.
    """
    get_codec = _broadcast_codec(encoded, tokenizer)
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    input_df = encoded.select(struct(*keep).alias("row"), ids.alias("ids"))

    def decode_ids(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                yield [chunk["row"], get_codec().decode(chunk["ids"])]

    decoded_df = map_batches(
        input_df, decode_ids, build_output_schema(input_df, ["row"], "decoded string")
    )
    return decoded_df.select("row.*", "decoded")


class Codec:
    """Encodes and decodes Arrow arrays with a single BPE vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        config = _parse_tokenizer_config(tokenizer_json)
        model = config["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        escaped_tokens = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs]
        )
        self._inner_ids = _build_code_point_lookup(vocabulary, "")
        self._final_ids = _build_code_point_lookup(vocabulary, word_suffix)

        self._byte_level = config["decoder"] is not None
        to_bytes = _make_byte_level_decoder() if self._byte_level else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._special).items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())
        self.encode = SegmentEncoder(tokenizer_json, self._encode_segments)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        words, word_offsets, special_ids = [], [0], {}
        for segment in segments:
            for i, part in enumerate(self._special_pattern.split(segment)):
                if i % 2:
                    # Use a one-symbol placeholder for the special token; its id is set below.
                    special_ids[len(words)] = self._special[part]
                    words.append("?")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            word_offsets.append(len(words))

        offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        valid_idx = np.flatnonzero(symbols >= 0)
        ids, id_offsets = self._merges.apply(
            symbols[valid_idx], np.searchsorted(valid_idx, offsets)
        )
        return pa.ListArray.from_arrays(id_offsets[word_offsets], ids)


def _broadcast_codec(df: DataFrame, tokenizer: str):
    tokenizer_json = read_tokenizer(tokenizer)
    _parse_tokenizer_config(tokenizer_json)
    return cache_per_worker(df.sparkSession, Codec, tokenizer_json)


def _parse_tokenizer_config(tokenizer_json: str) -> dict:
    config = json.loads(tokenizer_json)
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or not config["pre_tokenizer"]
    ):
        raise ValueError(
            "Expected BPE with a pre-tokenizer, and a byte-level decoder or none."
        )
    if unsupported := [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]:
        raise ValueError(f"Unsupported BPE options: {', '.join(unsupported)}")
    return config


def _build_code_point_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Build an array mapping each code point to the token id of its character plus ``suffix``.

    Characters without a token map to -1. The last entry is always -1.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, -1, np.int32)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def _make_byte_level_decoder():
    """Return a function that converts a byte-level vocabulary token to its raw bytes."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )
