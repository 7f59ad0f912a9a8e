"""Test byte-pair encoding and token files against the ``tokenizers`` library run on full texts."""

import json
import random
import zlib
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lendloom.llm import bpe, queries, segments
from lendloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lendloom.llm.segments import read_tokenizer
from lendloom.llm.token_files import (
    library_encoder,
    memmap_shard,
    read_token_files,
    write_token_files,
)
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    deduplicate_and_sort_documents,
    generate_text,
)
from tests.support import get_physical_plan

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'<|>aAsΣİ1½é漢😀\u0301\u00a0\u0085\u180e\u2003\u3000\x1c",
    "  ",
    "'ll",
    "the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


@cache
def own(name: str) -> tuple:
    return bpe.Codec(read_tokenizer(name)), library_encoder(read_tokenizer(name))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    (codec, segment_encoder), text_array = own(name), pa.array(texts, pa.binary())
    expected = [library_ids(name, text) for text in texts]
    encoded = codec.encode(text_array)
    assert encoded.to_pylist() == segment_encoder(text_array).to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        library(name).decode(ids, False) for ids in expected
    ]


def build_expected_token_rows(documents: list[tuple], end_id: int) -> list[tuple]:
    sequences = [(*library_ids(BYTE_TOKENIZER, text), end_id) for _, text in documents]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], offset, len(ids), ids)
        for doc, offset, ids in zip(documents, offsets, sequences)
    ]


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_words_around_scan_length_limit_match_reference(name):
    rng = random.Random(6)
    lengths = (95, 96, 97, 30_000)
    words = [
        "".join(rng.choices(chars, k=length))
        for chars in ("a", "-=", "thenar")
        for length in lengths
    ]
    assert_matches_reference_tokenizer(name, words)


def test_encoding_is_correct_across_segment_cache_resets(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 3000)
    for seed in range(6):
        assert_matches_reference_tokenizer(
            WORD_TOKENIZER, [generate_text(seed % 4, 60)]
        )


def test_unrecognized_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "one, two.\nThree"
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert library_encoder(definition)(pa.array([text], pa.binary())).to_pylist() == [
        expected
    ]


def test_codec_rejects_unsupported_models():
    definition = json.loads(read_tokenizer(WORD_TOKENIZER))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(definition))


def test_encodes_edge_case_documents_without_shuffle(corpus):
    encoded_df = bpe.encode(
        corpus(EDGE_CASE_DOCUMENTS), WORD_TOKENIZER, keep=["doc_id", "body"]
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert to_multiset(
        (*row[:2], *row.token_ids) for row in encoded_df.collect()
    ) == to_multiset(
        (row[0], "body", *library_ids(WORD_TOKENIZER, row[1]))
        for row in EDGE_CASE_DOCUMENTS
    )


def test_byte_level_round_trip_preserves_text(corpus):
    decoded_df = bpe.decode(
        bpe.encode(corpus(EDGE_CASE_DOCUMENTS), BYTE_TOKENIZER), BYTE_TOKENIZER
    )
    assert to_multiset(decoded_df) == to_multiset(
        (row[0], row[1] or "") for row in EDGE_CASE_DOCUMENTS
    )


def test_decode_skips_null_and_unknown_ids(table):
    rows = [(1, None), (2, [320, None, -1, 10**6, 49407])]
    df = table(rows, "doc_id int, token_ids array<int>")
    decoded_df = bpe.decode(df.coalesce(1), WORD_TOKENIZER)
    assert to_multiset(decoded_df) == to_multiset([(1, ""), (2, "a</w> <|endoftext|>")])


def test_empty_input_produces_no_tokens_or_shards(spark, corpus, tmp_path):
    assert bpe.encode(corpus([]), WORD_TOKENIZER, decoded=True).collect() == []
    assert (
        write_token_files(corpus([]), str(tmp_path / "t"), BYTE_TOKENIZER, 0).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, corpus, tmp_path, many_partitions
):
    output_dir = str(tmp_path / "odd tokens")
    manifest = sorted(
        write_token_files(
            corpus(EDGE_CASE_DOCUMENTS), output_dir, BYTE_TOKENIZER, 9
        ).collect()
    )
    documents = sorted(
        (row[:2] for row in EDGE_CASE_DOCUMENTS),
        key=deduplicate_and_sort_documents(EDGE_CASE_DOCUMENTS).index,
    )
    expected = build_expected_token_rows(documents, 9)
    actual = read_token_files(spark, output_dir).collect()
    assert to_multiset(
        (*row[:3], tuple(row.token_ids)) for row in actual
    ) == to_multiset(expected)

    assert len(manifest) > 2
    shard_arrays = [
        memmap_shard(f"{output_dir}/{shard.shard}", shard.id_type)[0]
        for shard in manifest
    ]
    assert {ids.itemsize for ids in shard_arrays} == {2}
    assert np.concatenate(shard_arrays).tolist() == [
        token_id for row in expected for token_id in row[3]
    ]


def test_token_files_support_32_bit_ids_and_reject_existing_dir_or_truncated_shard(
    spark, corpus, tmp_path
):
    df = corpus([make_document(1, "a")])
    output_dir = tmp_path / "tokens"
    (shard,) = write_token_files(df, str(output_dir), BYTE_TOKENIZER, 70_000).collect()
    ids, offsets = memmap_shard(str(output_dir / shard.shard), shard.id_type)
    assert (ids.tolist(), offsets.tolist()) == ([64, 70_000], [0, 2])

    with pytest.raises(FileExistsError):
        write_token_files(df, str(output_dir), BYTE_TOKENIZER, 0)
    (output_dir / f"{shard.shard}.bin").write_bytes(b"\0" * 4)
    with pytest.raises(PythonException, match="do not match the manifest"):
        read_token_files(spark, str(output_dir)).collect()


def test_token_file_query(spark, tiny_folder, sample_texts):
    assert to_multiset(
        queries.token_file_round_trip(spark, tiny_folder)
    ) == to_multiset(
        (*row[:3], zlib.crc32(np.array(row[3], "<u4").tobytes()))
        for row in build_expected_token_rows(list(sample_texts.items()), 0)
    )


def test_bpe_query(spark, tiny_folder, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = library_ids(WORD_TOKENIZER, text)
        hash_inputs = (
            " ".join(map(str, ids)),
            library(WORD_TOKENIZER).decode(ids, False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, tiny_folder)) == to_multiset(
        expected
    )
