"""End-to-end corpus pipeline tests that check each stage against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from lendloom.llm.queries import WORD_TOKENIZER
from lendloom.llm.staging import staged
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    SHARED_PASSAGE,
    to_multiset,
    make_document,
    generate_text,
)
from tests.llm.test_tokens import library_ids


def test_pipeline_applies_every_stage_to_edge_case_rows(
    spark, corpus, tmp_path, monkeypatch
):
    clean_docs = [
        make_document(i, generate_text(i, 120), source=f"s{i % 3}")
        for i in range(100, 130)
    ]
    low_quality_doc = make_document(
        50, generate_text(50, 90).upper().replace(" ", "!! "), source="s0"
    )
    near_duplicate_doc = make_document(
        51, f"A new first line.\n{LONG_TEXT}", source="books"
    )
    documents_df = corpus(
        [*EDGE_CASE_DOCUMENTS, *clean_docs, low_quality_doc, near_duplicate_doc]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    outputs = []

    def staged_spy(df):
        outputs.append(staged(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "staged", staged_spy)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [output.dtypes for output in outputs[:-1]] == [documents_df.dtypes] * 4
    filtered, deduplicated, trimmed, mixed = (
        output.collect() for output in outputs[:-1]
    )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(filtered) == count_ids(clean_docs) + Counter(
        [-5, 5, 6, 6, 7, 7, 8, 51, 2**62, None]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([6, 51, 2**62])
    assert [row.doc_id for row in trimmed if SHARED_PASSAGE in row.text] == [-5]
    assert not any(
        map(
            any,
            brute_force.compute_duplicate_byte_mask([row.text for row in trimmed], 100),
        )
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert to_multiset(clean_docs) <= to_multiset(row[:5] for row in trimmed)
    assert set(mixed) <= set(trimmed)
    assert max(to_multiset(mixed).values()) == 2
    assert to_multiset((row.doc_id, *row.token_ids) for row in result) == to_multiset(
        (row.doc_id, *library_ids(WORD_TOKENIZER, row.text)) for row in mixed
    )


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus([]), "unused").collect() == []


def test_staged_table_survives_shuffle_output_loss_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    staged_df = staged(
        spark.range(100).selectExpr("id % 3 AS key", "rand() AS x").groupBy("key").sum()
    )
    expected = staged_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert staged_df.select("*").collect() == expected
    assert spark.conf.getAll == original_conf
