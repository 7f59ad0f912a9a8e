"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve the columns of ``docs``, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lendloom.llm import bpe
from lendloom.llm.corpus import read_corpus_table
from lendloom.llm.mixing import mix
from lendloom.llm.quality import without_low_quality
from lendloom.llm.queries import TRAINING_MIXTURE, WORD_TOKENIZER, token_digests
from lendloom.llm.simhash import drop_near_duplicates
from lendloom.llm.staging import staged
from lendloom.llm.suffix_dedup import remove_repeated_bytes


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or statistical outliers."""
    return without_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest ``doc_id`` per SimHash group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, keeping the first, and drop documents left blank."""
    return remove_repeated_bytes(docs, min_bytes=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    return mix(docs, TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per row (none for null text), with digests of the IDs and decoded text."""
    encoded_df = bpe.encode(
        docs, WORD_TOKENIZER, keep=("doc_id", "lang", "source"), decoded=True
    )
    return encoded_df.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
