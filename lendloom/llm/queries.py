"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from lendloom.llm import bpe
from lendloom.llm.corpus import read_corpus_table
from lendloom.llm.embedding_dedup import cluster_embeddings
from lendloom.llm.mixing import Mixture, plan_copies
from lendloom.llm.quality import evaluate_quality
from lendloom.llm.simhash import cluster_by_simhash
from lendloom.llm.substring_dedup import deduplicate_substrings
from lendloom.llm.suffix_dedup import deduplicate_bytes
from lendloom.llm.token_files import read_token_files, write_token_files
from lendloom.llm.toxicity import score_toxicity
from lendloom.llm.warc import read_warc, write_warc
from lendloom.runtime import create_scratch_folder
from lendloom.sources import files

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_path = files.join(create_scratch_folder(spark), "tokens")
    write_token_files(
        _read_documents(spark, folder), output_path, BYTE_TOKENIZER, end_id=0
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and source target under ``TRAINING_MIXTURE``."""
    plan_df = plan_copies(_read_documents(spark, folder), TRAINING_MIXTURE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and decoded texts."""
    encoded_df = bpe.encode(
        _read_documents(spark, folder), WORD_TOKENIZER, decoded=True
    )
    return encoded_df.select("doc_id", *token_digests())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of a fifth of them."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    scores_df, _ = score_toxicity(_read_documents(spark, folder), train_labels_df)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base counts and quality filter result for every document."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(_read_documents(spark, folder))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read the records back, rehashing the stored payloads."""
    output_path = files.join(create_scratch_folder(spark), "archives")
    write_warc(read_corpus_table(spark, folder, "pages"), output_path)
    digest = coalesce(sha2("payload", 256), substring_index("payload_digest", ":", -1))
    return read_warc(spark, output_path).select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier; return counts and a digest per document."""
    return deduplicate_bytes(_read_documents(spark, folder), min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label embeddings transitively by cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.98
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance up to 4)."""
    clusters_df = cluster_by_simhash(
        _read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents; return counts and a digest per document."""
    deduped_df = deduplicate_substrings(_read_documents(spark, folder), min_words=50)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 of decimal ``token_ids`` and of ``decoded``."""
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
