"""Shared corpus helpers for word counts, text encoding, document ordering and row structs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from lendloom.sources import files

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column names produced by ``document_sort_keys``.
DOCUMENT_KEY = ("rank", "tie")

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from any file system Spark supports."""
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as an empty string."""
    return coalesce("text", lit("")).cast("binary")


def valid_text_bytes() -> Column:
    """Like ``text_bytes``, but replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("bigint")


def document_sort_keys() -> list[Column]:
    """Return two numeric sort keys that identify a document and define a total order.

    Documents sort by ``doc_id``, nulls last, with a hash of the text as the tiebreaker. Rows with
    the same id and text are treated as the same document.
    """
    rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return [rank.alias("rank"), xxhash64(text_bytes()).alias("tie")]


def select_with_row_struct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the input row, nested in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)
