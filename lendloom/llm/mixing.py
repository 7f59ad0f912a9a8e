"""Resample corpus sources to match target weights, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from lendloom.llm.corpus import select_with_row_struct, word_count
from lendloom.llm.staging import staged
from lendloom.operators.ranking import with_rank, with_running_sums


@dataclass(frozen=True)
class Mixture:
    """Configuration for how much data to sample from each source.

    ``weights`` maps sources to weights, with unlisted sources defaulting to 0. A sequence is
    instead cycled over the sources in code point order, nulls last. A total of ``budget`` times the
    corpus size is allocated by weight. Each source is capped at ``max_epochs`` times its own size,
    and any excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.budget, self.max_epochs]
        if not weights or not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "Weights, budget and max_epochs must be given, finite and at least 0."
            )


def mix(
    documents: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Replicate each full row by its ``plan_copies`` count, dropping rows with a count of 0."""
    size = word_count() if size is None else size
    targets = compute_source_targets(
        documents.select("source", size.alias("size")), mixture
    )
    plan_df = _with_copy_counts(
        select_with_row_struct(documents, "doc_id", "source"), targets, mixture.seed
    )
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def plan_copies(
    documents: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one if a normalized hash of the seed, id and source is below the rate's fractional
    part. This is deterministic across reruns and task retries. ``size`` defaults to the word count.

    Null texts and sizes count as 0, and long texts are not truncated. Null is treated as a regular
    source, and a source of size 0 gets no copies. Duplicate rows are counted separately; rows with
    the same id (including null) and source get the same number of copies. Empty input produces
    empty output. Other columns are ignored.
    """
    size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
    doc_sizes = staged(documents.select("doc_id", "source", size.alias("size")))
    plan_df = _with_copy_counts(
        doc_sizes, compute_source_targets(doc_sizes, mixture), mixture.seed
    )
    return plan_df.select(*doc_sizes.columns, "source_size", "target", "copies")


def compute_source_targets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source, source_size, weight, target`` from the ``source`` and ``size`` columns."""
    total_size = coalesce(F.sum("size"), lit(0)).cast("bigint")
    sources = staged(doc_sizes.groupBy("source").agg(total_size.alias("source_size")))
    sources = _with_weights(sources, mixture.weights).withColumn(
        "most", col("source_size") * float(mixture.max_epochs)
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each prefix of capped
    # sources, the rest share the remaining budget. The maximum over all prefixes is the correct
    # allocation per unit of weight.
    cumulative_df = with_running_sums(
        sources,
        [try_divide("most", "weight").asc_nulls_last(), "source"],
        {"filled": "most", "weighed": "weight", "words": "source_size"},
    )
    remaining_budget = mixture.budget * col("words_total") - (
        col("filled") - col("most")
    )
    remaining_weight = col("weighed_total") - col("weighed") + col("weight")
    size_per_weight = (
        cumulative_df.filter("weight > 0")
        .agg(F.max(try_divide(remaining_budget, remaining_weight)))
        .first()[0]
    )
    target = least("most", col("weight") * (size_per_weight or 0.0))
    return staged(
        cumulative_df.select("source", "source_size", "weight", target.alias("target"))
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if not isinstance(weights, Mapping):
        ranked_df = with_rank(sources, [col("source").asc_nulls_last()])
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return ranked_df.withColumn(
            "weight", weight_array[(col("rank") - 1) % len(weights)]
        ).drop("rank")
    source_weights = [
        (source, float(weight))
        for source, weight in weights.items()
        if source is not None
    ]
    lookup = create_map(*map(lit, chain(*source_weights))).cast("map<string, double>")
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return sources.withColumn(
        "weight", coalesce(null_source_weight, lookup[col("source")], lit(0.0))
    )


def _with_copy_counts(df: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    targets = targets.withColumnRenamed("source", "name")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source"), 11) / 2.0**53
    )
    copies = floor(rate) + (uniform_hash < rate - floor(rate)).cast("int")
    joined_df = df.join(targets, col("source").eqNullSafe(col("name")))
    return joined_df.withColumn("copies", copies.cast("int"))
