"""Test source mixing against an iterative reference implementation of budget allocation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendloom.llm import queries
from lendloom.llm.mixing import Mixture, mix, plan_copies, compute_source_targets
from tests.llm.brute_force import words_of
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, to_multiset, make_document
from tests.support import get_physical_plan


def allocate_source_budgets(sizes: dict, budget=1.5, max_epochs=2) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def test_plans_and_resamples_edge_case_rows_preserving_all_columns(corpus):
    extra_sources = {"": 9000, "Z": 30_000, "\uffff": 20_000, "𝒳": 25_000, "blank": 0}
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(30, "w " * n, source=source)
        for source, n in extra_sources.items()
    ]
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(words_of(row[1]))

    plan = plan_copies(corpus(rows), queries.TRAINING_MIXTURE).collect()
    assert to_multiset(row[:4] for row in plan) == to_multiset(
        (row[0], row[3], len(words_of(row[1])), sizes[row[3]]) for row in rows
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        allocate_source_budgets(sizes)
    )

    copies = {(row.doc_id, row.source): row.copies for row in plan}
    mixed_df = mix(corpus(rows[::-1]), queries.TRAINING_MIXTURE)
    assert to_multiset(mixed_df) == to_multiset(
        corpus([row for row in rows for _ in range(copies[row[0], row[3]])])
    )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_skewed_sources_are_resampled_close_to_their_targets(spark):
    df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'rare', 'hot') AS source"
    )
    plan_df = plan_copies(df, Mixture({"hot": 2, "rare": 3}), size=lit(1))
    stats_df = plan_df.groupBy("source").agg(
        F.min("copies"), F.max("copies"), F.sum("copies")
    )
    assert sorted(stats_df.collect()) == [
        ("hot", 0, 1, pytest.approx(16_000, rel=0.02)),
        ("rare", 2, 3, pytest.approx(24_000, rel=0.02)),
    ]


def test_targets_are_zero_for_unlisted_sources_and_capped_by_max_epochs(table):
    sizes_df = table([("a", 10), ("b", 20), (None, 5)], "source string, size int")
    targets_df = compute_source_targets(
        sizes_df, Mixture({"a": 1, None: 9}, budget=100, max_epochs=3)
    )
    assert to_multiset(targets_df.select("source", "target")) == to_multiset(
        [("a", 30), ("b", 0), (None, 15)]
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        Mixture(weights)


def test_empty_input_returns_no_rows(corpus):
    assert plan_copies(corpus([]), queries.TRAINING_MIXTURE).collect() == []


def test_query_meets_targets_on_sample_documents(spark, tiny_folder, sample_texts):
    result_pdf = (
        queries.source_mixing(spark, tiny_folder).toPandas().sort_values("doc_id")
    )
    assert result_pdf["size"].tolist() == [
        len(words_of(text)) for text in sample_texts.values()
    ]
    targets = allocate_source_budgets(
        result_pdf.groupby("source")["size"].sum().to_dict()
    )
    assert dict(zip(result_pdf.source, result_pdf.target)) == pytest.approx(targets)
    assert (result_pdf.taken <= 2 * result_pdf["size"]).all()
    assert result_pdf.taken.sum() == pytest.approx(
        1.5 * result_pdf["size"].sum(), rel=0.1
    )
