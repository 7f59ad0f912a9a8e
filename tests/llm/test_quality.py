"""Test text counts against a brute-force reference, and robust estimates with injected outliers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import queries
from lendloom.llm.quality import (
    compute_text_counts,
    evaluate_quality,
    without_low_quality,
)
from lendloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    generate_text,
)
from tests.support import get_physical_plan


def generate_pipe_separated_text(seed: int) -> str:
    return " | ".join(generate_text(seed, 90).split())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*" \n\r\x0b\x1c\u00a0#>é😀", "a ", "b ", "a\n"])).map(
        "".join
    )
)
def test_text_counts_match_brute_force(text):
    assert compute_text_counts(text.encode())[:5] == brute_force.compute_quality_counts(
        text
    )


def test_text_counts_match_hand_computed_values():
    assert compute_text_counts("a b é\n\na b é\n <X1!".encode()) == (
        7,
        10,
        1,
        1,
        6,
        3,
        1,
        1,
        1,
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_mcd_resists_outlier_masking_at_20_percent_contamination(
    table, many_partitions
):
    rng = np.random.default_rng(7)
    covariance = np.array([[400, 300], [300, 400]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    points = np.vstack([inliers, rng.normal([90, -90], 5, (1000, 2))])
    samples = [("big", x, y) for x, y in points.tolist()] + [("alone", 3, 4)]
    samples = table(samples, "group string, x double, y double")
    estimates_df = fit_mcd(samples, ["x", "y"])
    singleton_fit, large_group_fit = sorted(estimates_df.collect())
    assert (singleton_fit.center, singleton_fit.whitening) == ([3, 4], [1, 0, 1])

    whitening = np.array(
        [[large_group_fit.whitening[0], 0], large_group_fit.whitening[1:]]
    )
    np.testing.assert_allclose(large_group_fit.center, [5, -5], atol=1.5)
    # The 75% MCD support covers nearly all the inliers, so the covariance is overestimated.
    assert (
        np.abs(np.linalg.inv(whitening.T @ whitening) / covariance - 1.5) < 0.2
    ).all()
    outliers_df = samples.join(estimates_df, "group").where(
        squared_mahalanobis_distance(["x", "y"]) > 25
    )
    assert to_multiset(outliers_df.select("x", "y")) == to_multiset(
        points[4000:].tolist()
    )


def test_filters_low_quality_documents_using_per_source_baselines(corpus):
    # Synthetic low-quality text: all caps, excessive symbols and lists of numbers.
    low_quality_texts = [
        generate_text(50, 90).upper().replace(" ", "!! "),
        generate_pipe_separated_text(51),
        str(list(range(900, 990))),
    ]
    clean_docs = [make_document(i, generate_text(i, 60 + 9 * i)) for i in range(30)]
    tabular_docs = [
        make_document(i, generate_pipe_separated_text(i), source="tables")
        for i in range(40, 46)
    ]
    low_quality_docs = [
        make_document(i, low_quality_texts[i % 3]) for i in range(100, 160)
    ]
    filtered_df = without_low_quality(
        corpus(
            clean_docs
            + tabular_docs
            + low_quality_docs
            + [make_document(200, generate_text(0, 49))]
        )
    )
    plan = get_physical_plan(filtered_df)
    assert (plan.count("ArrowEvalPython"), plan.count("hashpartitioning")) == (1, 0)
    assert to_multiset(filtered_df) == to_multiset(corpus(clean_docs + tabular_docs))


def test_handles_edge_case_rows(corpus):
    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        counts = brute_force.compute_quality_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc_id, *counts, failed, failed, not failed))
    evaluated_rows = evaluate_quality(corpus(EDGE_CASE_DOCUMENTS)).collect()
    actual = [
        (*row[:6], row.base_failed, row.distance is None, row.kept)
        for row in evaluated_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input_returns_no_rows(corpus):
    assert evaluate_quality(corpus([])).collect() == []


def test_query_agrees_with_quality_labels(spark, small_folder):
    labels_df = spark.read.parquet(f"{small_folder}/labels.parquet")
    result_pdf = (
        queries.quality_rules(spark, small_folder).join(labels_df, "doc_id").toPandas()
    )
    assert not result_pdf[result_pdf.base_failed].kept.any()
    retention_rates = result_pdf[~result_pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.3
