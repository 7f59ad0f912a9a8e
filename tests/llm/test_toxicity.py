"""Test the label model on simulated labeling functions and toxicity scoring on held-out rows.

The abusive phrases are synthetic test data.
"""

import numpy as np
import pytest

from lendloom.llm import queries
from lendloom.llm.label_model import fit_label_model
from lendloom.llm.toxicity import score_toxicity
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    generate_text,
)
from tests.support import compute_pairwise_auc

TOXIC_TEXTS = [
    "You are an idiot, stupid scum!",
    "Shut up, pathetic loser.",
    "worthless trash, you moron",
]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(8)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.7, 0.6, 0.5], [0.01, 0.02, 0.02, 0.01, 0.15]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [4, 4, 0, 1, 2, 3]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    expected_accuracies = [true_labels[fired == 1].mean() for fired in votes.T]
    np.testing.assert_allclose(model.accuracies, expected_accuracies, atol=0.06)
    assert model.parents[1] == 0
    assert model.correlations[0, 1] == pytest.approx(1)
    assert abs(model.correlations[0, 2]) < 0.05
    assert model.posterior(np.array([[1, 1, 0, 0, 0, 0]]))[0] < 0.2
    model_accuracy = ((model.posterior(votes) > 0.5) == true_labels).mean()
    assert model_accuracy > 0.96 > ((votes.sum(axis=1) >= 2) == true_labels).mean()


def test_scores_full_text_of_edge_case_documents_without_labels(corpus):
    clean_docs = EDGE_CASE_DOCUMENTS + [
        make_document(i, generate_text(i, 20)) for i in range(100, 200)
    ]
    toxic_docs = [
        make_document(i, f"{generate_text(i, 20)} {TOXIC_TEXTS[i % 3]}")
        for i in range(200, 230)
    ]
    toxic_docs.append(make_document(230, f"{LONG_TEXT} {TOXIC_TEXTS[0]}"))
    scores_df, _ = score_toxicity(corpus(clean_docs + toxic_docs))
    rows = scores_df.collect()
    expected = [(row[0], 0) for row in clean_docs] + [(row[0], 1) for row in toxic_docs]
    assert to_multiset((row.doc_id, row.predicted) for row in rows) == to_multiset(
        expected
    )
    assert all(0 < row.score < 1 for row in rows)


def test_learns_out_of_lexicon_terms_from_labels(corpus, table):
    rows = [
        make_document(i, generate_text(i, 20) + " grokspit" * (i % 5 == 0))
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(80)] + [(None, 1), (90, None), (1, 1)]
    scores_df, model = score_toxicity(
        corpus(rows), table(labels, "doc_id bigint, toxic int")
    )
    assert to_multiset(scores_df.select("doc_id", "predicted")) == to_multiset(
        (i, i % 5 == 0) for i in range(200)
    )

    unseen_docs = [
        make_document(1, "Grokspitting!", "xx", "new"),
        make_document(0, "Grokspitting!", None, None),
    ]
    first, second = model.score(corpus(unseen_docs)).collect()
    assert first.score == second.score > 0.5


def test_empty_corpus_returns_no_rows_and_clean_corpus_is_not_flagged(corpus, table):
    assert (
        score_toxicity(corpus([]), table([], "doc_id bigint, toxic int"))[0].collect()
        == []
    )
    assert {
        row.predicted
        for row in score_toxicity(corpus(EDGE_CASE_DOCUMENTS[:5]))[0].collect()
    } == {0}


def test_query_on_held_out_documents(spark, small_folder, monkeypatch):
    train_ids = set()

    def score_toxicity_spy(documents, labels):
        train_ids.update(row.doc_id for row in labels.collect())
        return score_toxicity(documents, labels)

    monkeypatch.setattr(queries, "score_toxicity", score_toxicity_spy)
    labels_df = spark.read.parquet(f"{small_folder}/labels.parquet")
    scores_pdf = (
        queries.toxicity_scores(spark, small_folder)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert train_ids == set(scores_pdf.doc_id) - set(held_out_pdf.doc_id)
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.9
    assert compute_pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.8


def make_multilingual_toxicity_data(num_copies: int) -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels covering two synthetic languages and copies of a long toxic text."""
    toxic_suffixes = {0: " grokspit", 1: " жмырдык"}
    rows = [
        make_document(i, generate_text(i, 20) + toxic_suffixes.get(i % 10, ""), "xx")
        for i in range(200)
    ]
    labels = [(i, int(i % 10 in toxic_suffixes)) for i in range(80)]
    long_toxic_text = " ".join([*(f"w{i}" for i in range(1500)), TOXIC_TEXTS[0]])
    copy_ids = range(1000, 1000 + num_copies)
    return rows + [make_document(i, long_toxic_text) for i in copy_ids], labels + [
        (i, 1) for i in copy_ids
    ]


def test_duplicates_of_long_toxic_text_do_not_affect_scores(corpus, table):
    def score_with_copies(num_copies):
        rows, labels = make_multilingual_toxicity_data(num_copies)
        scores_df, _ = score_toxicity(
            corpus(rows), table(labels, "doc_id bigint, toxic int")
        )
        return sorted(scores_df.collect())

    rows_with_duplicates = score_with_copies(300)
    assert [row.predicted for row in rows_with_duplicates] == [
        i % 10 < 2 for i in range(200)
    ] + [1] * 300
    baseline_scores = [row.score for row in score_with_copies(1)]
    assert [row.score for row in rows_with_duplicates[:201]] == pytest.approx(
        baseline_scores, abs=1e-4
    )


def test_term_is_retained_despite_many_higher_confidence_terms(corpus, table):
    rows, labels = make_multilingual_toxicity_data(30)
    rows[200:] = [
        make_document(doc_id, f"{text} part{doc_id}") for doc_id, text, *_ in rows[200:]
    ]
    scores_df, model = score_toxicity(
        corpus(rows), table(labels, "doc_id bigint, toxic int")
    )
    expected = [(doc_id, doc_id % 10 < 2 or doc_id >= 1000) for doc_id, *_ in rows]
    assert to_multiset(scores_df.select("doc_id", "predicted")) == to_multiset(expected)
    selected_terms = {row.term for row in model.cues.collect()}
    assert selected_terms >= {"grokspit", "жмырдык", *(f"w{i}" for i in range(1500))}
