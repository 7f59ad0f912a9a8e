"""Compare ranks, curves and AUCs on multi-partition data with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lendloom.operators import metrics
from lendloom.operators.ranking import with_rank
from lendloom.queries import score_quality
from tests.support import (
    INF,
    NAN,
    assert_row_contains,
    assert_same_table,
    collect_by_key,
    compute_pairwise_auc,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "part string, label int, score double"
HANDCRAFTED_ROWS = [
    *[("mixed", 1, score) for score in (0.35, 0.4, 0.8, None)],
    *[("mixed", 0, score) for score in (0.1, 0.4, 0.5, NAN, INF)],
    ("one class", 1, 0.3),
    (None, 0, None),
]


@pytest.fixture(scope="module")
def noisy():
    rng, size = np.random.default_rng(5), 3000
    labels = (rng.random(size) < 0.2).astype(np.int32)
    scores = np.where(rng.random(size) < 1 / 3, 0.5, rng.normal(labels, 1).round(2))
    ids = np.arange(size)
    return pa.table({"id": ids, "fold": ids % 3, "label": labels, "score": scores})


def test_auc_and_average_precision_match_hand_computed_values(table):
    scored_df = table(HANDCRAFTED_ROWS, SCHEMA)
    aucs = collect_by_key(
        metrics.roc_auc(scored_df, "label", "score", ["part"]), "part"
    )
    assert_row_contains(aucs["mixed"], positives=3, negatives=3, roc_auc=5.5 / 9)
    assert_row_contains(aucs["one class"], positives=1, negatives=0, roc_auc=None)
    assert_row_contains(aucs[None], positives=0, negatives=0, roc_auc=None)

    counts = metrics.threshold_counts(scored_df, "label", "score", ["part"])
    precisions = collect_by_key(metrics.average_precision(counts, ["part"]), "part")
    assert_row_contains(precisions["mixed"], scored_rows=6, average_precision=0.7)
    assert_row_contains(precisions["one class"], average_precision=None)
    assert_row_contains(precisions[None], scored_rows=0, average_precision=None)


def test_curves_match_brute_force_at_every_threshold(spark, noisy):
    labels = noisy["label"].to_numpy()
    scores = noisy["score"].to_numpy()
    counts = metrics.threshold_counts(spark.createDataFrame(noisy), "label", "score")
    curves_df = metrics.roc_curve(counts).join(
        metrics.precision_recall_curve(counts), "threshold"
    )
    points = collect_by_key(curves_df, "threshold")
    assert set(points) == set(scores)
    for threshold, point in points.items():
        predicted = scores >= threshold
        tpr = predicted[labels == 1].mean()
        fpr = predicted[labels == 0].mean()
        assert_row_contains(
            point, tpr=tpr, recall=tpr, fpr=fpr, precision=labels[predicted].mean()
        )


def test_fold_summary_matches_pairwise_auc(spark, noisy):
    scored_pdf = noisy.to_pandas()
    aucs = [
        compute_pairwise_auc(fold.label, fold.score)
        for _, fold in scored_pdf.groupby("fold")
    ]
    pooled_auc = compute_pairwise_auc(scored_pdf.label, scored_pdf.score)
    summary = collect_by_key(
        metrics.fold_summary(spark.createDataFrame(noisy), "label", "score"), "fold"
    )
    for fold, auc in enumerate(aucs):
        assert_row_contains(
            summary[fold], row_count=1000, fold_auc=auc, mean_auc=np.mean(aucs)
        )
        assert_row_contains(summary[fold], std_auc=np.std(aucs), oof_auc=pooled_auc)


@pytest.mark.parametrize(
    "score", ["score", "1 + score * 1e-9"], ids=["spread", "crowded"]
)
def test_approx_auc_is_within_tolerance(spark, noisy, score):
    scored_df = spark.createDataFrame(noisy).selectExpr("label", f"{score} AS score")
    estimate = metrics.approx_roc_auc(scored_df, "label", "score").first().auc_estimate
    assert estimate == pytest.approx(
        compute_pairwise_auc(noisy["label"], noisy["score"]), abs=0.002
    )


def test_approx_auc_of_external_scores_is_within_tolerance(spark, rough_folder):
    exact_rows = sorted(score_quality.roc_auc(spark, rough_folder).collect())
    approx_rows = sorted(score_quality.approx_roc_auc(spark, rough_folder).collect())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert tuple(approx_row) == pytest.approx(tuple(exact_row), abs=0.002)


def test_with_rank_matches_row_number_window(spark, noisy):
    df = spark.createDataFrame(noisy).selectExpr(
        "id", "nullif(label, 1) AS label", "score"
    )
    order_by = [desc("score"), "id"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("label").orderBy(*order_by))
        .cast("bigint")
    )
    assert_same_table(
        with_rank(df, order_by, ["label"]), df.withColumn("rank", row_number)
    )
