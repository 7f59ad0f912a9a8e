"""Ranking metrics for individual scores and features as predictors of payment difficulty."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, TARGET
from lendloom.features.engineered import EXTERNAL_SCORES
from lendloom.features.history import with_history_features
from lendloom.operators import metrics
from lendloom.operators.frames import with_columns, to_long, with_null_row
from lendloom.queries.inputs import read_raw_train
from lendloom.sources.tables import read_tables

# Maps each repayment or arrears signal to its history feature column.
ARREARS_SIGNALS = {
    "late_rate": "installments_payment_late_mean",
    "severe_late_rate": "installments_payment_severe_late_mean",
    "underpaid_rate": "installments_payment_underpaid_mean",
    "bureau_max_overdue": "bureau_credit_day_overdue_max",
    "pos_max_dpd": "pos_cash_sk_dpd_max",
    "card_max_dpd": "credit_card_sk_dpd_max",
}

_BY_SCORE = ["score_name"]


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score."""
    return metrics.roc_auc(_read_risk_scores(spark, folder), TARGET, "value", _BY_SCORE)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each external score's ROC AUC to within 0.002, in one scan with minimal shuffle."""
    return metrics.approx_roc_auc(
        _read_risk_scores(spark, folder), TARGET, "value", _BY_SCORE
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true and false positive rates, flagging scores at or below each threshold."""
    return _restore_score_scale(
        metrics.roc_curve(_threshold_counts(spark, folder), _BY_SCORE)
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall, flagging scores at or below each threshold."""
    return _restore_score_scale(
        metrics.precision_recall_curve(_threshold_counts(spark, folder), _BY_SCORE)
    )


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the non-interpolated average precision of each external score."""
    return metrics.average_precision(_threshold_counts(spark, folder), _BY_SCORE)


def history_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of each arrears signal over applicants with a non-null value."""
    history_tables = [
        "bureau",
        "pos_cash_balance",
        "credit_card_balance",
        "installments_payments",
    ]
    tables = read_tables(spark, folder, ["application_train", *history_tables])
    labels = tables.pop("application_train").select(APPLICANT_ID, TARGET)
    features = with_null_row(with_history_features(labels, tables))
    signals = to_long(features, [TARGET], ARREARS_SIGNALS, "feature")
    return metrics.roc_auc(signals, TARGET, "value", ["feature"])


def _read_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the external scores in long format, negated because a low score means high risk."""
    risk_exprs = {name: f"-{name}" for name in EXTERNAL_SCORES}
    return to_long(
        with_null_row(read_raw_train(spark, folder)), [TARGET], risk_exprs, "score_name"
    )


def _threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_counts(
        _read_risk_scores(spark, folder), TARGET, "value", _BY_SCORE
    )


def _restore_score_scale(curve: DataFrame) -> DataFrame:
    return with_columns(curve, {"threshold": "0 - threshold"})
