"""DuckDB SQL for score and feature ranking metrics."""

from lendloom.queries import histories_sql
from lendloom.queries.inputs_sql import unpivot_all_sql, cells


def auc_by_group_sql(group_key: str, query: str) -> str:
    """Build SQL for the rank-sum (Mann-Whitney) AUC of ``risk`` against ``target`` per group."""
    return f"""
        SELECT {group_key}, count(*) FILTER (target = 1) AS positives,
            count(*) FILTER (target = 0) AS negatives,
            (sum(mid_rank * target) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY risk)
                + (count(*) OVER (PARTITION BY {group_key}, risk) - 1) / 2 AS mid_rank
            FROM ({query}) WHERE risk IS NOT NULL)
        GROUP BY {group_key}"""


_SCORES = f"""
    SELECT column_name AS score_name, target, value AS threshold, -value AS risk
    FROM ({cells("application_train", "target", ["ext_source_1", "ext_source_2", "ext_source_3"])})
    WHERE isfinite(value)"""

_THRESHOLD_COUNTS = f"""
    SELECT score_name, threshold, target,
        count(*) FILTER (target = 1) OVER so_far AS true_positives,
        count(*) FILTER (target = 0) OVER so_far AS false_positives,
        true_positives / nullif(count(*) FILTER (target = 1) OVER whole, 0) AS tpr,
        false_positives / nullif(count(*) FILTER (target = 0) OVER whole, 0) AS fpr
    FROM ({_SCORES})
    WINDOW whole AS (PARTITION BY score_name),
        so_far AS (PARTITION BY score_name ORDER BY threshold)"""

ROC_AUC = auc_by_group_sql("score_name", _SCORES)

ROC_CURVE = f"SELECT DISTINCT * EXCLUDE (target) FROM ({_THRESHOLD_COUNTS})"

PRECISION_RECALL_CURVE = f"""
    SELECT score_name, threshold, true_positives + false_positives AS flagged,
        true_positives / flagged AS precision, tpr AS recall
    FROM ({ROC_CURVE})"""

AVERAGE_PRECISION = f"""
    SELECT score_name, count(*) AS scored_rows, count(*) FILTER (target = 1) AS positives,
        avg(true_positives / (true_positives + false_positives))
            FILTER (target = 1 AND fpr IS NOT NULL) AS average_precision
    FROM ({_THRESHOLD_COUNTS}) GROUP BY score_name"""

_SIGNALS = f"""
    SELECT target,
        installments_payment_late_mean AS late_rate,
        installments_payment_severe_late_mean AS severe_late_rate,
        installments_payment_underpaid_mean AS underpaid_rate,
        bureau_credit_day_overdue_max AS bureau_max_overdue,
        pos_cash_sk_dpd_max AS pos_max_dpd,
        credit_card_sk_dpd_max AS card_max_dpd
    FROM (SELECT 'train' AS dataset, sk_id_curr, target FROM application_train)
    JOIN ({histories_sql.INSTALLMENT_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.BUREAU_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.POS_CASH_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.WIDE_CARD_FEATURES}) USING (dataset, sk_id_curr)"""

HISTORY_FEATURE_AUC = auc_by_group_sql(
    "feature",
    f"SELECT feature, target, value AS risk FROM ({unpivot_all_sql(_SIGNALS, 'target')})",
)
