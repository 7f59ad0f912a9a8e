"""DuckDB reference SQL for the credit history features."""

from lendloom.queries.inputs_sql import (
    APPLICATIONS,
    unpivot_all_sql,
    finite,
    select_list,
    over,
    union_all_sql,
)

STATUS_COLUMNS = {
    "bureau": "credit_active",
    "previous_application": "name_contract_status",
    "pos_cash_balance": "name_contract_status",
    "credit_card_balance": "name_contract_status",
}


def _statistics_sql(prefix: str, columns: str) -> str:
    return select_list(
        f"""avg({finite(name)}) AS {prefix}_{name}_mean,
            min({finite(name)})::DOUBLE AS {prefix}_{name}_min,
            max({finite(name)})::DOUBLE AS {prefix}_{name}_max,
            coalesce(sum({finite(name)}), 0)::DOUBLE AS {prefix}_{name}_sum,
            stddev_samp({finite(name)}) AS {prefix}_{name}_std"""
        for name in columns.split()
    )


def _past_due_sql(prefix: str) -> str:
    return select_list(
        f"avg({name}) AS {prefix}_{name}_mean, max({name})::DOUBLE AS {prefix}_{name}_max"
        for name in ("sk_dpd", "sk_dpd_def")
    )


def _distinct_counts_sql(prefix: str, columns: str) -> str:
    return select_list(
        f"count(DISTINCT {name}) AS {prefix}_{name}_nunique" for name in columns.split()
    )


def _statuses(prefix: str, column: str, labels: str) -> str:
    label_expr = f"translate(lower({column}), ' -/', '___')"
    indicators = {name: f"({label_expr} = '{name}')::INT" for name in labels.split()}
    count_exprs = [
        f"sum({expr})::BIGINT AS {prefix}_{name}_count"
        for name, expr in indicators.items()
    ]
    return select_list(
        count_exprs
        + [f"avg({expr}) AS {prefix}_{name}_ratio" for name, expr in indicators.items()]
    )


def _join_to_applicants(features_sql: str) -> str:
    return f"""
        SELECT * FROM (SELECT dataset, sk_id_curr FROM ({APPLICATIONS}))
        LEFT JOIN ({features_sql}) USING (sk_id_curr)"""


_PREVIOUS_RATIOS = f"""
    {over("amt_application", "amt_credit")} AS application_credit_ratio,
    {over("amt_goods_price", "amt_credit")} AS goods_credit_ratio,
    {over("amt_down_payment", "amt_credit")} AS down_payment_credit_ratio"""
_CARD_RATIOS = f"""
    {over("amt_balance", "amt_credit_limit_actual")} AS credit_utilization,
    {over("amt_drawings_current", "amt_credit_limit_actual")} AS drawing_ratio,
    {over("amt_payment_current", "amt_inst_min_regularity")} AS payment_ratio"""
_BEHAVIOUR = f"""
    {finite("days_entry_payment")} - {finite("days_instalment")} AS payment_delay,
    {finite("amt_instalment")} - {finite("amt_payment")} AS payment_difference,
    coalesce(payment_delay > 0, false)::INT AS payment_late,
    coalesce(payment_delay > 30, false)::INT AS payment_severe_late,
    coalesce(payment_difference > 0, false)::INT AS payment_underpaid"""

PREVIOUS_ROW_RATIOS = (
    f"SELECT sk_id_prev, sk_id_curr, {_PREVIOUS_RATIOS} FROM previous_application"
)

CARD_ROW_RATIOS = f"""
    SELECT sk_id_prev, sk_id_curr, months_balance, {_CARD_RATIOS} FROM credit_card_balance"""

PAYMENT_BEHAVIOUR = f"""
    SELECT sk_id_curr, sk_id_prev, num_instalment_number, {_BEHAVIOUR} FROM installments_payments"""

DELINQUENCY_PROFILE = """
    SELECT sk_id_bureau,
        count(known) AS bureau_balance_month_count,
        avg((known = '0')::INT) AS bureau_balance_status_0_ratio,
        avg((known = 'C')::INT) AS bureau_balance_status_c_ratio,
        avg((known = 'X')::INT) AS bureau_balance_status_x_ratio,
        avg((known BETWEEN '1' AND '5')::INT) AS bureau_balance_dpd_ratio,
        avg((known BETWEEN '3' AND '5')::INT) AS bureau_balance_severe_dpd_ratio
    FROM (
        SELECT *, CASE WHEN regexp_full_match(status, '[0-5CX]') THEN status END AS known
        FROM bureau_balance)
    GROUP BY sk_id_bureau"""

BUREAU_WITH_BALANCE = (
    f"SELECT * FROM bureau LEFT JOIN ({DELINQUENCY_PROFILE}) USING (sk_id_bureau)"
)

_BUREAU_NUMERIC_COLUMNS = """days_credit days_credit_enddate credit_day_overdue amt_credit_sum
    amt_credit_sum_debt amt_credit_sum_overdue amt_annuity"""
_BUREAU_LABELS = "active closed sold_assigned written_off"

BUREAU_FEATURES = _join_to_applicants(f"""
    SELECT sk_id_curr,
        {_statistics_sql("bureau", _BUREAU_NUMERIC_COLUMNS)},
        {_distinct_counts_sql("bureau", "credit_active credit_currency credit_type")},
        {_statuses("bureau_credit_active", "credit_active", _BUREAU_LABELS)},
        count(*) AS bureau_record_count
    FROM bureau GROUP BY sk_id_curr""")

_PROFILE_NUMERIC_COLUMNS = """bureau_balance_month_count bureau_balance_status_0_ratio
    bureau_balance_status_c_ratio bureau_balance_status_x_ratio bureau_balance_dpd_ratio
    bureau_balance_severe_dpd_ratio"""

BUREAU_TWO_LEVEL_FEATURES = _join_to_applicants(f"""
    SELECT sk_id_curr, {_statistics_sql("bureau", _PROFILE_NUMERIC_COLUMNS)}, count(*) AS bureau_record_count
    FROM ({BUREAU_WITH_BALANCE}) GROUP BY sk_id_curr""")

_PREVIOUS_NUMERIC_COLUMNS = """amt_application amt_credit amt_annuity amt_goods_price amt_down_payment
    cnt_payment days_decision days_last_due
    application_credit_ratio goods_credit_ratio down_payment_credit_ratio"""
_PREVIOUS_TEXT_COLUMNS = (
    "name_contract_type name_contract_status code_reject_reason name_goods_category"
)
_PREVIOUS_LABELS = "declined granted offer_lapsed withdrawn"

WIDE_PREVIOUS_FEATURES = _join_to_applicants(
    f"""
    SELECT sk_id_curr,
        {_statistics_sql("previous", _PREVIOUS_NUMERIC_COLUMNS)},
        {_distinct_counts_sql("previous", _PREVIOUS_TEXT_COLUMNS)},
        {_statuses("previous_contract_status", "name_contract_status", _PREVIOUS_LABELS)},
        count(*) AS previous_record_count
    FROM (SELECT *, {_PREVIOUS_RATIOS} FROM previous_application) GROUP BY sk_id_curr"""
)

PREVIOUS_FEATURES = unpivot_all_sql(WIDE_PREVIOUS_FEATURES, "dataset, sk_id_curr")

_POS_CASH_LABELS = "active goods_returned in_collection opened paid_closed"

POS_CASH_FEATURES = _join_to_applicants(f"""
    SELECT sk_id_curr,
        {_statistics_sql("pos_cash", "months_balance cnt_instalment cnt_instalment_future")},
        {_past_due_sql("pos_cash")},
        {_statuses("pos_cash_contract_status", "name_contract_status", _POS_CASH_LABELS)}
    FROM pos_cash_balance GROUP BY sk_id_curr""")

_CARD_NUMERIC_COLUMNS = """months_balance amt_balance amt_credit_limit_actual amt_drawings_current
    cnt_drawings_current amt_payment_current amt_inst_min_regularity
    credit_utilization drawing_ratio payment_ratio"""
_CARD_LABELS = "active in_collection on_hold paid_closed"

WIDE_CARD_FEATURES = _join_to_applicants(f"""
    SELECT sk_id_curr,
        {_statistics_sql("credit_card", _CARD_NUMERIC_COLUMNS)},
        {_past_due_sql("credit_card")},
        {_statuses("credit_card_contract_status", "name_contract_status", _CARD_LABELS)}
    FROM (SELECT *, {_CARD_RATIOS} FROM credit_card_balance) GROUP BY sk_id_curr""")

CARD_FEATURES = unpivot_all_sql(WIDE_CARD_FEATURES, "dataset, sk_id_curr")

_PAYMENT_NUMERIC_COLUMNS = """num_instalment_version num_instalment_number days_instalment
    days_entry_payment amt_instalment amt_payment payment_delay payment_difference"""
_PAYMENT_FLAGS = select_list(
    f"avg({flag}) AS installments_{flag}_mean, sum({flag})::BIGINT AS installments_{flag}_sum"
    for flag in ("payment_late", "payment_severe_late", "payment_underpaid")
)

REPAYMENT_SUMMARY = f"""
    SELECT sk_id_curr, {_statistics_sql("installments", _PAYMENT_NUMERIC_COLUMNS)}, {_PAYMENT_FLAGS}
    FROM (SELECT *, {_BEHAVIOUR} FROM installments_payments) GROUP BY sk_id_curr"""

INSTALLMENT_FEATURES = _join_to_applicants(REPAYMENT_SUMMARY)


def _sum_ratio_sql(numerator: str, denominator: str) -> str:
    return (
        f"coalesce(sum({finite(numerator)}), 0) / nullif(sum({finite(denominator)}), 0)"
    )


def _mean_ratio_sql(numerator: str, denominator: str) -> str:
    return f"avg({finite(numerator)}) / nullif(avg({finite(denominator)}), 0)"


HISTORY_RATIOS = f"""
    SELECT * FROM (SELECT dataset, sk_id_curr FROM ({APPLICATIONS}))
    LEFT JOIN (
        SELECT sk_id_curr,
            {_sum_ratio_sql("amt_credit_sum_debt", "amt_credit_sum")} AS bureau_debt_credit_sum_ratio,
            {_mean_ratio_sql("amt_credit_sum_debt", "amt_credit_sum")} AS bureau_debt_credit_mean_ratio,
            {_sum_ratio_sql("amt_credit_sum_overdue", "amt_credit_sum")}
                AS bureau_overdue_credit_sum_ratio,
            {_sum_ratio_sql("amt_annuity", "amt_credit_sum")} AS bureau_annuity_credit_sum_ratio
        FROM bureau GROUP BY sk_id_curr) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr,
            {_sum_ratio_sql("amt_application", "amt_credit")} AS previous_application_credit_sum_ratio,
            {_sum_ratio_sql("amt_goods_price", "amt_credit")} AS previous_goods_credit_sum_ratio,
            {_sum_ratio_sql("amt_down_payment", "amt_credit")} AS previous_down_payment_credit_sum_ratio
        FROM previous_application GROUP BY sk_id_curr) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr,
            {_sum_ratio_sql("amt_payment", "amt_instalment")}
                AS installments_payment_instalment_sum_ratio,
            {_sum_ratio_sql("amt_instalment - amt_payment", "amt_instalment")}
                AS installments_payment_diff_instalment_sum_ratio
        FROM installments_payments GROUP BY sk_id_curr) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr,
            {_sum_ratio_sql("amt_balance", "amt_credit_limit_actual")}
                AS credit_card_balance_limit_sum_ratio,
            {_sum_ratio_sql("amt_drawings_current", "amt_credit_limit_actual")}
                AS credit_card_drawings_limit_sum_ratio,
            {_sum_ratio_sql("amt_payment_current", "amt_inst_min_regularity")}
                AS credit_card_payment_min_sum_ratio
        FROM credit_card_balance GROUP BY sk_id_curr) USING (sk_id_curr)
    LEFT JOIN (
        SELECT sk_id_curr,
            {_mean_ratio_sql("cnt_instalment_future", "cnt_instalment")}
                AS pos_cash_future_instalment_mean_ratio,
            {_sum_ratio_sql("cnt_instalment_future", "cnt_instalment")}
                AS pos_cash_future_instalment_sum_ratio
        FROM pos_cash_balance GROUP BY sk_id_curr) USING (sk_id_curr)"""

LATE_RATE_AND_PAID_SHARE = f"""
    SELECT * FROM (SELECT sk_id_curr, target FROM application_train)
    LEFT JOIN (
        SELECT sk_id_curr,
            count(*) AS payments,
            sum(payment_late)::BIGINT AS late_payments,
            avg(payment_late) AS late_rate,
            {_sum_ratio_sql("amt_payment", "amt_instalment")} AS paid_share
        FROM (SELECT *, {_BEHAVIOUR} FROM installments_payments)
        GROUP BY sk_id_curr) USING (sk_id_curr)"""

STATUS_LABELS = union_all_sql(
    f"""SELECT '{table}' AS source_table, sk_id_curr,
            translate(upper({column}), ' -/', '___') AS label
        FROM {table} WHERE {column} IS NOT NULL"""
    for table, column in STATUS_COLUMNS.items()
)

STATUS_PIVOT = f"""
    WITH statuses AS ({STATUS_LABELS})
    SELECT source_table, sk_id_curr, found.label,
        count(*) FILTER (statuses.label = found.label) AS status_count,
        status_count / count(*) AS status_ratio
    FROM statuses
    JOIN (SELECT DISTINCT source_table, label FROM statuses) AS found USING (source_table)
    GROUP BY source_table, sk_id_curr, found.label"""
