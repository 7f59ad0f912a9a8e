"""DuckDB SQL for the history table profiling reports."""

from lendloom.queries.exploration_sql import DESCRIPTION
from lendloom.queries.histories_sql import STATUS_COLUMNS, STATUS_LABELS
from lendloom.queries.inputs_sql import (
    APPLICATIONS,
    unpivot_all_sql,
    finite,
    union_all_sql,
)


def _key_audit_sql(
    table: str, key: str = "sk_id_curr", parent: str = f"({APPLICATIONS})"
) -> str:
    return f"""
        SELECT '{table}' AS source_table, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
            count(DISTINCT {key}) AS key_count,
            (SELECT count(*) FROM {table} ANTI JOIN {parent} USING ({key})) AS orphan_rows,
            (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {table} USING ({key}))
                AS parents_without_rows,
            (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key}))
                AS max_rows_per_key
        FROM {table}"""


HISTORY_KEY_AUDIT = union_all_sql(
    [
        *map(_key_audit_sql, [*STATUS_COLUMNS, "installments_payments"]),
        _key_audit_sql("bureau_balance", "sk_id_bureau", "bureau"),
    ]
)

DEFAULT_RATE_BY_HISTORY_STATUS = f"""
    SELECT source_table, label, count(*) AS history_rows,
        count(DISTINCT sk_id_curr) AS applicants,
        count(DISTINCT sk_id_curr) FILTER (target = 1) AS defaults,
        100 * defaults / applicants AS default_percent
    FROM (
        {STATUS_LABELS}
        UNION ALL
        SELECT 'bureau_balance', sk_id_curr, translate(upper(status), ' -/', '___')
        FROM bureau_balance JOIN bureau USING (sk_id_bureau) WHERE status IS NOT NULL)
    JOIN application_train USING (sk_id_curr)
    GROUP BY source_table, label"""

HISTORY_AMOUNTS = union_all_sql(
    f"""SELECT '{table}' AS source_table, feature AS column_name, {finite("value")} AS value
        FROM ({unpivot_all_sql(f"SELECT sk_id_curr, COLUMNS('^amt_') FROM {table}", "sk_id_curr")})"""
    for table in (
        "bureau",
        "previous_application",
        "credit_card_balance",
        "installments_payments",
    )
)

DESCRIBE_HISTORY = f"""
    SELECT source_table, column_name, {DESCRIPTION} FROM ({HISTORY_AMOUNTS}) GROUP BY ALL"""
