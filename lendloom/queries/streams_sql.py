"""DuckDB SQL for the expected streaming output after all input has been processed."""

from lendloom.queries import histories_sql
from lendloom.queries.applications_sql import CLEAN_APPLICATIONS
from lendloom.queries.inputs_sql import select_list
from lendloom.queries.streams import PREVIEW_COLUMNS

STREAM_INSTALLMENT_FEATURES = histories_sql.REPAYMENT_SUMMARY

STREAM_BUREAU_DELINQUENCY = f"""
    SELECT sk_id_bureau, sk_id_curr, COLUMNS('^bureau_balance_')
    FROM ({histories_sql.DELINQUENCY_PROFILE}) LEFT JOIN bureau USING (sk_id_bureau)"""

STREAM_APPLICATION_FEATURES = f"""
    SELECT sk_id_curr, {select_list(PREVIEW_COLUMNS)}
    FROM ({CLEAN_APPLICATIONS})
    JOIN ({histories_sql.BUREAU_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.INSTALLMENT_FEATURES}) USING (dataset, sk_id_curr)
    WHERE dataset = 'test'"""
