"""DuckDB reference SQL for the wide feature table and feature screening."""

from lendloom.queries import applications_sql, histories_sql
from lendloom.queries.feature_tables import PREVIEW_COLUMNS
from lendloom.queries.files_sql import TEXT_COLUMNS_FROM_CSV
from lendloom.queries.inputs_sql import (
    TEXT_COLUMNS,
    unpivot_all_sql,
    select_list,
    pearson,
)

_BUREAU = f"""
    SELECT dataset, sk_id_curr, COLUMNS('_(mean|min|max|sum|std)$'),
        COLUMNS('_(nunique|count|ratio)$')
    FROM ({histories_sql.BUREAU_FEATURES})
    JOIN (SELECT * EXCLUDE (bureau_record_count) FROM ({histories_sql.BUREAU_TWO_LEVEL_FEATURES}))
        USING (dataset, sk_id_curr)"""

FEATURE_TABLE = f"""
    SELECT * FROM ({applications_sql.CLEAN_APPLICATIONS})
    JOIN ({_BUREAU}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.WIDE_PREVIOUS_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.POS_CASH_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.WIDE_CARD_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.INSTALLMENT_FEATURES}) USING (dataset, sk_id_curr)"""

BUILD_FEATURE_TABLE = f"""
    SELECT dataset, sk_id_curr, target, {select_list(PREVIEW_COLUMNS)} FROM ({FEATURE_TABLE})"""

FEATURE_TABLE_CSV_HANDOVER = (
    f"SELECT * REPLACE ({TEXT_COLUMNS_FROM_CSV}) FROM ({FEATURE_TABLE})"
)

_ENGINEERED = f"""
    SELECT * FROM (SELECT dataset, sk_id_curr, target FROM ({applications_sql.CLEAN_APPLICATIONS}))
    JOIN ({applications_sql.EXTERNAL_SCORE_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({applications_sql.BURDEN_AND_TENURE_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({applications_sql.FLAG_COUNTS}) USING (dataset, sk_id_curr)
    JOIN ({histories_sql.HISTORY_RATIOS}) USING (dataset, sk_id_curr)"""

ENGINEERED_FEATURES = f"""
    SELECT dataset, sk_id_curr, feature, target, value
    FROM ({unpivot_all_sql(_ENGINEERED, "dataset, sk_id_curr, target")})"""

_MISSING = f"""
    SELECT dataset, (COLUMNS(* EXCLUDE (dataset, sk_id_curr, target)) IS NULL)::INT
    FROM ({FEATURE_TABLE})"""

FEATURE_TABLE_MISSING = f"""
    SELECT feature AS column_name,
        count(*) FILTER (dataset = 'train' AND value = 1) AS train_missing,
        count(*) FILTER (dataset = 'test' AND value = 1) AS test_missing,
        100 * avg(value) FILTER (dataset = 'train') AS train_percent,
        100 * avg(value) FILTER (dataset = 'test') AS test_percent
    FROM ({unpivot_all_sql(_MISSING, "dataset")}) GROUP BY feature"""

TRAINING_NUMBERS = unpivot_all_sql(
    f"""SELECT * EXCLUDE (dataset, sk_id_curr, {select_list(TEXT_COLUMNS)})
        FROM ({FEATURE_TABLE}) WHERE dataset = 'train'""",
    "target",
)

FEATURE_TABLE_CORRELATIONS = f"""
    SELECT feature AS column_name, count(value) AS pair_count,
        {pearson("value", "target")} AS correlation
    FROM ({TRAINING_NUMBERS}) GROUP BY feature"""
