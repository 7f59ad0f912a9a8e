"""DuckDB SQL for the preprocessing queries."""

from lendloom.queries.applications_sql import CLEAN_APPLICATIONS
from lendloom.queries.inputs_sql import NUMERIC_COLUMNS, TEXT_COLUMNS, cells

_RATIOS = (
    """credit_income_ratio annuity_income_ratio goods_credit_ratio credit_annuity_ratio
    employment_age_ratio""".split()
)


def _preprocessing_ctes(numeric_columns: list[str]) -> str:
    """Build CTEs that fit and apply preprocessing to ``numeric_columns`` and ``TEXT_COLUMNS``."""
    return f"""
    WITH cleaned AS ({CLEAN_APPLICATIONS}),
    numbers AS ({cells("cleaned", "dataset, sk_id_curr", numeric_columns)}),
    number_counts AS (
        SELECT column_name, value, count(*) AS n FROM numbers
        WHERE dataset = 'train' AND value IS NOT NULL GROUP BY ALL),
    number_modes AS (
        SELECT column_name, first(value ORDER BY n DESC, value) AS mode
        FROM number_counts GROUP BY ALL),
    number_state AS (
        SELECT column_name, if(count(DISTINCT value) = 2, 'binary', 'numeric') AS role,
            count(value) > 0 AS kept,
            if(role = 'binary', max(mode), median(value)) AS fill_number,
            kept AND count(value) < count(*) AS has_indicator
        FROM numbers LEFT JOIN number_modes USING (column_name)
        WHERE dataset = 'train' GROUP BY column_name),
    filled AS (
        SELECT dataset, sk_id_curr, column_name, role, coalesce(value, fill_number) AS value,
            CASE WHEN has_indicator THEN (numbers.value IS NULL)::INT END AS indicator
        FROM numbers JOIN number_state USING (column_name) WHERE kept),
    number_slots AS (
        SELECT dataset, sk_id_curr, column_name, role, '' AS prefix, value FROM filled
        UNION ALL
        SELECT dataset, sk_id_curr, column_name, role, 'missingindicator_', indicator FROM filled
        WHERE indicator IS NOT NULL),
    scales AS (
        SELECT column_name, prefix, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
        FROM number_slots WHERE dataset = 'train' AND role = 'numeric' GROUP BY ALL),
    texts AS ({cells("cleaned", "dataset, sk_id_curr", TEXT_COLUMNS, "VARCHAR")}),
    categories AS (
        SELECT column_name, value AS category, count(*) AS n,
            row_number() OVER (PARTITION BY column_name ORDER BY value)::INT - 1 AS code
        FROM texts WHERE dataset = 'train' AND value IS NOT NULL GROUP BY column_name, value),
    text_state AS (
        SELECT column_name, first(category ORDER BY n DESC, code) AS fill_text,
            count(*)::INT AS width
        FROM categories GROUP BY ALL),
    one_hot AS (
        SELECT dataset, sk_id_curr, column_name, category, code AS hot_position, width
        FROM (
            SELECT *, coalesce(value, fill_text) AS category
            FROM texts JOIN text_state USING (column_name))
        LEFT JOIN categories USING (column_name, category))"""


_PREPROCESSING_CTES = _preprocessing_ctes(NUMERIC_COLUMNS)

FIT_PREPROCESSING_STATE = f"""{_PREPROCESSING_CTES}
    SELECT column_name, role, kept, fill_number, NULL::VARCHAR AS fill_text, has_indicator, scale
    FROM number_state LEFT JOIN (SELECT * FROM scales WHERE prefix = '') USING (column_name)
    UNION ALL
    SELECT column_name, 'categorical', width IS NOT NULL, NULL, fill_text, false, NULL
    FROM (SELECT DISTINCT column_name FROM texts) LEFT JOIN text_state USING (column_name)"""

IMPUTE_NUMERIC = (
    f"{_PREPROCESSING_CTES} SELECT * EXCLUDE (role) FROM filled WHERE role = 'numeric'"
)

IMPUTE_BINARY = (
    f"{_PREPROCESSING_CTES} SELECT * EXCLUDE (role) FROM filled WHERE role = 'binary'"
)

SCALE_NUMERIC = f"""{_PREPROCESSING_CTES}
    SELECT dataset, sk_id_curr, prefix || column_name AS feature, value / scale AS value
    FROM number_slots JOIN scales USING (column_name, prefix)"""

ONE_HOT_ENCODE = f"{_PREPROCESSING_CTES} SELECT * FROM one_hot"

CODED_CELLS = f"""{_PREPROCESSING_CTES}
    SELECT dataset, sk_id_curr, texts.column_name, code
    FROM texts LEFT JOIN categories
        ON texts.column_name = categories.column_name AND value = category"""

CATEGORY_CODES = f"""
    PIVOT ({CODED_CELLS}) ON column_name IN {tuple(TEXT_COLUMNS)} USING max(code)
    GROUP BY dataset, sk_id_curr"""

DESIGN_MATRIX = f"""{_preprocessing_ctes(NUMERIC_COLUMNS + _RATIOS)},
    entries AS (
        SELECT dataset, sk_id_curr, role || '__' || prefix || column_name AS feature,
            value / coalesce(scale, 1) AS value,
            [(role = 'binary')::INT, length(prefix),
                list_position({NUMERIC_COLUMNS + _RATIOS}, column_name)] AS place
        FROM number_slots LEFT JOIN scales USING (column_name, prefix)
        UNION ALL
        SELECT dataset, sk_id_curr, 'categorical__' || column_name || '_' || category, 1,
            [2, list_position({TEXT_COLUMNS}, column_name), hot_position]
        FROM one_hot WHERE hot_position IS NOT NULL)
    SELECT dataset, sk_id_curr, dense_rank() OVER (ORDER BY place)::INT - 1 AS position,
        feature, value
    FROM entries QUALIFY position >= 0 AND value != 0"""
