"""DuckDB reference SQL for the exploratory reports on raw applications."""

from lendloom.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    cells,
    finite,
    pearson,
)

_IS_KEY_NUMBER = """column_name IN ('amt_income_total', 'amt_credit', 'amt_annuity',
    'amt_goods_price', 'days_birth', 'days_employed',
    'ext_source_1', 'ext_source_2', 'ext_source_3')"""

_TEXTS = cells("application_train", "target", TEXT_COLUMNS, "VARCHAR")
_RAW_NUMBERS = cells("application_train", "sk_id_curr, target", NUMERIC_COLUMNS)
_NUMBERS = f"SELECT * REPLACE ({finite('value')} AS value) FROM ({_RAW_NUMBERS})"

DESCRIPTION = """count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5,
    median(value) AS p50, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
    max(value) AS max"""
_CLASS_MEDIANS = """median(value) FILTER (target = 0) AS non_default_median,
    median(value) FILTER (target = 1) AS default_median"""

TABLE_OVERVIEW = """
    SELECT 'train' AS dataset, count(*) AS row_count,
        (SELECT count(*)::INT FROM (DESCRIBE application_train)) AS column_count,
        avg(target) AS default_rate
    FROM application_train
    UNION ALL
    SELECT 'test', count(*), (SELECT count(*)::INT FROM (DESCRIBE application_test)), NULL
    FROM application_test"""

_MISSING = f"""
    SELECT column_name, count(*) FILTER (missing) AS missing_count,
        100 * avg(missing::INT) AS missing_percent
    FROM (
        SELECT column_name, value IS NULL AS missing FROM ({_TEXTS})
        UNION ALL SELECT column_name, value IS NULL OR isnan(value) FROM ({_RAW_NUMBERS})
        UNION ALL SELECT unnest(['sk_id_curr', 'target']), false)
    GROUP BY column_name"""

MISSING_SUMMARY = f"""
    SELECT column_name, row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS rank,
        missing_count, missing_percent
    FROM ({_MISSING}) QUALIFY rank <= 10"""

COLUMN_CENSUS = f"""
    SELECT column_name, kind, distinct_count,
        count(*) OVER (PARTITION BY kind)::INT AS columns_of_kind
    FROM (
        SELECT column_name, count(DISTINCT value) AS distinct_count, 'categorical' AS kind
        FROM ({_TEXTS}) GROUP BY column_name
        UNION ALL
        SELECT column_name, count(DISTINCT value) FILTER (NOT isnan(value)) AS n,
            CASE WHEN n = 2 THEN 'binary' WHEN n BETWEEN 3 AND 20 THEN 'low_cardinality'
                ELSE 'continuous' END
        FROM ({_RAW_NUMBERS}) GROUP BY column_name)"""

DEFAULT_RATE_BY_CATEGORY = f"""
    SELECT column_name,
        row_number() OVER (
            PARTITION BY column_name ORDER BY sum(target) / count(*) DESC, value NULLS LAST
        )::INT AS rank,
        value AS category, count(*) AS applicants, 100 * avg(target) AS default_percent
    FROM ({_TEXTS}) WHERE column_name NOT IN ('flag_own_car', 'name_housing_type')
    GROUP BY column_name, value QUALIFY rank <= 10"""

DESCRIBE_NUMERIC = f"""
    SELECT column_name, {DESCRIPTION} FROM ({_NUMBERS}) WHERE {_IS_KEY_NUMBER} GROUP BY ALL"""

MEDIAN_BY_TARGET = f"""
    SELECT column_name, {_CLASS_MEDIANS} FROM ({_NUMBERS}) WHERE {_IS_KEY_NUMBER} GROUP BY ALL"""


def _quantile_bound_sql(probability: float) -> str:
    """Build SQL to interpolate a quantile of the list ``sorted``, exact when neighbours tie."""
    position = f"({probability}e0 * (len(sorted) - 1))"
    lower, upper = (
        f"sorted[{round_fn}({position})::INT + 1]" for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


TRIM_TO_QUANTILES = f"""
    WITH numbers AS (SELECT * FROM ({_NUMBERS}) WHERE {_IS_KEY_NUMBER} AND value IS NOT NULL)
    SELECT column_name, sk_id_curr, target, value, lower_bound, upper_bound
    FROM numbers JOIN (
        SELECT column_name, {_quantile_bound_sql(0.01)} AS lower_bound, {_quantile_bound_sql(0.99)} AS upper_bound
        FROM (SELECT column_name, list(value ORDER BY value) AS sorted FROM numbers GROUP BY ALL)
    ) USING (column_name)
    WHERE value BETWEEN lower_bound AND upper_bound"""

CLASS_HISTOGRAM = f"""
    WITH kept AS (
        SELECT *, min(value) OVER whole AS low, (max(value) OVER whole - low) / 40 AS width
        FROM ({TRIM_TO_QUANTILES}) WINDOW whole AS (PARTITION BY column_name))
    SELECT column_name, target, bin::INT AS bin, low + bin * width AS bin_start, width,
        count(*) FILTER (least(39, floor((value - low) / width)) = bin) AS value_count,
        value_count / (count(*) * width) AS density
    FROM (SELECT *, unnest(range(40)) AS bin FROM kept WHERE width > 0)
    GROUP BY column_name, target, bin, low, width"""

CLASS_BOX_STATS = f"""
    WITH kept AS ({TRIM_TO_QUANTILES}),
    boxes AS (
        SELECT column_name, target, count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
            median(value) AS median, quantile_cont(value, 0.75) AS q3
        FROM kept GROUP BY ALL)
    SELECT column_name, target, value_count, q1, median, q3,
        min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM kept JOIN boxes USING (column_name, target))
    GROUP BY ALL"""

TARGET_CORRELATIONS = f"""
    SELECT column_name,
        row_number() OVER (
            ORDER BY round(abs(correlation), 9) DESC NULLS LAST, column_name)::INT AS rank,
        pair_count, correlation
    FROM (
        SELECT column_name, count(value) AS pair_count, {pearson("value", "target")} AS correlation
        FROM ({_NUMBERS}) GROUP BY column_name)
    QUALIFY rank <= 20"""

CORRELATION_MATRIX = f"""
    WITH chosen AS (
        SELECT sk_id_curr, column_name, value FROM ({_NUMBERS})
        WHERE {_IS_KEY_NUMBER}
            OR column_name IN (SELECT column_name FROM ({TARGET_CORRELATIONS}) WHERE rank <= 12)
        UNION ALL SELECT sk_id_curr, 'target', target FROM application_train)
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        count(a.value + b.value) AS pair_count, {pearson("a.value", "b.value")} AS correlation
    FROM chosen AS a JOIN chosen AS b USING (sk_id_curr) GROUP BY column_a, column_b"""

PROFILE_APPLICATIONS = f"""
    SELECT column_name, kind, missing_count, missing_percent, distinct_count,
        mean, std, min, p1, p50, p99, max, non_default_median, default_median, target_correlation
    FROM ({COLUMN_CENSUS})
    JOIN ({_MISSING}) USING (column_name)
    LEFT JOIN (
        SELECT column_name, {DESCRIPTION}, {_CLASS_MEDIANS},
            {pearson("value", "target")} AS target_correlation
        FROM ({_NUMBERS}) GROUP BY column_name) USING (column_name)"""
