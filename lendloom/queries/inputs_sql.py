"""Shared DuckDB SQL for the other ``*_sql`` modules.

These modules share no formulas with the Spark code, so they can validate it independently.
"""

from collections.abc import Iterable

TEXT_COLUMNS = (
    """name_contract_type code_gender flag_own_car name_income_type name_education_type
    name_family_status name_housing_type occupation_type organization_type""".split()
)
NUMERIC_COLUMNS = """amt_income_total amt_credit amt_annuity amt_goods_price days_birth days_employed
    days_registration days_id_publish days_last_phone_change ext_source_1 ext_source_2 ext_source_3
    cnt_children cnt_fam_members own_car_age living_area_index cnt_online_visits
    obs_30_cnt_social_circle def_30_cnt_social_circle obs_60_cnt_social_circle
    def_60_cnt_social_circle region_rating_client region_rating_client_w_city form_version
    flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email
    flag_document_2 flag_document_3 flag_document_4 flag_document_5 flag_document_6""".split()


def finite(expression: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite(({expression})::DOUBLE) THEN {expression} END)"


def over(numerator: str, denominator: str) -> str:
    """Build a safe division that returns null for a missing operand or a zero denominator."""
    return finite(f"{finite(numerator)} / nullif({finite(denominator)}, 0)")


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation that is null if either input is constant over non-null pairs."""
    has_variance = "count(DISTINCT {}) FILTER ({} IS NOT NULL) > 1".format
    return f"CASE WHEN {has_variance(x, y)} AND {has_variance(y, x)} THEN corr({x}, {y}) END"


def select_list(expressions: Iterable[str]) -> str:
    """Format expressions as a comma-separated SELECT list."""
    return ",\n".join(expressions)


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cells(
    source: str,
    id_columns: str,
    value_columns: Iterable[str],
    value_type: str = "DOUBLE",
) -> str:
    """Build SQL that unpivots a table to the ID columns, ``column_name`` and ``value``."""
    names = list(value_columns)
    values = ", ".join(f"{name}::{value_type}" for name in names)
    return f"""
        SELECT {id_columns}, unnest({names}) AS column_name, unnest([{values}]) AS value FROM {source}"""


def unpivot_all_sql(query: str, id_columns: str) -> str:
    """Build SQL that unpivots a numeric result set to the ID columns, ``feature`` and ``value``."""
    return f"""
        SELECT * FROM (SELECT {id_columns}, COLUMNS(* EXCLUDE ({id_columns}))::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE ({id_columns}))))"""


APPLICATIONS = """
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM application_test"""

APPLICATIONS_WITHOUT_SENTINELS = f"""
    SELECT * REPLACE (
        CASE WHEN days_employed <= 30000 THEN days_employed END AS days_employed,
        nullif(code_gender, 'XNA') AS code_gender,
        {select_list(f"{finite(name)} AS {name}" for name in NUMERIC_COLUMNS if name != "days_employed")})
    FROM ({APPLICATIONS})"""
