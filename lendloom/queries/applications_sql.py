"""DuckDB reference SQL for the application form features."""

from lendloom.queries.inputs_sql import (
    TEXT_COLUMNS,
    APPLICATIONS_WITHOUT_SENTINELS,
    select_list,
    over,
)

CLEAN_APPLICATIONS = f"""
    SELECT *,
        {over("amt_credit", "amt_income_total")} AS credit_income_ratio,
        {over("amt_annuity", "amt_income_total")} AS annuity_income_ratio,
        {over("amt_goods_price", "amt_credit")} AS goods_credit_ratio,
        {over("amt_credit", "amt_annuity")} AS credit_annuity_ratio,
        {over("days_employed", "days_birth")} AS employment_age_ratio
    FROM ({APPLICATIONS_WITHOUT_SENTINELS})"""

_PAIRWISE_FEATURES = select_list(
    f"""ext_source_{i} * ext_source_{j} AS ext_source_{i}_{j}_prod,
        ext_source_{i} - ext_source_{j} AS ext_source_{i}_{j}_diff,
        {over(f"ext_source_{i}", f"ext_source_{j}")} AS ext_source_{i}_{j}_ratio"""
    for i, j in ("12", "13", "23")
)
_CROSS_PRODUCTS = select_list(
    f"""ext_source_{i} * days_birth AS ext_source_{i}_birth_prod,
        ext_source_{i} * amt_credit AS ext_source_{i}_credit_prod,
        ext_source_{i} * amt_annuity AS ext_source_{i}_annuity_prod""" for i in "123"
)

EXTERNAL_SCORE_FEATURES = f"""
    SELECT dataset, sk_id_curr,
        list_avg(scores) AS ext_source_mean,
        list_stddev_samp(scores) AS ext_source_std,
        list_min(scores) AS ext_source_min,
        list_max(scores) AS ext_source_max,
        list_max(scores) - list_min(scores) AS ext_source_range,
        list_count(scores)::INT AS ext_source_count,
        3 - list_count(scores)::INT AS ext_source_missing_count,
        ext_source_1 * ext_source_2 * ext_source_3 AS ext_source_prod,
        {_PAIRWISE_FEATURES},
        {_CROSS_PRODUCTS}
    FROM (
        SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS scores
        FROM ({APPLICATIONS_WITHOUT_SENTINELS}))"""

BURDEN_AND_TENURE_FEATURES = f"""
    SELECT dataset, sk_id_curr,
        -days_birth / 365.25e0 AS birth_years,
        -days_employed / 365.25e0 AS employed_years,
        -days_registration / 365.25e0 AS registration_years,
        -days_id_publish / 365.25e0 AS id_publish_years,
        -days_last_phone_change / 365.25e0 AS last_phone_change_years,
        {over("amt_annuity", "amt_credit")} AS payment_rate,
        {over("amt_income_total", "amt_credit")} AS income_credit_ratio,
        {over("amt_income_total", "cnt_fam_members")} AS income_per_person,
        {over("amt_credit", "cnt_fam_members")} AS credit_per_person,
        {over("amt_annuity", "cnt_fam_members")} AS annuity_per_person,
        {over("amt_goods_price", "cnt_fam_members")} AS goods_price_per_person,
        {over("cnt_children", "cnt_fam_members")} AS children_ratio,
        {over("def_30_cnt_social_circle", "obs_30_cnt_social_circle")} AS def_30_social_ratio,
        {over("def_60_cnt_social_circle", "obs_60_cnt_social_circle")} AS def_60_social_ratio,
        amt_credit - amt_goods_price AS credit_goods_diff,
        amt_income_total - amt_annuity AS income_annuity_diff,
        list_avg([region_rating_client, region_rating_client_w_city]) AS region_rating_mean,
        (region_rating_client - region_rating_client_w_city)::DOUBLE AS region_rating_diff
    FROM ({APPLICATIONS_WITHOUT_SENTINELS})"""

FLAG_COUNTS = f"""
    SELECT dataset, sk_id_curr,
        list_sum([0, flag_document_2, flag_document_3, flag_document_4, flag_document_5,
            flag_document_6])::INT AS document_flag_count,
        list_sum([0, flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile, flag_phone,
            flag_email])::INT AS contact_flag_count
    FROM ({APPLICATIONS_WITHOUT_SENTINELS})"""

# All numeric application features used by the boosted model, plus the applicant key and target.
APPLICATION_NUMBERS = f"""
    SELECT * EXCLUDE ({select_list(TEXT_COLUMNS)})
    FROM ({CLEAN_APPLICATIONS})
    JOIN ({EXTERNAL_SCORE_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({BURDEN_AND_TENURE_FEATURES}) USING (dataset, sk_id_curr)
    JOIN ({FLAG_COUNTS}) USING (dataset, sk_id_curr)"""
