"""Declared schemas of the input tables. Extra columns are allowed and also become features."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's declared column types and the columns that every job requires."""

    types: Mapping[str, str]
    required: tuple[str, ...]


def _build_schema(required: str, **columns_by_type: str) -> TableSchema:
    types = {
        name: data_type
        for data_type, names in columns_by_type.items()
        for name in names.split()
    }
    return TableSchema(types, tuple(required.split()))


_APPLICATION = _build_schema(
    required="sk_id_curr code_gender days_employed",
    bigint="sk_id_curr days_birth days_employed days_id_publish",
    int="""cnt_children region_rating_client region_rating_client_w_city form_version
        flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email
        flag_document_2 flag_document_3 flag_document_4 flag_document_5 flag_document_6""",
    double="""amt_income_total amt_credit amt_annuity amt_goods_price
        days_registration days_last_phone_change ext_source_1 ext_source_2 ext_source_3
        cnt_fam_members own_car_age living_area_index cnt_online_visits
        obs_30_cnt_social_circle def_30_cnt_social_circle
        obs_60_cnt_social_circle def_60_cnt_social_circle""",
    string="""name_contract_type code_gender flag_own_car name_income_type name_education_type
        name_family_status name_housing_type occupation_type organization_type""",
)

SCHEMAS = {
    "application_train": TableSchema(
        {**_APPLICATION.types, "target": "int"}, (*_APPLICATION.required, "target")
    ),
    "application_test": _APPLICATION,
    "application_csv": _build_schema(
        required="line_id file_name line_no line",
        bigint="line_id",
        int="line_no",
        string="file_name line",
    ),
    "bureau": _build_schema(
        required="sk_id_bureau sk_id_curr credit_active",
        bigint="sk_id_bureau sk_id_curr",
        int="days_credit credit_day_overdue",
        double="""days_credit_enddate amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue
            amt_annuity""",
        string="credit_active credit_currency credit_type",
    ),
    "bureau_balance": _build_schema(
        required="sk_id_bureau status",
        bigint="sk_id_bureau",
        int="months_balance",
        string="status",
    ),
    "previous_application": _build_schema(
        required="""sk_id_curr name_contract_status
            amt_application amt_credit amt_goods_price amt_down_payment""",
        bigint="sk_id_prev sk_id_curr",
        int="days_decision",
        double="""amt_application amt_credit amt_annuity amt_goods_price amt_down_payment
            cnt_payment days_last_due""",
        string="name_contract_type name_contract_status code_reject_reason name_goods_category",
    ),
    "pos_cash_balance": _build_schema(
        required="""sk_id_curr months_balance cnt_instalment cnt_instalment_future
            name_contract_status sk_dpd sk_dpd_def""",
        bigint="sk_id_curr sk_id_prev",
        int="months_balance sk_dpd sk_dpd_def",
        double="cnt_instalment cnt_instalment_future",
        string="name_contract_status",
    ),
    "credit_card_balance": _build_schema(
        required="""sk_id_curr amt_balance amt_credit_limit_actual amt_drawings_current
            amt_payment_current amt_inst_min_regularity name_contract_status sk_dpd sk_dpd_def""",
        bigint="sk_id_prev sk_id_curr",
        int="months_balance cnt_drawings_current sk_dpd sk_dpd_def",
        double="""amt_balance amt_credit_limit_actual amt_drawings_current amt_payment_current
            amt_inst_min_regularity""",
        string="name_contract_status",
    ),
    "installments_payments": _build_schema(
        required="""sk_id_curr num_instalment_version num_instalment_number
            days_instalment days_entry_payment amt_instalment amt_payment""",
        bigint="sk_id_curr sk_id_prev",
        int="num_instalment_number",
        double="""num_instalment_version days_instalment days_entry_payment
            amt_instalment amt_payment""",
    ),
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
