"""Test data cleaning and row-level features against hand-computed values."""

import pytest

from lendloom.features import history
from lendloom.features.cleaning import clean
from lendloom.features.delinquency import with_delinquency_profile
from lendloom.features.engineered import add_engineered_features
from lendloom.functions.scalar import ratio
from lendloom.functions.sql import literal, quote
from lendloom.operators.frames import MissingColumnsError
from lendloom.queries.inputs import read_raw_train, build_training_features
from tests.support import (
    INF,
    NAN,
    assert_row_contains,
    assert_same_table,
    collect_by_key,
    values,
)

SCORE_SCHEMA = "id int, ext_source_1 double, ext_source_2 double, ext_source_3 double"


@pytest.fixture
def row_of(table):
    """Return a factory for single-row DataFrames with double-typed columns."""
    return lambda **columns: table(
        [columns.values()], ", ".join(f"{name} double" for name in columns)
    )


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "\n\t\0",
        "\\u0041",
        "𝒳",
        "",
        None,
    ]
    numbers = [
        -(2**63),
        2**63 - 1,
        5e-324,
        -1.7976931348623157e308,
        0.1,
        INF,
        -INF,
        True,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, strings + numbers)).first())
        == strings + numbers
    )
    assert spark.range(1).selectExpr(f"1 AS {quote('a`b.c')}").columns == ["a`b.c"]


def test_ratio_is_null_unless_finite(table):
    pairs = [
        (1, 0),
        (0, 0),
        (1, None),
        (1, INF),
        (NAN, 1),
        (1e308, 1e-308),
        (0, 5),
        (-3, 2),
    ]
    df = table(
        [(i, *pair) for i, pair in enumerate(pairs)], "id int, a double, b double"
    )
    ratios_df = df.selectExpr("id", f"{ratio('a', 'b')} AS ratio")
    assert values(ratios_df, "ratio", "id") == [None] * 6 + [0, -1.5]


def test_clean_replaces_only_sentinel_values_with_null(table):
    df = table(
        [
            (1, -100, "F", "XNA", -200),
            (2, 30000, "xna", "a", 0),
            (3, 30001, "XNA", "b", -200),
        ],
        "id int, days_employed bigint, code_gender string, other string, days_birth bigint",
    )
    cleaned_df = clean(df)
    assert cleaned_df.columns == [*df.columns, "employment_age_ratio"]
    assert sorted(map(tuple, cleaned_df.drop("days_birth").collect())) == [
        (1, -100, "F", "XNA", 0.5),
        (2, 30000, "xna", "a", None),
        (3, None, None, "b", None),
    ]


def test_clean_reports_missing_columns(table):
    with pytest.raises(MissingColumnsError, match="days_employed, code_gender"):
        clean(table([], "sk_id_curr bigint"))


def test_cleaning_and_feature_engineering_are_idempotent(spark, tiny_folder):
    features_df = add_engineered_features(clean(read_raw_train(spark, tiny_folder)))
    assert_same_table(add_engineered_features(clean(features_df)), features_df)


def test_score_statistics_skip_missing_scores(table):
    df = table(
        [(1, 0.2, NAN, 0.6), (2, None, INF, None), (3, 0.1, 0.1, 0.1)], SCORE_SCHEMA
    )
    features = collect_by_key(add_engineered_features(df), "id")
    assert_row_contains(
        features[1],
        ext_source_mean=0.4,
        ext_source_std=0.2828427,
        ext_source_range=0.4,
        ext_source_missing_count=1,
        ext_source_prod=None,
        ext_source_1_3_prod=0.12,
    )
    assert_row_contains(
        features[2], ext_source_mean=None, ext_source_max=None, ext_source_count=0
    )
    assert features[3]["ext_source_std"] == 0


def test_skips_features_with_missing_input_columns(table):
    features_df = add_engineered_features(
        table([(1, 0.2, 0.4, 0.6)], SCORE_SCHEMA).drop("ext_source_1")
    )
    assert len(features_df.columns) == 3 + 7
    assert_row_contains(
        features_df.first().asDict(), ext_source_count=2, ext_source_missing_count=0
    )
    assert add_engineered_features(table([], "id int")).columns == ["id"]


def test_counts_any_number_of_document_flags(table):
    flag_schema = ", ".join(f"flag_document_{number} int" for number in range(2, 22))
    df = table([(1, *[1] * 19, None), (2, *[None] * 20)], f"id int, {flag_schema}")
    assert values(add_engineered_features(df), "document_flag_count", "id") == [19, 0]


def test_computes_application_features(row_of):
    application_df = row_of(
        amt_income_total=500,
        amt_credit=2000,
        amt_annuity=100,
        amt_goods_price=1800,
        cnt_fam_members=4,
        cnt_children=1,
        days_birth=-14_610,
        days_employed=-730.5,
        def_30_cnt_social_circle=1,
        obs_30_cnt_social_circle=5,
        def_60_cnt_social_circle=0,
        obs_60_cnt_social_circle=0,
        region_rating_client=3,
        region_rating_client_w_city=2,
        flag_mobil=1,
        flag_phone=1,
        flag_email=None,
        flag_own_car=1,
        ext_source_2=0.5,
    )
    features = add_engineered_features(application_df).first().asDict()
    assert_row_contains(
        features, birth_years=40, employed_years=2, contact_flag_count=2
    )
    assert_row_contains(
        features, payment_rate=0.05, income_credit_ratio=0.25, children_ratio=0.25
    )
    assert_row_contains(
        features, income_per_person=125, credit_per_person=500, annuity_per_person=25
    )
    assert_row_contains(
        features,
        goods_price_per_person=450,
        credit_goods_diff=200,
        income_annuity_diff=400,
    )
    assert_row_contains(features, def_30_social_ratio=0.2, def_60_social_ratio=None)
    assert_row_contains(features, region_rating_mean=2.5, region_rating_diff=1)
    assert_row_contains(
        features, ext_source_2_birth_prod=-7305, ext_source_2_credit_prod=1000
    )
    assert_row_contains(features, ext_source_2_annuity_prod=50)


def test_aggregates_previous_application_features(table):
    previous_df = table(
        [(1, "Granted", 120, 100, 80, 20), (1, "Declined", 30, 0, None, None)],
        "sk_id_curr int, name_contract_status string, amt_application double, amt_credit double, "
        "amt_goods_price double, amt_down_payment double",
    )
    assert_row_contains(
        add_engineered_features(history.build_previous_features(previous_df))
        .first()
        .asDict(),
        previous_application_credit_ratio_mean=1.2,
        previous_goods_credit_ratio_max=0.8,
        previous_down_payment_credit_ratio_sum=0.2,
        previous_contract_status_declined_ratio=0.5,
        previous_name_contract_status_nunique=2,
        previous_application_credit_sum_ratio=1.5,
    )


def test_aggregates_credit_card_and_pos_cash_features(table):
    balances_df = table(
        [
            (1, "Active", 0, 0, -2, 10, 6, 50, 200, 20, 30, 10),
            (1, None, 8, 2, -1, 10, 4, 150, 0, 0, 0, 0),
        ],
        "sk_id_curr int, name_contract_status string, sk_dpd int, sk_dpd_def int, "
        "months_balance int, cnt_instalment int, cnt_instalment_future int, amt_balance int, "
        "amt_credit_limit_actual int, amt_drawings_current int, amt_payment_current int, "
        "amt_inst_min_regularity int",
    )
    joined_df = history.build_card_features(balances_df).join(
        history.build_pos_cash_features(balances_df), "sk_id_curr"
    )
    assert_row_contains(
        add_engineered_features(joined_df).first().asDict(),
        credit_card_credit_utilization_mean=0.25,
        credit_card_drawing_ratio_max=0.1,
        credit_card_payment_ratio_sum=3,
        credit_card_sk_dpd_mean=4,
        credit_card_balance_limit_sum_ratio=1,
        pos_cash_sk_dpd_def_max=2,
        pos_cash_months_balance_min=-2,
        pos_cash_contract_status_active_ratio=1,
        pos_cash_future_instalment_mean_ratio=0.5,
    )


def test_training_table_has_331_base_and_60_engineered_features(spark, tiny_folder):
    features_df = build_training_features(spark, tiny_folder).drop(
        "sk_id_curr", "target"
    )
    assert len(features_df.columns) == 331
    assert len(add_engineered_features(features_df).columns) == 391


def test_unpaid_installments_count_as_not_late(table):
    payments_df = table(
        [
            (1, 1, 1, 0, payment_day, 10, None if payment_day is None else 10)
            for payment_day in (0, 1, 30, 31, None)
        ],
        "sk_id_curr bigint, num_instalment_version double, num_instalment_number int, "
        "days_instalment double, days_entry_payment double, "
        "amt_instalment double, amt_payment double",
    )
    assert_row_contains(
        history.installment_features(payments_df).first().asDict(),
        installments_payment_late_mean=0.6,
        installments_payment_severe_late_mean=0.2,
        installments_payment_underpaid_sum=0,
    )


def test_delinquency_counts_only_known_statuses(table):
    status_rows = [
        (1, status) for status in ["0", "0", "1", "3", "C", "X", "Z", "c", "1 ", None]
    ]
    profiles = collect_by_key(
        with_delinquency_profile(
            table([(1,), (2,), (3,)], "sk_id_bureau bigint"),
            table(
                [*status_rows, (2, "Z"), (9, "0")], "sk_id_bureau bigint, status string"
            ),
        ),
        "sk_id_bureau",
    )
    assert list(profiles[1].values())[1:] == [6, 1 / 3, 1 / 6, 1 / 6, 1 / 3, 1 / 6]
    assert list(profiles[2].values())[1:] == [0] + [None] * 5
    assert list(profiles[3].values())[1:] == [None] * 6
