"""The sixty engineered features, each computed only from the applicant's own cleaned row."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from lendloom.features.formulas import Feature, add_features, build_ratio_features
from lendloom.functions.rowwise import (
    row_count,
    row_max,
    row_mean,
    row_min,
    row_std,
    row_sum,
)
from lendloom.functions.scalar import (
    difference,
    finite_or_null,
    product,
    ratio,
    years_ago,
)
from lendloom.functions.sql import quote

# External credit scores, from 0 to 1; lower means higher risk.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Columns multiplied by each external score to form interaction features.
SCORE_FACTORS = {
    "birth": "days_birth",
    "credit": "amt_credit",
    "annuity": "amt_annuity",
}

# Day offsets that are also converted to years.
YEARS_SINCE = {
    "birth_years": "days_birth",
    "employed_years": "days_employed",
    "registration_years": "days_registration",
    "id_publish_years": "days_id_publish",
    "last_phone_change_years": "days_last_phone_change",
}

# Ratios between application columns, as name: (numerator, divisor).
BURDEN_RATIOS = {
    "payment_rate": ("amt_annuity", "amt_credit"),
    "income_credit_ratio": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "credit_per_person": ("amt_credit", "cnt_fam_members"),
    "annuity_per_person": ("amt_annuity", "cnt_fam_members"),
    "goods_price_per_person": ("amt_goods_price", "cnt_fam_members"),
    "children_ratio": ("cnt_children", "cnt_fam_members"),
    "def_30_social_ratio": ("def_30_cnt_social_circle", "obs_30_cnt_social_circle"),
    "def_60_social_ratio": ("def_60_cnt_social_circle", "obs_60_cnt_social_circle"),
}

# Ratios between aggregates of the same history table, as name: (numerator, divisor).
HISTORY_RATIOS = {
    "bureau_debt_credit_sum_ratio": (
        "bureau_amt_credit_sum_debt_sum",
        "bureau_amt_credit_sum_sum",
    ),
    "bureau_debt_credit_mean_ratio": (
        "bureau_amt_credit_sum_debt_mean",
        "bureau_amt_credit_sum_mean",
    ),
    "bureau_overdue_credit_sum_ratio": (
        "bureau_amt_credit_sum_overdue_sum",
        "bureau_amt_credit_sum_sum",
    ),
    "bureau_annuity_credit_sum_ratio": (
        "bureau_amt_annuity_sum",
        "bureau_amt_credit_sum_sum",
    ),
    "previous_application_credit_sum_ratio": (
        "previous_amt_application_sum",
        "previous_amt_credit_sum",
    ),
    "previous_goods_credit_sum_ratio": (
        "previous_amt_goods_price_sum",
        "previous_amt_credit_sum",
    ),
    "previous_down_payment_credit_sum_ratio": (
        "previous_amt_down_payment_sum",
        "previous_amt_credit_sum",
    ),
    "installments_payment_instalment_sum_ratio": (
        "installments_amt_payment_sum",
        "installments_amt_instalment_sum",
    ),
    "installments_payment_diff_instalment_sum_ratio": (
        "installments_payment_difference_sum",
        "installments_amt_instalment_sum",
    ),
    "credit_card_balance_limit_sum_ratio": (
        "credit_card_amt_balance_sum",
        "credit_card_amt_credit_limit_actual_sum",
    ),
    "credit_card_drawings_limit_sum_ratio": (
        "credit_card_amt_drawings_current_sum",
        "credit_card_amt_credit_limit_actual_sum",
    ),
    "credit_card_payment_min_sum_ratio": (
        "credit_card_amt_payment_current_sum",
        "credit_card_amt_inst_min_regularity_sum",
    ),
    "pos_cash_future_instalment_mean_ratio": (
        "pos_cash_cnt_instalment_future_mean",
        "pos_cash_cnt_instalment_mean",
    ),
    "pos_cash_future_instalment_sum_ratio": (
        "pos_cash_cnt_instalment_future_sum",
        "pos_cash_cnt_instalment_sum",
    ),
}

REGION_RATINGS = ("region_rating_client", "region_rating_client_w_city")

# name: (minuend, subtrahend)
DIFFERENCES = {
    "credit_goods_diff": ("amt_credit", "amt_goods_price"),
    "income_annuity_diff": ("amt_income_total", "amt_annuity"),
}

# Binary flags for submitted documents and available contact channels.
DOCUMENT_FLAG_PREFIX = "flag_document_"
CONTACT_FLAGS = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
)


def add_engineered_features(cleaned_df: DataFrame) -> DataFrame:
    """Add every engineered feature whose input columns exist. No fitting is involved."""
    return add_features(cleaned_df, list_engineered_features(cleaned_df.columns))


def list_engineered_features(columns: Sequence[str]) -> list[Feature]:
    """Return the features of all four groups for a table with the given columns."""
    return [
        *outside_score_features(columns),
        *burden_and_tenure_features(),
        *flag_count_features(columns),
        *history_ratio_features(),
    ]


def outside_score_features(columns: Sequence[str]) -> list[Feature]:
    """Define statistics, interactions and cross products for the available external scores."""
    return [
        *_score_statistics(columns),
        *_score_interactions(),
        *_score_cross_products(),
    ]


def burden_and_tenure_features() -> list[Feature]:
    """Define age, tenure, credit burden, per-person, social circle and region rating features."""
    year_features = [
        Feature(name, years_ago(days), (days,)) for name, days in YEARS_SINCE.items()
    ]
    diff_features = [
        Feature(name, difference(*pair), pair) for name, pair in DIFFERENCES.items()
    ]
    mean_rating = finite_or_null(
        row_mean([finite_or_null(name) for name in REGION_RATINGS])
    )
    return [
        *year_features,
        *build_ratio_features(BURDEN_RATIOS),
        *diff_features,
        Feature("region_rating_mean", mean_rating, REGION_RATINGS),
        Feature("region_rating_diff", difference(*REGION_RATINGS), REGION_RATINGS),
    ]


def flag_count_features(columns: Sequence[str]) -> list[Feature]:
    """Define counts of the documents and contact channels each applicant supplied."""
    flag_groups = {
        "document_flag_count": [
            name for name in columns if name.startswith(DOCUMENT_FLAG_PREFIX)
        ],
        "contact_flag_count": [name for name in columns if name in CONTACT_FLAGS],
    }
    return [
        Feature(
            name, f"int({row_sum([finite_or_null(quote(flag)) for flag in flags])})"
        )
        for name, flags in flag_groups.items()
        if flags
    ]


def history_ratio_features() -> list[Feature]:
    """Define debt, repayment and utilisation ratios from an applicant's history aggregates."""
    return build_ratio_features(HISTORY_RATIOS)


def _score_statistics(columns: Sequence[str]) -> list[Feature]:
    scores = [finite_or_null(name) for name in EXTERNAL_SCORES if name in columns]
    if not scores:
        return []
    statistics = {
        "mean": finite_or_null(row_mean(scores)),
        "std": finite_or_null(row_std(scores)),
        "min": row_min(scores),
        "max": row_max(scores),
        "range": difference(row_max(scores), row_min(scores)),
        "count": row_count(scores),
        "missing_count": f"{len(scores)} - {row_count(scores)}",
    }
    return [
        Feature(f"ext_source_{name}", formula) for name, formula in statistics.items()
    ]


def _score_interactions() -> list[Feature]:
    """Define score interactions. All are skipped if any external score column is missing."""
    operations = {"prod": product, "diff": difference, "ratio": ratio}
    pairwise_features = [
        Feature(f"ext_source_{i}_{j}_{name}", operation(left, right), EXTERNAL_SCORES)
        for (i, left), (j, right) in combinations(
            enumerate(EXTERNAL_SCORES, start=1), 2
        )
        for name, operation in operations.items()
    ]
    return [
        Feature("ext_source_prod", product(*EXTERNAL_SCORES), EXTERNAL_SCORES),
        *pairwise_features,
    ]


def _score_cross_products() -> list[Feature]:
    return [
        Feature(
            f"{score}_{name}_prod",
            product(score, factor),
            (score, factor, "days_birth"),
        )
        for score in EXTERNAL_SCORES
        for name, factor in SCORE_FACTORS.items()
    ]
