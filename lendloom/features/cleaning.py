"""Idempotent cleaning of loan applications, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from lendloom.columns import DATASET
from lendloom.features.formulas import add_features, build_ratio_features
from lendloom.functions.scalar import null_above
from lendloom.operators.frames import (
    with_columns,
    nullify_non_finite,
    require_columns,
    union_tagged,
)

# Sentinel values: a far-future start date means unemployed, and "XNA" means unknown gender.
MAX_DAYS_EMPLOYED = 30000
UNKNOWN_GENDER = "XNA"

# name: (numerator, divisor)
BASIC_RATIOS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "goods_credit_ratio": ("amt_goods_price", "amt_credit"),
    "credit_annuity_ratio": ("amt_credit", "amt_annuity"),
    "employment_age_ratio": ("days_employed", "days_birth"),
}


def nullify_placeholders(applications_df: DataFrame) -> DataFrame:
    """Replace the unemployment and unknown-gender sentinels, NaN and infinities with null."""
    replacements = {
        "days_employed": null_above("days_employed", MAX_DAYS_EMPLOYED),
        "code_gender": f"nullif(code_gender, '{UNKNOWN_GENDER}')",
    }
    require_columns(applications_df, replacements, "The application table")
    return with_columns(nullify_non_finite(applications_df), replacements)


def clean(applications_df: DataFrame) -> DataFrame:
    """Replace placeholders with null and add the five basic ratios from the cleaned values."""
    return add_features(
        nullify_placeholders(applications_df), build_ratio_features(BASIC_RATIOS)
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test applicants so each history table is aggregated only once."""
    return union_tagged({"train": train_df, "test": test_df}, DATASET)
