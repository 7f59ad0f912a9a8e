"""Queries for credit history features at row, credit record and applicant level."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, PREVIOUS_LOAN_ID, TARGET
from lendloom.features import delinquency, history
from lendloom.features.engineered import history_ratio_features
from lendloom.features.formulas import select_features
from lendloom.functions.scalar import ratio
from lendloom.functions.sql import quote, struct
from lendloom.operators.frames import to_long, union_tagged
from lendloom.operators.joins import join_summaries
from lendloom.operators.rollup import RollupSpec, StatusPivot, roll_up
from lendloom.queries.inputs import (
    ROW_KEY,
    build_applicant_history_features,
    create_scratch_store,
)
from lendloom.runtime import map_concurrently
from lendloom.sources.schemas import HISTORY_TABLES
from lendloom.sources.tables import read_table, read_tables


def previous_row_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requested amount, goods price and down payment to credit ratios per previous loan."""
    df = history.with_previous_ratios(read_table(spark, folder, "previous_application"))
    return df.select(PREVIOUS_LOAN_ID, APPLICANT_ID, *history.PREVIOUS_RATIOS)


def card_row_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilisation, drawings-to-limit and payment-to-minimum ratios per card and month."""
    df = history.with_card_ratios(read_table(spark, folder, "credit_card_balance"))
    return df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, "months_balance", *history.CARD_RATIOS
    )


def payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payment's delay and shortfall, with late, severely late and underpaid flags."""
    df = history.with_payment_behaviour(
        read_table(spark, folder, "installments_payments")
    )
    measures = [*history.PAYMENT_DIFFERENCES, *history.PAYMENT_FLAGS]
    return df.select(APPLICANT_ID, PREVIOUS_LOAN_ID, "num_instalment_number", *measures)


def delinquency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of months in each status for every credit record with monthly reports."""
    return delinquency.build_delinquency_profile(
        read_table(spark, folder, "bureau_balance")
    )


def bureau_with_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bureau credit record joined with its delinquency profile."""
    tables = read_tables(spark, folder, ["bureau", "bureau_balance"])
    return delinquency.with_delinquency_profile(*tables.values())


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bureau records into statistics, distinct counts and statuses per applicant."""
    return build_applicant_history_features(spark, folder, ["bureau"])


def bureau_two_level_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delinquency profiles per applicant, weighting each credit record equally."""
    features = build_applicant_history_features(
        spark, folder, ["bureau", "bureau_balance"]
    )
    profile_columns = [
        name for name in features.columns if name.startswith("bureau_bureau_balance_")
    ]
    return features.selectExpr(*ROW_KEY, *profile_columns, "bureau_record_count")


def previous_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate previous applications into one row per applicant and feature."""
    return _unpivot_features(
        build_applicant_history_features(spark, folder, ["previous_application"])
    )


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly POS and cash loan terms, days past due and statuses per applicant."""
    return build_applicant_history_features(spark, folder, ["pos_cash_balance"])


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly credit card balances into one row per applicant and feature."""
    return _unpivot_features(
        build_applicant_history_features(spark, folder, ["credit_card_balance"])
    )


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment delays, shortfalls and late-payment rates per applicant."""
    return build_applicant_history_features(spark, folder, ["installments_payments"])


def history_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fourteen debt, repayment and utilisation ratios from each applicant's aggregates."""
    table_names = [name for name in HISTORY_TABLES if name != "bureau_balance"]
    totals = build_applicant_history_features(spark, folder, table_names)
    return select_features(totals, ROW_KEY, history_ratio_features())


def late_rate_and_paid_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late-payment rate and paid-to-due ratio for each labelled applicant."""
    tables = read_tables(spark, folder, ["application_train", "installments_payments"])
    train, payments = tables.values()
    measures = dict.fromkeys(("amt_payment", "amt_instalment"), ["sum"])
    spec = RollupSpec(
        APPLICANT_ID, "all", measures, flags=["payment_late"], record_count=True
    )
    totals = roll_up(history.with_payment_behaviour(payments), spec).selectExpr(
        APPLICANT_ID,
        "all_record_count AS payments",
        "all_payment_late_sum AS late_payments",
        "all_payment_late_mean AS late_rate",
        f"{ratio('all_amt_payment_sum', 'all_amt_instalment_sum')} AS paid_share",
    )
    return join_summaries(train.select(APPLICANT_ID, TARGET), [totals], APPLICANT_ID)


def status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and ratio of each observed status label per history table and applicant.

    Each pivot is written as a wide table. The result is the union of those tables in long format.
    """
    store = create_scratch_store(spark)

    def summarize_statuses(table: str) -> DataFrame:
        column = history.STATUSES[table].column
        df = read_table(spark, folder, table).filter(f"{column} IS NOT NULL")
        pivot = StatusPivot(column, "status", case="upper").with_labels_found_in(df)
        store.write_table(
            table, roll_up(df, RollupSpec(APPLICANT_ID, table, status=pivot))
        )
        value_exprs = {
            label: struct(
                {stat: quote(pivot.feature(label, stat)) for stat in ("count", "ratio")}
            )
            for label in pivot.labels
        }
        value_type = "struct<status_count bigint, status_ratio double>"
        long_df = to_long(
            store.read_table(table), [APPLICANT_ID], value_exprs, "label", value_type
        )
        return long_df.select(APPLICANT_ID, "label", "value.*")

    summaries = map_concurrently(spark, summarize_statuses, history.STATUSES)
    return union_tagged(dict(zip(history.STATUSES, summaries)), "source_table")


def _unpivot_features(wide_df: DataFrame) -> DataFrame:
    feature_exprs = {
        name: quote(name) for name in wide_df.columns if name not in ROW_KEY
    }
    return to_long(wide_df, ROW_KEY, feature_exprs, "feature", "double")
