"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, BUREAU_ID
from lendloom.features.cleaning import BASIC_RATIOS
from lendloom.features.history import build_history_features
from lendloom.ml.boosting import fit_boosted
from lendloom.operators.rollup import ALL_STATISTICS
from lendloom.queries.budgets import Budget
from lendloom.queries.inputs import read_cleaned_train, create_scratch_store
from lendloom.sources import files
from lendloom.sources.growing_tables import AppendOnlyTable, KeyedTable
from lendloom.sources.tables import find_table, read_table, read_tables
from lendloom.streaming import applications, histories
from lendloom.streaming.arrivals import read_arrivals


def _statistic_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{statistic}" for statistic in ALL_STATISTICS]


# A subset of the enriched application columns, covering every source.
PREVIEW_COLUMNS = (
    "code_gender",
    "occupation_type",
    "organization_type",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "ext_source_1",
    "living_area_index",
    *BASIC_RATIOS,
    "bureau_days_credit_std",
    *_statistic_columns("bureau_amt_credit_sum"),
    *_statistic_columns("bureau_amt_credit_sum_debt"),
    "bureau_credit_type_nunique",
    "bureau_credit_active_sold_assigned_count",
    "bureau_credit_active_active_ratio",
    "bureau_record_count",
    "installments_amt_instalment_sum",
    *_statistic_columns("installments_amt_payment"),
    *_statistic_columns("installments_payment_delay"),
    "installments_payment_difference_max",
    "installments_payment_late_mean",
    "installments_payment_late_sum",
    "installments_payment_severe_late_mean",
    "installments_payment_severe_late_sum",
    "installments_payment_underpaid_mean",
    "installments_payment_underpaid_sum",
)


def stream_installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payments and return each applicant's final repayment features."""
    table = KeyedTable(create_scratch_store(spark), "repayment_features", APPLICANT_ID)
    payment_stream = _read_input_stream(spark, folder, "installments_payments")
    histories.stream_repayment_features(payment_stream, table).awaitTermination()
    return table.read()


def stream_bureau_delinquency(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all balances and return each bureau record's applicant ID and delinquency profile."""
    table = KeyedTable(create_scratch_store(spark), "delinquency_profiles", BUREAU_ID)
    balance_stream = _read_input_stream(spark, folder, "bureau_balance")
    bureau = read_table(spark, folder, "bureau")
    histories.stream_delinquency_profiles(
        balance_stream, bureau, table
    ).awaitTermination()
    return table.read()


def stream_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and enrich the test application stream and return the preview columns."""
    store = create_scratch_store(spark)
    tables = read_tables(spark, folder, ["bureau", "installments_payments"])
    bureau_features, repayment_features = build_history_features(tables).values()
    history_features = bureau_features.join(repayment_features, APPLICANT_ID, "full")
    store.write_table("history", history_features.sortWithinPartitions(APPLICANT_ID))

    table = AppendOnlyTable(store, "enriched_applications")
    applications.stream_enriched_applications(
        _read_input_stream(spark, folder, "application_test"),
        store.read_table("history"),
        table,
    ).awaitTermination()
    return table.read().selectExpr(APPLICANT_ID, *PREVIEW_COLUMNS)


def stream_scoring(
    spark: SparkSession, folder: str, budget: Budget | None = None
) -> DataFrame:
    """Fit and save a boosted model, then use it to score the test application stream."""
    store = create_scratch_store(spark)
    params = Budget.given(budget).boosting
    store.write_model("model", fit_boosted(read_cleaned_train(spark, folder), params))
    application_stream = _read_input_stream(spark, folder, "application_test")
    applications.stream_scores(
        application_stream, store.latest("model").path, store
    ).awaitTermination()
    return applications.read_streamed_scores(store)


def _read_input_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    # File streams require a folder or a glob. Use a glob so that single-file tables also work.
    pattern = "{" + find_table(spark, folder, table_name) + "}"
    column_types = dict(read_table(spark, folder, table_name).dtypes)
    return read_arrivals(
        spark, files.join(folder, pattern), table_name, extra_types=column_types
    )
