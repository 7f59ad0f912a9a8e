"""Profiling reports on the history tables, for use before joins and aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, BUREAU_ID, TARGET
from lendloom.features.history import STATUSES
from lendloom.functions.scalar import normalize_status
from lendloom.operators import profiling
from lendloom.operators.frames import aggregate, union_all, union_tagged
from lendloom.runtime import map_concurrently
from lendloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from lendloom.sources.tables import read_table, read_tables

TABLES_WITH_AMOUNTS = (
    "bureau",
    "previous_application",
    "credit_card_balance",
    "installments_payments",
)


def history_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, orphan rows, unmatched parents and max rows per key by history table."""
    tables = read_tables(spark, folder, [*APPLICATION_TABLES, *HISTORY_TABLES])
    applicants = union_all(
        tables[name].select(APPLICANT_ID) for name in APPLICATION_TABLES
    )
    parents = dict.fromkeys(HISTORY_TABLES, (applicants, APPLICANT_ID))
    parents["bureau_balance"] = (tables["bureau"], BUREAU_ID)
    audits = {
        name: profiling.audit_join_keys(tables[name], *parents[name])
        for name in HISTORY_TABLES
    }
    return union_tagged(audits, "source_table")


def default_rate_by_history_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate of applicants who ever had each status, by history table."""
    tables = read_tables(
        spark, folder, ["application_train", "bureau_balance", *STATUSES]
    )
    status_counts = {
        name: tables[name].selectExpr(
            APPLICANT_ID, f"{status.column} AS status", "1L AS size"
        )
        for name, status in STATUSES.items()
    }
    # Pre-aggregate monthly rows per bureau record to avoid skew in the join to applicant IDs.
    month_counts = aggregate(
        tables["bureau_balance"], [BUREAU_ID, "status"], {"size": "count(1)"}
    )
    applicant_lookup = tables["bureau"].select(BUREAU_ID, APPLICANT_ID)
    status_counts["bureau_balance"] = month_counts.join(
        applicant_lookup, BUREAU_ID
    ).drop(BUREAU_ID)

    statuses = union_tagged(status_counts, "source_table").filter("status IS NOT NULL")
    applicant_counts = aggregate(
        statuses.selectExpr("*", f"{normalize_status('status', 'upper')} AS label"),
        ["source_table", "label", APPLICANT_ID],
        {"size": "sum(size)"},
    )
    return aggregate(
        applicant_counts.join(
            tables["application_train"].select(APPLICANT_ID, TARGET), APPLICANT_ID
        ),
        ["source_table", "label"],
        {
            "history_rows": "sum(size)",
            "applicants": "count(1)",
            "defaults": f"count_if({TARGET} = 1)",
            "default_percent": f"100 * avg({TARGET})",
        },
    )


def describe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for each history amount column."""
    return _report_per_table(
        spark,
        folder,
        TABLES_WITH_AMOUNTS,
        lambda df: profiling.describe(df, _amount_columns(df)),
    )


def approx_history_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each amount column in a single scan, within 0.1% rank error."""
    percentiles = profiling.RANGE_AND_PERCENTILES
    return _report_per_table(
        spark,
        folder,
        TABLES_WITH_AMOUNTS,
        lambda df: profiling.approx_percentiles(df, _amount_columns(df), percentiles),
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each history column."""
    return _report_per_table(
        spark, folder, HISTORY_TABLES, profiling.approx_distinct_counts
    )


def _amount_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("amt_")]


def _report_per_table(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = map_concurrently(
        spark, lambda name: report_fn(read_table(spark, folder, name)), table_names
    )
    return union_tagged(dict(zip(table_names, reports)), "source_table")
