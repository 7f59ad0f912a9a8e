"""Delinquency features: on-time, closed, unknown and past-due rates per credit bureau record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendloom.columns import BUREAU_ID
from lendloom.functions.sql import alias_expressions, literal
from lendloom.operators.frames import aggregate
from lendloom.operators.joins import join_summaries

# Monthly statuses: 0 on time, 1 to 5 increasingly past due, C closed, X unknown.
# Other statuses are ignored.
KNOWN_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
STATUS_GROUPS = {
    "status_0": ("0",),
    "status_c": ("C",),
    "status_x": ("X",),
    "dpd": ("1", "2", "3", "4", "5"),
    "severe_dpd": ("3", "4", "5"),
}

MONTH_COUNTS = {"months": KNOWN_STATUSES} | {
    f"{group}_months": statuses for group, statuses in STATUS_GROUPS.items()
}
PROFILE_EXPRESSIONS = {"bureau_balance_month_count": "months"} | {
    f"bureau_balance_{group}_ratio": f"try_divide({group}_months, months)"
    for group in STATUS_GROUPS
}


def count_months(bureau_balance_df: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of monthly reports into additive counts per bureau record."""
    count_exprs = {
        name: f"count_if(string(status) IN ({', '.join(map(literal, statuses))}))"
        for name, statuses in MONTH_COUNTS.items()
    }
    return aggregate(bureau_balance_df, [BUREAU_ID], count_exprs)


def profile_from_counts(counts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a month count and five status ratios from the output of ``count_months``.

    The ratios are null when no months were counted.
    """
    return counts_df.selectExpr(
        BUREAU_ID, *keep, *alias_expressions(PROFILE_EXPRESSIONS)
    )


def build_delinquency_profile(bureau_balance_df: DataFrame) -> DataFrame:
    """Build one delinquency profile per bureau record that has monthly reports."""
    return profile_from_counts(count_months(bureau_balance_df))


def with_delinquency_profile(
    bureau_df: DataFrame, bureau_balance_df: DataFrame
) -> DataFrame:
    """Left join delinquency profiles onto bureau records. Records without reports get nulls."""
    return join_summaries(
        bureau_df, [build_delinquency_profile(bureau_balance_df)], BUREAU_ID
    )
