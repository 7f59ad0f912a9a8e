"""Aggregate each credit history table into one row of features per applicant."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, ID_COLUMNS
from lendloom.features.delinquency import with_delinquency_profile
from lendloom.features.formulas import add_features, build_ratio_features
from lendloom.functions.scalar import difference, flag
from lendloom.operators.frames import with_columns, numeric_columns, text_columns
from lendloom.operators.joins import join_summaries
from lendloom.operators.rollup import ALL_STATISTICS, RollupSpec, StatusPivot, roll_up
from lendloom.runtime import map_concurrently

# Each history table's status column, and the labels that are always pivoted into feature columns.
STATUSES = {
    "bureau": StatusPivot(
        "credit_active",
        "bureau_credit_active",
        ("active", "closed", "sold_assigned", "written_off"),
    ),
    "previous_application": StatusPivot(
        "name_contract_status",
        "previous_contract_status",
        ("declined", "granted", "offer_lapsed", "withdrawn"),
    ),
    "pos_cash_balance": StatusPivot(
        "name_contract_status",
        "pos_cash_contract_status",
        ("active", "goods_returned", "in_collection", "opened", "paid_closed"),
    ),
    "credit_card_balance": StatusPivot(
        "name_contract_status",
        "credit_card_contract_status",
        ("active", "in_collection", "on_hold", "paid_closed"),
    ),
}

# Row-level ratios, as name: (numerator, divisor).
PREVIOUS_RATIOS = {
    "application_credit_ratio": ("amt_application", "amt_credit"),
    "goods_credit_ratio": ("amt_goods_price", "amt_credit"),
    "down_payment_credit_ratio": ("amt_down_payment", "amt_credit"),
}
CARD_RATIOS = {
    "credit_utilization": ("amt_balance", "amt_credit_limit_actual"),
    "drawing_ratio": ("amt_drawings_current", "amt_credit_limit_actual"),
    "payment_ratio": ("amt_payment_current", "amt_inst_min_regularity"),
}

# Days past due are mostly 0, so only their mean and maximum are informative.
PAST_DUE_MEASURES = dict.fromkeys(("sk_dpd", "sk_dpd_def"), ("mean", "max"))
POS_CASH_MEASURES = ("months_balance", "cnt_instalment", "cnt_instalment_future")

SEVERE_DELAY_DAYS = 30
PAYMENT_DIFFERENCES = {
    "payment_delay": difference("days_entry_payment", "days_instalment"),
    "payment_difference": difference("amt_instalment", "amt_payment"),
}
PAYMENT_FLAGS = {
    "payment_late": flag("payment_delay > 0"),
    "payment_severe_late": flag(f"payment_delay > {SEVERE_DELAY_DAYS}"),
    "payment_underpaid": flag("payment_difference > 0"),
}
PAYMENT_MEASURES = (
    "num_instalment_version",
    "num_instalment_number",
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
    *PAYMENT_DIFFERENCES,
)
INSTALLMENT_ROLLUP = RollupSpec(
    APPLICANT_ID,
    "installments",
    measures=dict.fromkeys(PAYMENT_MEASURES, ALL_STATISTICS),
    flags=tuple(PAYMENT_FLAGS),
)


def with_previous_ratios(previous_df: DataFrame) -> DataFrame:
    """Add the ratios of requested amount, goods price and down payment to the credit offered."""
    return add_features(previous_df, build_ratio_features(PREVIOUS_RATIOS))


def with_card_ratios(card_balance_df: DataFrame) -> DataFrame:
    """Add balance-to-limit, drawings-to-limit and payment-to-minimum-due ratios."""
    return add_features(card_balance_df, build_ratio_features(CARD_RATIOS))


def with_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Add each payment's delay, shortfall and flags. Flags are 0 for unpaid (null) instalments."""
    return with_columns(with_columns(payments, PAYMENT_DIFFERENCES), PAYMENT_FLAGS)


def build_bureau_features(
    bureau_df: DataFrame, discover_labels: bool = False
) -> DataFrame:
    """Aggregate credit bureau records, including their delinquency profiles if present."""
    return _aggregate_records(bureau_df, "bureau", STATUSES["bureau"], discover_labels)


def build_previous_features(
    previous_df: DataFrame, discover_labels: bool = False
) -> DataFrame:
    """Aggregate previous applications, their credit ratios and their outcomes."""
    status = STATUSES["previous_application"]
    return _aggregate_records(
        with_previous_ratios(previous_df), "previous", status, discover_labels
    )


def build_pos_cash_features(
    pos_cash_df: DataFrame, discover_labels: bool = False
) -> DataFrame:
    """Aggregate monthly snapshots of point-of-sale (POS) and cash loans."""
    measures = dict.fromkeys(POS_CASH_MEASURES, ALL_STATISTICS) | PAST_DUE_MEASURES
    spec = RollupSpec(
        APPLICANT_ID, "pos_cash", measures, status=STATUSES["pos_cash_balance"]
    )
    return roll_up(pos_cash_df, spec, discover_labels)


def build_card_features(
    card_balance_df: DataFrame, discover_labels: bool = False
) -> DataFrame:
    """Aggregate monthly credit card usage, repayment and arrears."""
    enriched_df = with_card_ratios(card_balance_df)
    numeric_cols = numeric_columns(
        enriched_df, exclude=(*ID_COLUMNS, *PAST_DUE_MEASURES)
    )
    measures = dict.fromkeys(numeric_cols, ALL_STATISTICS) | PAST_DUE_MEASURES
    spec = RollupSpec(
        APPLICANT_ID, "credit_card", measures, status=STATUSES["credit_card_balance"]
    )
    return roll_up(enriched_df, spec, discover_labels)


def installment_features(payments: DataFrame) -> DataFrame:
    """Aggregate repayment behaviour: delays, shortfalls and their frequency."""
    return roll_up(with_payment_behaviour(payments), INSTALLMENT_ROLLUP)


def build_history_features(
    history_tables: Mapping[str, DataFrame], discover_labels: bool = False
) -> dict[str, DataFrame]:
    """Build the features of each history table, keyed by table name.

    ``bureau_balance`` has no entry in the result: it is aggregated per bureau record and included
    in the bureau features. With ``discover_labels``, labels not listed in ``STATUSES`` also get
    columns, at the cost of scanning the status column of the POS/cash and credit card tables.
    """
    tables = dict(history_tables)
    if "bureau_balance" in tables:
        tables["bureau"] = with_delinquency_profile(
            tables["bureau"], tables["bureau_balance"]
        )
    builders = {
        "bureau": lambda df: build_bureau_features(df, discover_labels),
        "previous_application": lambda df: build_previous_features(df, discover_labels),
        "pos_cash_balance": lambda df: build_pos_cash_features(df, discover_labels),
        "credit_card_balance": lambda df: build_card_features(df, discover_labels),
        "installments_payments": installment_features,
    }
    names = [name for name in builders if name in tables]
    if not names:
        return {}
    spark = tables[names[0]].sparkSession
    return dict(
        zip(
            names,
            map_concurrently(spark, lambda name: builders[name](tables[name]), names),
        )
    )


def with_history_features(
    applicants_df: DataFrame,
    history_tables: Mapping[str, DataFrame],
    discover_labels: bool = False,
) -> DataFrame:
    """Left join the output of ``build_history_features`` onto the applicants.

    Applicants with no rows in a history table get nulls for its features, including counts.
    """
    return join_summaries(
        applicants_df,
        build_history_features(history_tables, discover_labels).values(),
        APPLICANT_ID,
    )


def _aggregate_records(
    df: DataFrame, prefix: str, status: StatusPivot, discover_labels: bool
) -> DataFrame:
    spec = RollupSpec(
        APPLICANT_ID,
        prefix,
        measures=dict.fromkeys(numeric_columns(df, exclude=ID_COLUMNS), ALL_STATISTICS),
        distinct=text_columns(df),
        status=status,
        record_count=True,
    )
    return roll_up(df, spec, discover_labels)
