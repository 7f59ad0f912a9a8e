"""Ingestion job: load valid lines from delivered application files and quarantine invalid ones."""

from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID
from lendloom.features.cleaning import clean
from lendloom.operators.frames import union_all
from lendloom.plans.checks import OutputCheckError
from lendloom.runtime import cached
from lendloom.sources.deliveries import parse_lines
from lendloom.sources.store import Store

# Optional columns read from the input files in addition to the applicant ID.
DELIVERED_COLUMNS = {
    "name_contract_type": "string",
    "code_gender": "string",
    "occupation_type": "string",
    "organization_type": "string",
    "cnt_children": "double",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "days_birth": "double",
    "days_employed": "double",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
}


def ingest_applications(lines_df: DataFrame, store: Store) -> DataFrame:
    """Publish cleaned ``applications``, a ``quarantine`` of rejected lines and ``line_counts``.

    Returns the stored applications. Fails if the outcome counts do not sum to the input line count.
    """
    with cached(parse_lines(lines_df, APPLICANT_ID, DELIVERED_COLUMNS)) as parsed_df:
        rejected_df = parsed_df.filter("outcome = 'rejected'")
        store.write_table(
            "quarantine",
            rejected_df.select("line_id", "file_name", "line_no", "reason", "line"),
        )
        accepted_df = parsed_df.filter("outcome = 'accepted'")
        store.write_table(
            "applications",
            clean(
                accepted_df.select(
                    "line_id", "file_name", APPLICANT_ID, *DELIVERED_COLUMNS
                )
            ),
            check=lambda written_df: _reconcile_line_counts(
                lines_df, parsed_df, written_df, store
            ),
        )
    return store.read_table("applications")


def _reconcile_line_counts(
    lines_df: DataFrame, parsed_df: DataFrame, applications_df: DataFrame, store: Store
) -> None:
    outcomes_df = union_all(
        [
            lines_df.selectExpr("'delivered' AS outcome"),
            parsed_df.filter("outcome IN ('header', 'empty')").select("outcome"),
            applications_df.selectExpr("'accepted' AS outcome"),
            store.read_table("quarantine").selectExpr("'rejected' AS outcome"),
        ]
    )
    counts = dict.fromkeys(("delivered", "header", "empty", "accepted", "rejected"), 0)
    counts |= map(tuple, outcomes_df.groupBy("outcome").count().collect())
    input_count, *outcome_counts = counts.values()
    if sum(outcome_counts) != input_count:
        raise OutputCheckError(
            f"The outcomes do not add up to the delivered lines: {counts}"
        )
    store.write_json("line_counts", counts)
