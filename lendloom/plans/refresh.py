"""Incremental updates of stored history features, one delivery (input batch) at a time.

Each delivery is aggregated and merged with the stored totals for the same keys. Earlier
deliveries are never reread, and only changed rows are written. Each table records the applied
delivery IDs in the same commit as the data, so replays are idempotent and an interrupted run
leaves the last complete version in place.
"""

from pyspark.sql import DataFrame

from lendloom.columns import APPLICANT_ID, BUREAU_ID
from lendloom.features import delinquency
from lendloom.features.history import INSTALLMENT_ROLLUP, with_payment_behaviour
from lendloom.operators.frames import aggregate, with_columns
from lendloom.operators.joins import join_summaries, lookup_join
from lendloom.operators.rollup import (
    ALL_STATISTICS,
    RollupSpec,
    aggregate_totals,
    finalize_features,
    merge_totals,
    roll_up,
)
from lendloom.runtime import cached
from lendloom.sources.growing_tables import KeyedTable
from lendloom.sources.store import Store

# The highest ID of any delivery that contained a row for the applicant.
LAST_DELIVERY = "last_delivery"

_PROFILE_ROLLUP = RollupSpec(
    APPLICANT_ID,
    "bureau",
    measures={
        LAST_DELIVERY: ["max"],
        **dict.fromkeys(delinquency.PROFILE_EXPRESSIONS, ALL_STATISTICS),
    },
)


class RepaymentFeatures:
    """Per-applicant instalment features, updated incrementally from payment deliveries."""

    def __init__(self, store: Store):
        self.totals = KeyedTable(store, "repayment_totals", APPLICANT_ID)

    def apply(self, payments: DataFrame, delivery_id: int) -> None:
        """Merge a delivery into the stored totals, skipping it if already applied."""
        if delivery_id in self.totals.deliveries():
            return
        totals = aggregate_totals(with_payment_behaviour(payments), INSTALLMENT_ROLLUP)
        totals = with_columns(totals, {LAST_DELIVERY: str(delivery_id)})
        if self.totals.exists():
            stored_totals = self.totals.read(keys=totals)
            totals = merge_totals(
                totals, stored_totals, INSTALLMENT_ROLLUP, highest=[LAST_DELIVERY]
            )
        self.totals.upsert(totals, delivery_id)

    def read(self) -> DataFrame:
        """Return the current features for every applicant with payments."""
        return finalize_features(
            self.totals.read(), INSTALLMENT_ROLLUP, keep=[LAST_DELIVERY]
        )


class DelinquencyFeatures:
    """Per-applicant two-level bureau features, updated incrementally from monthly reports.

    A new month changes a record's status ratios, so an applicant's minimum or maximum can rise or
    fall. Counts are therefore merged per record, and the affected applicants' features are
    recomputed from all their records.
    """

    def __init__(self, store: Store):
        self.records = KeyedTable(store, "record_month_counts", BUREAU_ID)
        self.applicants = KeyedTable(store, "delinquency_features", APPLICANT_ID)

    def apply(self, reports: DataFrame, bureau: DataFrame, delivery_id: int) -> None:
        """Upsert a delivery into both tables, skipping any that an earlier attempt updated.

        ``bureau`` must contain all credit records with their applicant IDs.
        """
        if delivery_id not in self.records.deliveries():
            self.records.upsert(self._merged_counts(reports, delivery_id), delivery_id)
        if delivery_id in self.applicants.deliveries():
            return

        record_keys = bureau.select(BUREAU_ID, APPLICANT_ID)
        if self.applicants.exists():
            record_keys = _filter_to_affected_applicants(record_keys, reports)
        with cached(record_keys):
            counts = self.records.read(keys=record_keys)
            profiles = delinquency.profile_from_counts(counts, keep=[LAST_DELIVERY])
            features = roll_up(
                join_summaries(record_keys, [profiles], BUREAU_ID), _PROFILE_ROLLUP
            )
            features = features.withColumnRenamed(
                f"bureau_{LAST_DELIVERY}_max", LAST_DELIVERY
            )
            features = with_columns(features, {LAST_DELIVERY: f"int({LAST_DELIVERY})"})
            self.applicants.upsert(features, delivery_id)

    def read(self) -> DataFrame:
        """Return the current features for every applicant with credit records."""
        return self.applicants.read()

    def _merged_counts(self, reports: DataFrame, delivery_id: int) -> DataFrame:
        counts = with_columns(
            delinquency.count_months(reports), {LAST_DELIVERY: str(delivery_id)}
        )
        if not self.records.exists():
            return counts
        sum_exprs = {name: f"sum({name})" for name in delinquency.MONTH_COUNTS}
        return aggregate(
            counts.unionByName(self.records.read(keys=counts)),
            [BUREAU_ID],
            {**sum_exprs, LAST_DELIVERY: f"max({LAST_DELIVERY})"},
        )


def _filter_to_affected_applicants(
    record_keys: DataFrame, reports: DataFrame
) -> DataFrame:
    """Keep all records of applicants with a record in ``reports``. Applicant IDs may be skewed."""
    reported_records = record_keys.join(
        reports.select(BUREAU_ID).distinct(), BUREAU_ID, "left_semi"
    )
    affected_applicants = reported_records.selectExpr(
        APPLICANT_ID, "true AS reported"
    ).distinct()
    flagged_records = lookup_join(
        record_keys, affected_applicants, APPLICANT_ID, spread_by=BUREAU_ID
    )
    return flagged_records.filter("reported").select(record_keys.columns)
