"""Incrementally update history features from streams of payments and reports.

Both queries are streaming aggregations without a watermark, because late data must never be
dropped. Rows are partially aggregated before the shuffle and state has a fixed size per key. Each
micro-batch upserts the full current aggregates of its updated keys, so replaying a batch after a
restart is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendloom.columns import APPLICANT_ID, BUREAU_ID
from lendloom.features import delinquency
from lendloom.features.history import installment_features
from lendloom.operators.joins import join_from_large_table
from lendloom.runtime import cached
from lendloom.sources.growing_tables import KeyedTable
from lendloom.streaming.arrivals import start


def stream_repayment_features(
    payments: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each applicant's installment features into ``table``."""
    writer = installment_features(payments).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return start(writer, table.store, table.name, trigger_interval)


def stream_delinquency_profiles(
    reports: DataFrame,
    bureau: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each credit record's delinquency profile into ``table``.

    Profiles are enriched with the applicant ID when ``bureau`` has a matching record.
    """
    applicant_lookup_df = bureau.select(BUREAU_ID, APPLICANT_ID)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            # Materialize the cache so state is updated only once and the batch has size statistics.
            batch_df.count()
            enriched_df = join_from_large_table(
                batch_df, applicant_lookup_df, BUREAU_ID
            )
            table.upsert(
                enriched_df.select(
                    BUREAU_ID, APPLICANT_ID, *delinquency.PROFILE_EXPRESSIONS
                )
            )

    writer = delinquency.build_delinquency_profile(reports).writeStream.outputMode(
        "update"
    )
    return start(
        writer.foreachBatch(upsert_batch), table.store, table.name, trigger_interval
    )
