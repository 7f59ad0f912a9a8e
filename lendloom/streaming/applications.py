"""Stateless streaming enrichment and scoring of incoming applications."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendloom.columns import APPLICANT_ID, SCORE
from lendloom.features.cleaning import clean
from lendloom.ml.model import RiskModel
from lendloom.operators.frames import with_constants
from lendloom.operators.joins import join_from_large_table
from lendloom.sources.growing_tables import AppendOnlyTable
from lendloom.sources.store import Store
from lendloom.streaming.arrivals import start

_SCORES_TABLE = "streamed_scores"


def stream_enriched_applications(
    applications: DataFrame,
    history: DataFrame,
    table: AppendOnlyTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean each application, join its stored ``history`` features and append it exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            join_from_large_table(clean(batch_df), history, APPLICANT_ID), batch_id
        )

    return start(
        applications.writeStream.foreachBatch(append_batch),
        table.store,
        table.name,
        trigger_interval,
    )


def stream_scores(
    applications: DataFrame,
    model_path: str,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean each application, score it with a saved model and append the score exactly once.

    The model path is pinned in the store, so a resumed stream cannot mix scores from two models.
    """
    store.pin_settings(model=model_path)
    model = RiskModel.load(model_path)
    scores = model.transform(clean(applications)).select(APPLICANT_ID, SCORE)
    writer = with_constants(scores, "trees int", [model.trees]).writeStream
    writer = writer.format("parquet").option("path", store.path(_SCORES_TABLE))
    return start(writer, store, _SCORES_TABLE, trigger_interval)


def read_streamed_scores(store: Store) -> DataFrame:
    """Read the scores from all micro-batches committed by ``stream_scores``."""
    schema = f"{APPLICANT_ID} bigint, {SCORE} double, trees int"
    return store.spark.read.schema(schema).parquet(store.path(_SCORES_TABLE))
