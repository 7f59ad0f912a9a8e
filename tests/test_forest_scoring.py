"""Test random forest batch and streaming scoring, including how often the model is loaded."""

import pytest

from lendloom.ml.baselines import fit_forest
from lendloom.ml.model import with_score
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def applicants(spark):
    df = spark.range(400, numPartitions=3 * spark.sparkContext.defaultParallelism)
    return df.selectExpr("id AS sk_id_curr", "id AS debt", "int(id >= 200) AS target")


@pytest.fixture(scope="module")
def forest(applicants):
    return fit_forest(applicants.coalesce(1), trees=2)


def test_forest_is_loaded_once_per_core_regardless_of_input_partitioning(
    spark, applicants, forest
):
    scored_df = forest.transform(applicants)
    assert scored_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    expected_df = with_score(
        forest.classifier, forest.preprocessor.transform(applicants)
    )
    assert_same_table(scored_df, expected_df.select(scored_df.columns))


def test_forest_streaming_scores_match_batch_scores(
    spark, applicants, forest, tmp_path
):
    source_dir, sink_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("source", "sink", "progress")
    )
    applicants.write.parquet(source_dir)
    scored_df = forest.transform(
        spark.readStream.schema(applicants.schema).parquet(source_dir)
    )
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.start(sink_dir).awaitTermination()
    assert_same_table(spark.read.parquet(sink_dir), forest.transform(applicants))
