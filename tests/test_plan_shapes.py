"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from lendloom.ml.tree_input import FeatureLayout
from lendloom.queries import applications, histories, inputs, score_quality
from lendloom.sources.tables import repartition_if_small
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (applications.clean_applications, 0),
        (histories.payment_behaviour, 0),
        (histories.installment_features, 2),
        (histories.pos_cash_features, 2),
        (histories.bureau_features, 2),
        (histories.previous_features, 2),
        (histories.history_ratios, 6),
    ],
)
def test_each_table_is_shuffled_at_most_once(spark, tiny_folder, query, shuffles):
    assert get_physical_plan(query(spark, tiny_folder)).count("Exchange") == shuffles


def test_feature_plan_avoids_python_udfs_and_expensive_operators(spark, tiny_folder):
    plan = get_physical_plan(inputs.build_all_features(spark, tiny_folder))
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|collect_|Window|Expand", plan
    )
    assert plan.count("FileScan") == 8


def test_selecting_labels_does_not_scan_history_tables(spark, tiny_folder):
    labels_df = inputs.build_training_features(spark, tiny_folder).select(
        "sk_id_curr", "target"
    )
    assert get_physical_plan(labels_df).count("FileScan") == 1


@pytest.mark.parametrize(("rows", "shuffles"), [(1000, 0), (1_000_000, 1)])
def test_single_file_is_repartitioned_only_above_size_threshold(
    spark, tmp_path, rows, shuffles
):
    path = str(tmp_path / "one file")
    spark.range(rows, numPartitions=1).selectExpr("xxhash64(id) AS key").write.parquet(
        path
    )
    plan = get_physical_plan(repartition_if_small(spark.read.parquet(path), "key"))
    assert plan.count("Exchange") == shuffles


def test_scan_prunes_unused_columns(spark, tiny_folder):
    plan = get_physical_plan(histories.delinquency_profile(spark, tiny_folder))
    assert "ReadSchema: struct<sk_id_bureau:bigint,status:string>" in plan


@pytest.mark.parametrize("query", [score_quality.roc_auc, score_quality.roc_curve])
def test_score_windows_are_partitioned_by_slice(spark, tiny_folder, query):
    plan = get_physical_plan(query(spark, tiny_folder))
    windows = re.findall(r"Window .*(?:_score|threshold)#.*", plan)
    assert windows
    assert all("_slice#" in window for window in windows)


def test_feature_projection_avoids_higher_order_functions(spark):
    packed_df = spark.range(1).selectExpr(
        "array(id, 1, 2, 3, 4) AS _numbers", "array('x') AS _texts"
    )
    projected_df = FeatureLayout(list("abcde"), ["t"]).narrow(
        packed_df, FeatureLayout(list("debac"), [])
    )
    assert "lambdafunction" not in get_physical_plan(projected_df)
    assert projected_df.collect() == [([3, 4, 1, 0, 2], [])]
