"""Tests for column pruning when preparing a wide table for training."""

from lendloom.ml.boosting import TrainingTable
from lendloom.operators.sampling import with_folds
from tests.support import assert_same_table, get_physical_plan


def test_fold_assignment_reads_only_key_and_label_columns(spark, store):
    source_df = spark.range(100).selectExpr(
        "id AS sk_id_curr", "id % 2 AS target", "id * 2 AS x"
    )
    store.write_table("rows", source_df)
    plans = []

    def assign_folds(df):
        plans.append(get_physical_plan(df.select("sk_id_curr", "target")))
        return with_folds(df, "sk_id_curr", "target")

    training_table = TrainingTable.of(store.read_table("rows"), assign_folds)
    assert "ReadSchema: struct<sk_id_curr:bigint,target:bigint>" in plans[0]
    assert_same_table(
        *(
            df.select("sk_id_curr", "fold")
            for df in (training_table.rows, assign_folds(source_df))
        )
    )
