"""Test the concurrency limit for fitting cross-validation folds."""

from lendloom.ml import validation


def test_concurrent_fits_are_limited_by_max_cells_per_core(spark, monkeypatch):
    df = spark.range(100 * spark.sparkContext.defaultParallelism)
    labeled_df = df.selectExpr("id AS sk_id_curr", "id AS x", "id % 2 AS target")
    fold_table = validation.build_fold_table(labeled_df, folds=4)
    fit_cells_per_core = 75 * len(fold_table.layout.names)

    def get_concurrency(max_cells_per_core):
        monkeypatch.setattr(
            validation, "MAX_CELLS_PER_CORE", max_cells_per_core, raising=False
        )
        folds = validation.Folds.of(fold_table, 4, concurrent_fits=3)
        assert len(folds.prepared) == 4
        return folds.concurrent_fits

    assert [
        get_concurrency(limit)
        for limit in (1, 2 * fit_cells_per_core, 9 * fit_cells_per_core)
    ] == [1, 2, 3]
