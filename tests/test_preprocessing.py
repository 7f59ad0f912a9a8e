"""Tests for preprocessing stages: imputation, scaling, encoding and persistence."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from lendloom.ml.category_bins import CategoryBins
from lendloom.ml.design_matrix import DesignMatrix, DesignMatrixModel
from lendloom.ml.dictionary import (
    CODES_COLUMN,
    MAX_INLINE_CATEGORIES,
    CategoryDictionary,
)
from lendloom.ml.tree_input import (
    EngineeredFeatures,
    TreePreprocessor,
    TreePreprocessorModel,
)
from tests.support import INF, NAN, assert_same_table, collect_by_key, values

SCHEMA = "sk_id_curr int, x double, two int, blank double, word string"
TRAIN_ROWS = [
    (1, 1, 7, None, "b"),
    (2, 2, 4, NAN, "a"),
    (3, 3, 7, None, "a"),
    (4, 10, 4, None, None),
    (5, INF, None, None, None),
]
TEST_ROWS = [(6, None, 5, 1, "b"), (7, 0, None, 1, None), (8, 4, 7, 1, "unseen")]


def vectors(model, df):
    return [
        list(vec.toArray())
        for vec in values(model.transform(df), "features", "sk_id_curr")
    ]


def test_design_matrix_imputes_adds_missing_indicators_and_one_hot_encodes(
    spark, table
):
    model = DesignMatrix().fit(table(TRAIN_ROWS, SCHEMA))
    assert values(model.slots(spark), "feature", "position") == [
        "numeric__x",
        "numeric__missingindicator_x",
        "binary__two",
        "binary__missingindicator_two",
        "categorical__word_a",
        "categorical__word_b",
    ]
    assert vectors(model, table(TEST_ROWS, SCHEMA)) == [
        [2.5, 1, 5, 0, 0, 1],
        [0, 0, 4, 1, 1, 0],
        [4, 0, 7, 0, 0, 0],
    ]


def test_scales_to_unit_variance_without_centering(table):
    train_df = table(TRAIN_ROWS, SCHEMA).selectExpr("sk_id_curr", "x", "0.1D AS same")
    matrix = np.array(vectors(DesignMatrix(scaleNumeric=True).fit(train_df), train_df))
    imputed = np.array([1, 2, 3, 10, 2.5])
    np.testing.assert_allclose(
        matrix.T, [imputed / imputed.std(), [0.1] * 5, [0, 0, 0, 0, 2.5]]
    )


def test_column_with_rare_third_value_is_numeric_not_binary(spark):
    df = spark.range(1000).selectExpr(
        "if(id = 0, 0.5, id % 2) AS three", "1e15 + id % 2 AS two"
    )
    assert [state.role for state in DesignMatrix().fit(df).states] == [
        "numeric",
        "binary",
    ]


@pytest.mark.parametrize(
    ("strategy", "fills"),
    [("mean", [4, 5.5]), ("most_frequent", [1, 4]), ("constant", [0, 0])],
)
def test_alternative_imputation_strategies(table, strategy, fills):
    estimator = DesignMatrix(
        numericFill=strategy,
        binaryFill=strategy,
        textFill="constant",
        addIndicators=False,
    )
    train_df = table(TRAIN_ROWS, SCHEMA)
    assert vectors(estimator.fit(train_df), train_df)[-1] == [*fills, 0, 0, 1]


def test_unknown_imputation_strategy_raises(table):
    with pytest.raises(ValueError, match="Unknown fill strategy 'guess'"):
        DesignMatrix(numericFill="guess").fit(table(TRAIN_ROWS, SCHEMA))


def test_pipeline_save_load_round_trip(table, tmp_path):
    pipeline = Pipeline(stages=[EngineeredFeatures(), DesignMatrix(scaleNumeric=True)])
    model = pipeline.fit(table(TRAIN_ROWS, SCHEMA))
    test_df = table(TEST_ROWS, SCHEMA)
    model.save(str(tmp_path / "model"))
    assert vectors(PipelineModel.load(str(tmp_path / "model")), test_df) == vectors(
        model, test_df
    )


def test_inline_and_distributed_dictionaries_match(table, many_partitions):
    categories = ["b", "", "B", "é", "e\u0301", "\uffff", "𝒳", "it's", "b ", "𝒳", "b"]
    train_df = table(
        [(value, None) for value in [*categories, None]], "word string, blank string"
    )
    exprs = {"word": "word", "blank": "blank"}
    inline, distributed = (
        CategoryDictionary.fit(train_df, exprs, limit) for limit in (100, 2)
    )

    assert inline.inline["word"] == sorted(set(categories))
    assert distributed.inline is None
    assert inline.sizes == distributed.sizes == {"word": 9, "blank": 0}
    assert inline.modes == distributed.modes == {"word": "b", "blank": None}
    df = train_df.union(table([("new", "new")], "word string, blank string")).distinct()
    codes = [
        collect_by_key(encoder.with_codes(df, exprs), "word")
        for encoder in (inline, distributed)
    ]
    assert codes[0] == codes[1]
    assert codes[0]["new"][CODES_COLUMN] == codes[0][None][CODES_COLUMN] == [None, None]


@pytest.mark.parametrize("max_inline", [100, 2])
def test_categories_are_binned_by_default_rate(table, max_inline):
    category_counts = [
        ("a", 10, 9),
        ("b", 10, 0),
        ("c", 10, 6),
        ("d", 10, 1),
        ("rare", 2, 2),
    ]
    schema = "column_name string, category string, size bigint, positives bigint"
    counts = table([("word", *row) for row in category_counts], schema)
    bins = CategoryBins.from_counts(
        counts, ["word", "blank"], 0.4, bins=3, max_inline=max_inline
    )
    assert bins.widths == {"word": 3, "blank": 1}
    binned_df = bins.with_bins(
        table(zip([*"abcd", "rare", "unseen"]), "word string"), {"word": "word"}
    )
    assert values(binned_df, CODES_COLUMN, "word") == [[2], [1], [2], [1], [0], [None]]


def test_high_cardinality_preprocessors_save_load_round_trip(spark, store):
    size = MAX_INLINE_CATEGORIES + 50
    df = spark.range(size).selectExpr(
        "id AS sk_id_curr", "format_string('%05d', id) AS word"
    )
    store.write_model("design", DesignMatrix().fit(df))
    store.write_model("trees", TreePreprocessor().fit(df))

    nonzero_df = store.read_model("design", DesignMatrixModel).nonzero_cells(
        df, ["sk_id_curr"]
    )
    assert values(nonzero_df, "position", "sk_id_curr") == list(range(size))
    encoded_df = store.read_model("trees", TreePreprocessorModel).feature_cells(
        df, ["sk_id_curr"]
    )
    assert values(encoded_df, "value", "sk_id_curr") == list(range(size))


def test_tree_input_is_aligned_to_training_schema(table):
    model = TreePreprocessor().fit(table(TRAIN_ROWS, SCHEMA))
    drifted_df = table(
        [("b", 1, "extra", 7), ("unseen", 2, "extra", NAN)],
        "word string, sk_id_curr int, note string, x double",
    )
    expected = [(1, "x", 7), (1, "word", 1), (2, "x", None), (2, "word", None)]
    expected += [
        (key, missing_col, None) for key in (1, 2) for missing_col in ("two", "blank")
    ]
    assert_same_table(
        model.feature_cells(drifted_df, ["sk_id_curr"]),
        table(expected, "sk_id_curr int, feature string, value double"),
    )
