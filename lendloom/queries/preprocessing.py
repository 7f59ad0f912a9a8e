"""Preprocessing fitted on the training set and applied to both train and test."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import DATASET, NON_FEATURE_COLUMNS
from lendloom.features.cleaning import clean, nullify_placeholders
from lendloom.functions.sql import alias_expressions, quote
from lendloom.ml.design_matrix import DesignMatrix, DesignMatrixModel
from lendloom.ml.dictionary import CODES_COLUMN, CategoryDictionary
from lendloom.operators.frames import numeric_columns, text_columns
from lendloom.queries.inputs import (
    ROW_KEY,
    create_scratch_store,
    read_repartitioned_applications,
    read_repartitioned_train,
)

_IS_TRAIN = f"{DATASET} = 'train'"


def fit_preprocessing_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's role, fill value, missing indicator and scale after save and reload."""
    model = DesignMatrix(scaleNumeric=True).fit(
        nullify_placeholders(read_repartitioned_train(spark, folder))
    )
    return _save_and_reload(spark, model).state_table(spark).drop("indicator_scale")


def impute_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric features with the training median and add missing indicators."""
    df, model = _fit_preprocessing(spark, folder, numeric_columns)
    return model.imputed_cells(df, "numeric", ROW_KEY)


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Scale imputed numeric features and their indicators by training stddev, without centring."""
    df, model = _fit_preprocessing(spark, folder, numeric_columns)
    return model.numeric_cells(df, ROW_KEY)


def impute_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Impute binary features with the training mode and add missing indicators."""
    df, model = _fit_preprocessing(
        spark, folder, numeric_columns, numeric_fill="constant"
    )
    return model.imputed_cells(df, "binary", ROW_KEY)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode string features using the training categories, returning the active index."""
    df, model = _fit_preprocessing(spark, folder, text_columns)
    return model.one_hot_cells(df, ROW_KEY)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's non-zero design matrix entries, using the saved preprocessor."""
    df = clean(read_repartitioned_applications(spark, folder))
    model = DesignMatrix(scaleNumeric=True).fit(df.filter(_IS_TRAIN))
    return _save_and_reload(spark, model).nonzero_cells(df, ROW_KEY)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode string features by sorted training category; null if missing or unseen."""
    df = nullify_placeholders(read_repartitioned_applications(spark, folder))
    category_exprs = {
        name: quote(name) for name in text_columns(df, NON_FEATURE_COLUMNS)
    }
    dictionary = CategoryDictionary.fit(df.filter(_IS_TRAIN), category_exprs)
    code_exprs = {
        name: f"{CODES_COLUMN}[{index}]" for index, name in enumerate(category_exprs)
    }
    return dictionary.with_codes(df, category_exprs).selectExpr(
        *ROW_KEY, *alias_expressions(code_exprs)
    )


def _fit_preprocessing(
    spark: SparkSession,
    folder: str,
    column_selector: Callable,
    numeric_fill: str = "median",
) -> tuple[DataFrame, DesignMatrixModel]:
    """Return all applications and a preprocessor fitted on only the selected training columns."""
    df = nullify_placeholders(read_repartitioned_applications(spark, folder))
    train_df = df.filter(_IS_TRAIN).selectExpr(
        *map(quote, column_selector(df, NON_FEATURE_COLUMNS))
    )
    return df, DesignMatrix(scaleNumeric=True, numericFill=numeric_fill).fit(train_df)


def _save_and_reload(
    spark: SparkSession, model: DesignMatrixModel
) -> DesignMatrixModel:
    store = create_scratch_store(spark)
    store.write_model("preprocessing", model)
    return store.read_model("preprocessing", DesignMatrixModel)
