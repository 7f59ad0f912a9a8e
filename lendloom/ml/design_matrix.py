"""Design matrix for linear models and forests: imputation, missing indicators, one-hot encoding."""

from collections.abc import Sequence
from dataclasses import asdict, astuple
from itertools import accumulate
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, unwrap_udt

from lendloom.columns import FEATURES, NON_FEATURE_COLUMNS
from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import array, literal, quote, struct
from lendloom.ml.dictionary import CODES_COLUMN, CategoryDictionary
from lendloom.ml.imputation import (
    ColumnState,
    fit_numeric_columns,
    fit_categorical_columns,
)
from lendloom.ml.persistence import JsonPersistence
from lendloom.operators.frames import (
    numeric_columns,
    small_frame,
    text_columns,
    to_long,
)
from lendloom.operators.joins import lookup_join
from lendloom.runtime import run_concurrently


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class DesignMatrix(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits roles, fill values, scales and categories for numeric and string columns."""

    excludeCols = _make_param(
        "excludeCols", "columns that are no features", TypeConverters.toListString
    )
    scaleNumeric = _make_param(
        "scaleNumeric", "divide by the deviation", TypeConverters.toBoolean
    )
    addIndicators = _make_param(
        "addIndicators", "mark filled numbers", TypeConverters.toBoolean
    )
    numericFill = _make_param(
        "numericFill", "strategy for numeric columns", TypeConverters.toString
    )
    binaryFill = _make_param(
        "binaryFill", "strategy for two-valued columns", TypeConverters.toString
    )
    textFill = _make_param(
        "textFill", "strategy for text columns", TypeConverters.toString
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            excludeCols=list(NON_FEATURE_COLUMNS),
            scaleNumeric=False,
            addIndicators=True,
            numericFill="median",
            binaryFill="most_frequent",
            textFill="most_frequent",
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "DesignMatrixModel":
        get_param = self.getOrDefault
        numeric_cols = numeric_columns(dataset, get_param("excludeCols"))
        categorical_exprs = {
            name: quote(name)
            for name in text_columns(dataset, get_param("excludeCols"))
        }
        strategies = {
            "numeric": get_param("numericFill"),
            "binary": get_param("binaryFill"),
        }
        numeric_states, (categorical_states, dictionary) = run_concurrently(
            dataset.sparkSession,
            lambda: fit_numeric_columns(
                dataset, numeric_cols, strategies, get_param("addIndicators")
            ),
            lambda: fit_categorical_columns(
                dataset, categorical_exprs, get_param("textFill")
            ),
        )
        states = {
            state.column_name: state for state in numeric_states + categorical_states
        }
        ordered_states = [states[name] for name in dataset.columns if name in states]
        return DesignMatrixModel(ordered_states, dictionary, get_param("scaleNumeric"))


class DesignMatrixModel(Model, JsonPersistence):
    """Fitted model that adds the ``features`` vector column.

    Slots are ordered as numeric values, their missing indicators, binary values, their missing
    indicators, then each one-hot encoded categorical column. Unseen categories encode as all zeros.
    """

    def __init__(
        self,
        states: Sequence[ColumnState],
        dictionary: CategoryDictionary,
        scaled: bool,
    ):
        super().__init__()
        self.states = list(states)
        self.dictionary = dictionary
        self.scaled = scaled

    def state_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state with one row per input feature."""
        return small_frame(
            spark,
            map(astuple, self.states),
            "column_name string, role string, kept boolean, fill_number double, fill_text string, "
            "has_indicator boolean, scale double, indicator_scale double",
        )

    def imputed_cells(
        self, df: DataFrame, role: str, id_cols: Sequence[str]
    ) -> DataFrame:
        """Unpivot the numeric or binary columns to an imputed ``value`` and missing ``indicator``."""
        struct_exprs = {
            state.column_name: struct(
                {
                    "value": _imputed_value(state),
                    "indicator": (
                        _missing_indicator(state)
                        if state.has_indicator
                        else "int(NULL)"
                    ),
                }
            )
            for state in self._kept(role)
        }
        long_df = to_long(
            df,
            id_cols,
            struct_exprs,
            "column_name",
            "struct<value double, indicator int>",
        )
        return long_df.select(*id_cols, "column_name", "value.*")

    def numeric_cells(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot the numeric block to each ``feature`` and its ``value`` in the feature vector."""
        return to_long(df, id_cols, self._block("numeric"), "feature", "double")

    def one_hot_cells(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot categorical columns to the imputed ``category``, ``hot_position`` and ``width``."""
        categorical_exprs = self._filled_texts()
        struct_exprs = {
            name: struct(
                {
                    "category": expr,
                    "hot_position": f"{CODES_COLUMN}[{i}]",
                    "width": str(self.dictionary.sizes[name]),
                }
            )
            for i, (name, expr) in enumerate(categorical_exprs.items())
        }
        long_df = to_long(
            self.dictionary.with_codes(df, categorical_exprs),
            id_cols,
            struct_exprs,
            "column_name",
            "struct<category string, hot_position int, width int>",
        )
        return long_df.select(*id_cols, "column_name", "value.*")

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the ``position`` and ``feature`` name of each slot in the feature vector."""
        numeric_exprs = self._number_slots()
        categorical_cols = list(self._filled_texts())
        offsets = accumulate(
            (self.dictionary.sizes[name] for name in categorical_cols),
            initial=len(numeric_exprs),
        )
        offsets_df = small_frame(
            spark, zip(categorical_cols, offsets), "column_name string, start int"
        )
        categories_df = self.dictionary.entries(spark).join(
            broadcast(offsets_df), "column_name"
        )
        return small_frame(
            spark, enumerate(numeric_exprs), "position int, feature string"
        ).union(
            categories_df.selectExpr(
                "start + code", "concat('categorical__', column_name, '_', category)"
            )
        )

    def nonzero_cells(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the ``position``, ``feature`` and ``value`` of each nonzero matrix entry."""
        vectors_df = self.transform(df).select(
            *id_cols, unwrap_udt(FEATURES).alias("vector")
        )
        # Dense vectors store no indices, so generate them.
        indices_expr = "coalesce(vector.indices, sequence(0, size(vector.values) - 1))"
        entries_df = vectors_df.selectExpr(
            *id_cols,
            f"inline(arrays_zip({indices_expr}, vector.values)) AS (position, value)",
        )
        named_df = lookup_join(
            entries_df.filter("value != 0"),
            self.slots(df.sparkSession),
            "position",
            spread_by="*",
        )
        return named_df.select(*id_cols, "position", "feature", "value")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_exprs = self._number_slots()
        categorical_exprs = self._filled_texts()
        # Supply sizes as column metadata so the encoder and assembler don't have to scan the data.
        input_cols = [
            array_to_vector(F.expr(array(numeric_exprs.values(), "double"))).alias(
                "_numbers", metadata={"ml_attr": {"num_attrs": len(numeric_exprs)}}
            )
        ]
        index_cols = [f"_index_{i}" for i in range(len(categorical_exprs))]
        one_hot_cols = [f"_one_hot_{i}" for i in range(len(categorical_exprs))]
        for i, name in enumerate(categorical_exprs):
            # Map unseen categories to an extra last index, which the encoder drops.
            unseen_index = self.dictionary.sizes[name]
            nominal_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": unseen_index + 1}
            }
            index = F.expr(f"coalesce({CODES_COLUMN}[{i}], {unseen_index})")
            input_cols.append(index.alias(index_cols[i], metadata=nominal_metadata))

        df = self.dictionary.with_codes(dataset, categorical_exprs).select(
            "*", *input_cols
        )
        if categorical_exprs:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol=FEATURES
        )
        return assembler.transform(df).drop(
            "_numbers", CODES_COLUMN, *index_cols, *one_hot_cols
        )

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {
            "states": [asdict(state) for state in self.states],
            "dictionary": self.dictionary.save_state(path),
            "scaled": self.scaled,
        }

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        dictionary = CategoryDictionary.load_state(spark, path, state["dictionary"])
        return cls(
            [ColumnState(**fields) for fields in state["states"]],
            dictionary,
            state["scaled"],
        )

    def _kept(self, role: str) -> list[ColumnState]:
        return [state for state in self.states if state.kept and state.role == role]

    def _block(self, role: str) -> dict[str, str]:
        """Return SQL expressions for the numeric or binary role: all values, then all indicators."""

        def apply_scale(expr: str, scale: float | None) -> str:
            return f"{expr} / {literal(scale)}" if self.scaled and scale else expr

        states = self._kept(role)
        return {
            state.column_name: apply_scale(_imputed_value(state), state.scale)
            for state in states
        } | {
            f"missingindicator_{state.column_name}": apply_scale(
                _missing_indicator(state), state.indicator_scale
            )
            for state in states
            if state.has_indicator
        }

    def _number_slots(self) -> dict[str, str]:
        return {
            f"{role}__{name}": expr
            for role in ("numeric", "binary")
            for name, expr in self._block(role).items()
        }

    def _filled_texts(self) -> dict[str, str]:
        return {
            state.column_name: f"coalesce({quote(state.column_name)}, {literal(state.fill_text)})"
            for state in self._kept("categorical")
        }


def _imputed_value(state: ColumnState) -> str:
    return f"coalesce({finite_or_null(quote(state.column_name))}, {literal(state.fill_number)})"


def _missing_indicator(state: ColumnState) -> str:
    return f"int({finite_or_null(quote(state.column_name))} IS NULL)"
