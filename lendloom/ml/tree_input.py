"""Preprocessing for boosted trees: engineered features and category bins, no imputation or scaling.

MLlib's trees reject NaN, so missing numeric values are encoded as ``MISSING_SENTINEL``, which is
below any real value and can be isolated by a split. However, splits are only evaluated at quantile
bin boundaries, and a rare sentinel would share its bin with real values. Such columns get an extra
0/1 missing indicator.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendloom.columns import FEATURES, NON_FEATURE_COLUMNS, TARGET
from lendloom.features.engineered import add_engineered_features
from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import alias_expressions, array, literal, string_array
from lendloom.ml.category_bins import CategoryBins
from lendloom.ml.dictionary import CODES_COLUMN, CategoryDictionary, count_categories
from lendloom.ml.persistence import JsonPersistence
from lendloom.operators.frames import (
    aligned_column_exprs,
    with_columns,
    numeric_columns,
    text_columns,
)
from lendloom.runtime import checkpointed, run_concurrently

MISSING_SENTINEL = -1e300
MAX_BINS = 64

# At or above this missing rate, missing values get their own bins, even with balanced class weights.
RARE_MISSING_THRESHOLD = 3 / MAX_BINS

_NUMBERS, _TEXTS = "_numbers", "_texts"


class EngineeredFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that applies ``add_engineered_features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_engineered_features(dataset)


@dataclass(frozen=True)
class FeatureLayout:
    """Names of a model's numeric and categorical features, including engineered features."""

    numbers: Sequence[str]
    texts: Sequence[str]

    @classmethod
    def of(cls, cleaned_df: DataFrame) -> Self:
        """Infer the layout from a training DataFrame."""
        features_df = add_engineered_features(cleaned_df)
        return cls(
            numeric_columns(features_df, NON_FEATURE_COLUMNS),
            text_columns(features_df, NON_FEATURE_COLUMNS),
        )

    @property
    def names(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [*self.numbers, *self.texts]

    @property
    def packed_texts(self) -> dict[str, str]:
        """SQL expressions that read each categorical feature from the output of ``pack``."""
        return {name: f"{_TEXTS}[{index}]" for index, name in enumerate(self.texts)}

    def pack(self, cleaned_df: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
        """Pack features into two arrays, treating absent columns as missing and ignoring extras.

        Downstream steps operate on two columns instead of hundreds, which keeps query planning
        cheap when fitting many folds and trials on the same packed DataFrame.
        """
        features_df = add_engineered_features(cleaned_df)
        numeric_exprs = aligned_column_exprs(
            features_df, dict.fromkeys(self.numbers, "double")
        ).values()
        text_exprs = aligned_column_exprs(
            features_df, dict.fromkeys(self.texts, "string")
        ).values()
        # A lambda over the array would run without codegen, as would all of its input expressions.
        filled_exprs = [
            f"coalesce({finite_or_null(expr)}, {literal(MISSING_SENTINEL)})"
            for expr in numeric_exprs
        ]
        array_exprs = {
            _NUMBERS: array(filled_exprs, "double"),
            _TEXTS: array(text_exprs, "string"),
        }
        return features_df.selectExpr(*keep, *alias_expressions(array_exprs))

    def narrow(self, packed: DataFrame, target_layout: Self) -> DataFrame:
        """Project the packed arrays onto a layout containing a subset of this layout's features.

        The projection runs on every training pass, so adjacent features are copied as one slice.
        """

        def build_subset_expr(
            column: str, source_names: Sequence[str], target_names: Sequence[str]
        ) -> str:
            offsets = [
                source_names.index(name) - index
                for index, name in enumerate(target_names)
            ]
            slices = []
            for offset, run in groupby(range(len(target_names)), offsets.__getitem__):
                indices = list(run)
                slices.append(
                    f"slice({column}, {indices[0] + offset + 1}, {len(indices)})"
                )
            return (
                f"concat({', '.join(slices)})" if slices else f"slice({column}, 1, 0)"
            )

        numeric_expr = build_subset_expr(_NUMBERS, self.numbers, target_layout.numbers)
        text_expr = build_subset_expr(_TEXTS, self.texts, target_layout.texts)
        return with_columns(packed, {_NUMBERS: numeric_expr, _TEXTS: text_expr})


@dataclass(frozen=True)
class FeatureCounts:
    """Counts needed to fit preprocessing, computed once per ``part`` (a subset such as a fold).

    Attributes:
        rows: Row counts by part and label.
        gaps: Missing value counts by part and numeric feature.
        categories: Row counts for each category by part and label.
    """

    rows: dict[tuple, int]
    gaps: dict[tuple, int]
    categories: DataFrame

    @classmethod
    def of(cls, layout: FeatureLayout, packed: DataFrame, part_expr: str = "0") -> Self:
        """Compute counts for rows packed by ``layout``, grouped by ``part_expr``."""
        label_expr = TARGET if TARGET in packed.columns else "0"
        parts_df = packed.selectExpr(
            f"{part_expr} AS part", f"{label_expr} AS label", _NUMBERS, _TEXTS
        )
        # With a non-outer explode, Spark would infer a non-empty array filter, and optimizing that
        # filter through a hundred expressions takes minutes.
        exploded_df = parts_df.selectExpr("part", f"posexplode_outer({_NUMBERS})")
        row_counts, missing_counts, category_counts_df = run_concurrently(
            packed.sparkSession,
            parts_df.groupBy("part", "label").count().collect,
            exploded_df.filter(col("col") == MISSING_SENTINEL)
            .groupBy("part", "pos")
            .count()
            .collect,
            lambda: checkpointed(
                count_categories(parts_df, layout.packed_texts, ["part", "label"])
            ),
        )
        return cls(
            {(part, label): count for part, label, count in row_counts},
            {
                (part, layout.numbers[index]): count
                for part, index, count in missing_counts
            },
            category_counts_df,
        )

    def preprocessor(
        self, layout: FeatureLayout, excluded_part: int | str | None = None
    ) -> "TreePreprocessorModel":
        """Fit on all parts except ``excluded_part``, for the original layout or a subset of it."""
        label_counts = Counter()
        missing_counts = Counter()
        for totals, part_counts in (
            (label_counts, self.rows),
            (missing_counts, self.gaps),
        ):
            for (part, key), count in part_counts.items():
                totals[key] += count * (part != excluded_part)
        rare_threshold = RARE_MISSING_THRESHOLD * label_counts.total()
        indicator_indices = [
            index
            for index, name in enumerate(layout.numbers)
            if 0 < missing_counts[name] < rare_threshold
        ]

        counts_df = (
            self.categories.filter(f"NOT part <=> {literal(excluded_part)}")
            .filter(col("column_name").isin(list(layout.texts)))
            .groupBy("column_name", "category")
            .agg(F.expr("sum(size) AS size"), F.expr("sum(size * label) AS positives"))
        )
        positive_rate = label_counts[1] / max(label_counts.total(), 1)
        dictionary, bins = run_concurrently(
            counts_df.sparkSession,
            lambda: CategoryDictionary.from_counts(counts_df, layout.texts),
            lambda: CategoryBins.from_counts(
                counts_df, layout.texts, positive_rate, MAX_BINS - 1
            ),
        )
        return TreePreprocessorModel(layout, dictionary, bins, indicator_indices)


class TreePreprocessor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the feature layout, categories and missing indicators from cleaned training data."""

    def _fit(self, dataset: DataFrame) -> "TreePreprocessorModel":
        layout = FeatureLayout.of(dataset)
        packed = layout.pack(
            dataset, keep=[TARGET] if TARGET in dataset.columns else []
        )
        return FeatureCounts.of(layout, packed).preprocessor(layout)


class TreePreprocessorModel(Model, JsonPersistence):
    """Adds the engineered columns and the ``features`` vector.

    The vector contains numeric features, category bins and missing indicators, in that order.

    Attributes:
        dictionary: Category codes used for reporting.
        bins: Category bins used as model input. Missing and unseen categories share an extra bin.
        marked: Indices of the numeric features that have a missing indicator.
    """

    def __init__(
        self,
        layout: FeatureLayout,
        dictionary: CategoryDictionary,
        bins: CategoryBins,
        marked: Sequence[int],
    ):
        super().__init__()
        self.layout = layout
        self.dictionary = dictionary
        self.bins = bins
        self.marked = list(marked)

    @property
    def slot_owners(self) -> list[int]:
        """The index in ``layout.names`` of the source feature for each vector slot."""
        return [*range(len(self.layout.names)), *self.marked]

    def encode(self, packed: DataFrame) -> DataFrame:
        """Replace the packed arrays with the feature vector."""
        bin_counts = [self.bins.widths[name] for name in self.layout.texts]
        attributes = {"num_attrs": len(self.slot_owners)}
        # Binary features stay numeric: the split is equivalent and does not need two training rows.
        if nominal_attributes := [
            {"idx": slot, "num_vals": num_bins + 1}
            for slot, num_bins in enumerate(bin_counts, start=len(self.layout.numbers))
            if num_bins > 1
        ]:
            attributes["attrs"] = {"nominal": nominal_attributes}
        bin_exprs = [
            f"coalesce({CODES_COLUMN}[{index}], {num_bins})"
            for index, num_bins in enumerate(bin_counts)
        ]
        indicator_exprs = [
            f"double({_NUMBERS}[{slot}] = {literal(MISSING_SENTINEL)})"
            for slot in self.marked
        ]
        feature_array = F.expr(
            f"concat({_NUMBERS}, {array([*bin_exprs, *indicator_exprs], 'double')})"
        )
        vector = array_to_vector(feature_array).alias(
            FEATURES, metadata={"ml_attr": attributes}
        )
        binned_df = self.bins.with_bins(packed, self.layout.packed_texts)
        return binned_df.select("*", vector).drop(_NUMBERS, _TEXTS, CODES_COLUMN)

    def with_values(self, packed: DataFrame, output_column: str) -> DataFrame:
        """Add a feature array for reporting, with categories as codes and missing values as null."""
        numeric_expr = f"transform({_NUMBERS}, number -> nullif(number, {literal(MISSING_SENTINEL)}))"
        encoded_df = self.dictionary.with_codes(packed, self.layout.packed_texts)
        values_expr = f"concat({numeric_expr}, CAST({CODES_COLUMN} AS array<double>))"
        return with_columns(encoded_df, {output_column: values_expr}).drop(CODES_COLUMN)

    def feature_cells(self, cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot the model's features to one ``value`` per input row and ``feature``."""
        values_df = self.with_values(self.layout.pack(cleaned_df, keep), "_values")
        name_expr = f"{string_array(self.layout.names)}[pos] AS feature"
        exploded_df = values_df.selectExpr(*keep, "posexplode_outer(_values)")
        return exploded_df.selectExpr(*keep, name_expr, "col AS value")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(self.layout.pack(dataset))

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {
            "numbers": list(self.layout.numbers),
            "texts": list(self.layout.texts),
            "dictionary": self.dictionary.save_state(path),
            "bins": self.bins.save_state(path),
            "marked": self.marked,
        }

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        layout = FeatureLayout(state["numbers"], state["texts"])
        dictionary = CategoryDictionary.load_state(spark, path, state["dictionary"])
        bins = CategoryBins.load_state(spark, path, state["bins"])
        return cls(layout, dictionary, bins, state["marked"])
