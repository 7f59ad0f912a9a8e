"""Row-wise features that are computed only when their input columns exist."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendloom.functions.scalar import ratio
from lendloom.functions.sql import alias_expressions
from lendloom.operators.frames import with_columns


@dataclass(frozen=True)
class Feature:
    """A derived column's name, SQL expression and required input columns."""

    name: str
    formula: str
    needs: tuple[str, ...] = ()


def build_ratio_features(ratio_specs: Mapping[str, tuple[str, str]]) -> list[Feature]:
    """Build ratio features from a mapping of ``name: (numerator, divisor)``."""
    return [
        Feature(name, ratio(*operands), operands)
        for name, operands in ratio_specs.items()
    ]


def get_computable_formulas(
    df: DataFrame, features: Iterable[Feature]
) -> dict[str, str]:
    """Return SQL expressions, keyed by name, for features whose input columns exist in ``df``."""
    columns = set(df.columns)
    return {
        feature.name: feature.formula
        for feature in features
        if columns.issuperset(feature.needs)
    }


def add_features(df: DataFrame, features: Iterable[Feature]) -> DataFrame:
    """Add or recompute the computable features in one projection."""
    return with_columns(df, get_computable_formulas(df, features))


def select_features(
    df: DataFrame, keep_cols: Sequence[str], features: Iterable[Feature]
) -> DataFrame:
    """Select ``keep_cols`` followed by the computable features."""
    return df.selectExpr(
        *keep_cols, *alias_expressions(get_computable_formulas(df, features))
    )
