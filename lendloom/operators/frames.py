"""Schema inspection and reshaping of wide DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import (
    alias_expressions,
    array,
    literal,
    quote,
    string_array,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(frame: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing_columns = [name for name in columns if name not in frame.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def numeric_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(frame, NumericType, exclude)


def float_columns(frame: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN and infinities."""
    return _columns_of_type(frame, (FloatType, DoubleType), ())


def text_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(frame, StringType, exclude)


def feature_columns(frame: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the names of the numeric and string columns usable as features, in schema order."""
    return _columns_of_type(frame, (NumericType, StringType), exclude)


def with_columns(frame: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    if not exprs:
        return frame
    return frame.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_constants(frame: DataFrame, schema: str, values: Sequence) -> DataFrame:
    """Add ``values`` as literal columns with the names and types given in ``schema``."""
    constant_exprs = {
        field.name: f"CAST({literal(value)} AS {field.dataType.simpleString()})"
        for field, value in zip(StructType.fromDDL(schema), values, strict=True)
    }
    return with_columns(frame, constant_exprs)


def aggregate(
    frame: DataFrame, group_keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by the key columns and compute named aggregates."""
    return frame.groupBy(*map(quote, group_keys)).agg(
        *map(F.expr, alias_expressions(agg_exprs))
    )


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return with_columns(
        frame, {name: finite_or_null(quote(name)) for name in float_columns(frame)}
    )


def aligned_column_exprs(
    frame: DataFrame, column_types: Mapping[str, str]
) -> dict[str, str]:
    """Build cast expressions in ``column_types`` order, using null for missing columns."""
    existing_columns = set(frame.columns)
    return {
        name: f"CAST({quote(name) if name in existing_columns else 'NULL'} AS {data_type})"
        for name, data_type in column_types.items()
    }


def double_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Build SQL expressions that cast each column to double."""
    return {name: f"double({quote(name)})" for name in columns}


def finite_value_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Build SQL expressions that replace each column's non-finite values with null."""
    return {name: finite_or_null(quote(name)) for name in columns}


def to_long(
    frame: DataFrame,
    keep: Sequence[str],
    value_exprs: Mapping[str, str],
    name_column: str,
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and expression: ``keep`` columns, name and ``value``."""
    id_columns = [quote(name) for name in keep]
    array_expr = array(value_exprs.values(), value_type)
    exploded_df = frame.selectExpr(
        *id_columns, f"posexplode({array_expr}) AS (_slot, value)"
    )
    return exploded_df.selectExpr(
        *id_columns, f"{string_array(value_exprs)}[_slot] AS {name_column}", "value"
    )


def with_null_row(frame: DataFrame) -> DataFrame:
    """Append a row of nulls so that per-column reports are complete even for empty input."""
    return union_all([frame, frame.sparkSession.range(1, numPartitions=1).select()])


def pack_into_array(frame: DataFrame, exprs: Collection[str]) -> DataFrame:
    """Pack the expressions into a single array column, ``cells``, and append a row of nulls.

    The extra row ensures that aggregates report every expression even for empty input. The union
    also keeps the wide projection out of the codegen loop that processes each array element.
    """
    single_row_df = frame.sparkSession.range(1, numPartitions=1)
    return frame.selectExpr(f"{array(exprs)} AS cells").union(
        single_row_df.selectExpr(f"array_repeat(NULL, {len(exprs)})")
    )


def aggregate_per_column(
    frame: DataFrame,
    value_exprs: Mapping[str, str],
    agg_exprs: Mapping[str, str],
    then: str = "value",
) -> DataFrame:
    """Apply the same aggregates of ``value`` to many columns, returning one row per ``column_name``.

    ``then`` is a SQL expression applied to each value before aggregation. It and the aggregates
    appear once in the query plan, regardless of the column count. The aggregates must ignore nulls.
    """
    values_df = pack_into_array(frame, value_exprs.values())
    values_df = with_columns(
        values_df.selectExpr("posexplode_outer(cells) AS (_slot, value)"),
        {"value": then},
    )
    return aggregate(values_df, ["_slot"], agg_exprs).selectExpr(
        f"{string_array(value_exprs)}[_slot] AS column_name", *map(quote, agg_exprs)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_tagged(frames: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        frame.selectExpr(f"{literal(tag)} AS {tag_column}", "*")
        for tag, frame in frames.items()
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def _columns_of_type(
    frame: DataFrame, data_types: type | tuple, exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, data_types) and field.name not in exclude
    ]
