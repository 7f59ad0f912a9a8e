"""Read and write CSV tables with headers, in a dialect that round-trips strings and doubles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StringType, StructField, StructType

from lendloom.functions import csv_text
from lendloom.functions.sql import alias_expressions, literal, quote
from lendloom.sources.csv_records import read_records

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With column pruning, the parser would count only the fields that a query selects.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# The names Spark and pandas give to a saved row index, i.e. an empty first header field.
_UNNAMED = "_c0"
_INDEX_NAMES = (_UNNAMED, "Unnamed: 0")


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed unambiguously."""


def write_csv(df: DataFrame, path: str, max_file_cells: int | None = None) -> None:
    """Write CSV files to a new folder, with headers and without a row index.

    If ``max_file_cells`` is set, each file is limited to roughly that many values.
    """
    writer = df.write.options(**_DIALECT, lineSep="\n")
    if max_file_cells:
        writer = writer.option(
            "maxRecordsPerFile", max(1, max_file_cells // len(df.columns))
        )
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same schema.

    Column names are lowercased, missing-value tokens become null and a leading row index is
    dropped. Columns listed in ``types`` are cast to that type, and an invalid value fails the job.
    The remaining types are inferred in one extra pass. A wrong field count or malformed quoting
    also fails the job, regardless of which columns are selected.

    Large files are split across tasks even if quoted fields contain line breaks. Multiline records
    are reassembled via the shared scratch folder, or raise an error if ``multiline`` is false.
    """
    can_parse_by_line = _can_parse_by_line(spark, path, multiline)
    raw_schema = (
        spark.read.options(**_DIALECT, **_STRICT_OPTIONS, multiLine=multiline)
        .csv(path)
        .schema
    )
    first_column, *other_columns = raw_schema.names
    names = other_columns if first_column in _INDEX_NAMES else raw_schema.names
    # Headers can be validated against the first file's only if every column is named.
    if can_parse_by_line:
        reader = spark.read.options(
            **_DIALECT, **_STRICT_OPTIONS, enforceSchema=first_column == _UNNAMED
        )
        raw_df = reader.schema(raw_schema).csv(path)
    else:
        raw_df = read_records(
            spark, path, raw_schema.names, check_headers=first_column != _UNNAMED
        )
    string_df = raw_df.selectExpr(
        alias_expressions(
            {name.lower(): csv_text.present(quote(name)) for name in names}
        )
    )

    types = dict(types or {})
    types |= _infer_types(
        string_df, [name for name in string_df.columns if name not in types]
    )
    return _cast_columns(string_df, types)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` with a known schema, avoiding an upfront file scan."""
    raw_schema = StructType([StructField(name, StringType()) for name in schema.names])
    raw_df = spark.read.options(**_DIALECT, multiLine=True).schema(raw_schema).csv(path)
    string_df = raw_df.selectExpr(
        alias_expressions(
            {name: csv_text.present(quote(name)) for name in schema.names}
        )
    )
    return _cast_columns(
        string_df, {field.name: field.dataType.simpleString() for field in schema}
    )


def _can_parse_by_line(spark: SparkSession, path: str, multiline: bool) -> bool:
    """Check whether Spark can parse the files line by line, using a parallel scan for open quotes.

    Line-by-line parsing also skips whitespace-only lines, which are values in a one-column table.
    """
    parity = csv_text.quote_parity("value")
    blank_pattern = literal(r"\A[\x00-\x20]++\z")
    flagged_lines = spark.read.text(path).where(
        f"{parity} = 1 OR {multiline} AND value RLIKE {blank_pattern}"
    )
    by_file = flagged_lines.selectExpr(
        "_metadata.file_path", f"{parity} AS odd"
    ).groupBy("file_path")
    flagged_files = by_file.agg(
        expr(f"sum(odd) % 2 = 1 OR NOT {multiline}").alias("broken")
    )
    flagged_file = flagged_files.orderBy(desc("broken")).first()
    if flagged_file and flagged_file.broken:
        raise MalformedCsvError(f"{flagged_file.file_path} has an unclosed quote.")
    return flagged_file is None


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        alias_expressions({name: _parse_expr(name, types[name]) for name in df.columns})
    )


def _infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    type_exprs = [
        csv_text.inferred_type(
            f"max({csv_text.type_level(field)})", f"count_if({field} IS NULL)"
        )
        for field in (f"replace({quote(name)}, 'Infinity', 'inf')" for name in columns)
    ]
    return dict(zip(columns, df.selectExpr(type_exprs).first()))


def _parse_expr(name: str, data_type: str) -> str:
    field = quote(name)
    if data_type == "string":
        return field
    # Tools without nullable integers write them as floats, e.g. 3.0.
    integer_part = f"regexp_replace({field}, '[.]0*$', '')"
    error_expr = (
        f"raise_error(concat({literal(f'{name} must be {data_type}, not: ')}, {field}))"
    )
    return (
        f"CASE WHEN {field} IS NOT NULL THEN coalesce("
        f"try_cast({field} AS {data_type}), try_cast({integer_part} AS {data_type}), {error_expr}) END"
    )
