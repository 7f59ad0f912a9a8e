"""Ingest delivered CSV files with inconsistent headers and possibly malformed lines.

Spark's CSV reader applies one schema to all files and cannot report which line failed to parse.
Here a delivery is a table of lines (``line_id``, ``file_name``, ``line_no``, ``line``) in which
line 1 of each file is its header, and parsing is a projection over that table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions import csv_text
from lendloom.functions.sql import alias_expressions, array, literal, quote
from lendloom.operators.frames import aggregate, with_columns
from lendloom.operators.joins import lookup_join
from lendloom.operators.ranking import with_rank

_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a table of numbered lines. Large files are read in parallel."""
    lines = spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line",
    )
    numbered_df = with_rank(lines, ["block_start", "line_id"], ["file_name"], "line_no")
    return numbered_df.select(*_LINE_COLUMNS)


def parse_lines(lines: DataFrame, key: str, types: Mapping[str, str]) -> DataFrame:
    """Parse each line into the declared schema, using the header of its own file.

    ``key`` is a required bigint column, and ``types`` maps the other columns to ``string`` or
    ``double``. Each line gets an ``outcome``: header, empty, accepted or rejected. Accepted lines
    have the declared columns populated; rejected lines keep the raw ``line`` and get a ``reason``.
    """
    columns = [key, *types]
    lower_names = "transform(names, name -> lower(name))"
    positions = array(
        f"int(array_position({lower_names}, {literal(name)})) - 1" for name in columns
    )
    layouts = _extract_headers(lines).selectExpr(
        "file_name", "size(names) AS width", f"{positions} AS places"
    )
    joined_df = lookup_join(lines, layouts, "file_name", spread_by="line_no")

    split_df = with_columns(joined_df, {"fields": csv_text.split_fields("line")})
    string_df = with_columns(
        split_df,
        {
            name: csv_text.present(f"get(fields, places[{i}])")
            for i, name in enumerate(columns)
        },
    )
    validated_df = with_columns(string_df, {"reason": _rejection_reason(key, types)})
    outcome_expr = """CASE
        WHEN line = '' THEN 'empty'
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN line_no = 1 THEN 'header'
        ELSE 'accepted'
    END"""
    cast_exprs = {
        name: f"if(reason IS NULL AND line_no != 1, try_cast({quote(name)} AS {data_type}), NULL)"
        for name, data_type in {key: "bigint", **types}.items()
    }
    return validated_df.selectExpr(
        "line_id",
        "file_name",
        "line_no",
        f"{outcome_expr} AS outcome",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        *alias_expressions(cast_exprs),
    )


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all its well-formed lines.

    Fields are aggregated by file, field count and position before the join with the headers, so
    the lines themselves are never shuffled.
    """
    fields = (
        lines.filter("line_no != 1 AND line != ''")
        .selectExpr("file_name", f"{csv_text.split_fields('line')} AS fields")
        .selectExpr("file_name", "size(fields) AS line_width", "fields")
        .selectExpr(
            "file_name", "line_width", "posexplode_outer(fields) AS (position, field)"
        )
    )
    field_stats = aggregate(
        with_columns(fields, {"field": csv_text.present("field")}),
        ["file_name", "line_width", "position"],
        {
            "lines": "count(position)",
            "value_count": "count(field)",
            "level": f"max({csv_text.type_level('field')})",
        },
    )
    header_columns = _extract_headers(lines).selectExpr(
        "file_name", "size(names) AS width", "posexplode(names) AS (position, name)"
    )
    width_filter = "FILTER (WHERE line_width <= width)"
    column_stats = aggregate(
        header_columns.join(field_stats, ["file_name", "position"], "left"),
        ["file_name", "position", "name"],
        {
            "lines": f"coalesce(sum(lines) {width_filter}, 0)",
            "value_count": f"coalesce(sum(value_count) {width_filter}, 0)",
            "level": f"max(level) {width_filter}",
        },
    )
    # Every line has a first field, so the maximum count per file equals its line count.
    stats_with_missing = with_columns(
        column_stats,
        {"missing_count": "max(lines) OVER (PARTITION BY file_name) - value_count"},
    )
    return stats_with_missing.selectExpr(
        "file_name",
        "position",
        "if(name = '', concat('Unnamed: ', position), name) AS column_name",
        f"{csv_text.inferred_type('level', 'missing_count')} AS inferred_type",
        "value_count",
        "missing_count",
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.filter("line_no = 1 AND line != ''")
    headers = first_lines.selectExpr(
        "file_name", f"{csv_text.split_fields('line')} AS names"
    )
    return headers.filter("names IS NOT NULL")


def _rejection_reason(key: str, types: Mapping[str, str]) -> str:
    numeric_checks = " ".join(
        f"WHEN NOT {csv_text.is_decimal(quote(name))} THEN {literal(f'{name} is not a number')}"
        for name, data_type in types.items()
        if data_type == "double"
    )
    return f"""CASE
        WHEN line = '' THEN NULL
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN line_no = 1 THEN NULL
        WHEN width IS NULL THEN 'file has no header'
        WHEN size(fields) > width THEN 'more fields than the header'
        WHEN {csv_text.as_integer(quote(key))} IS NULL THEN {literal(f"{key} is not an integer")}
        {numeric_checks}
    END"""
