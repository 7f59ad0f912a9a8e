"""Load job: convert the eight raw CSV tables to typed Parquet so they are parsed only once."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import array, literal, quote, struct
from lendloom.operators.frames import union_tagged
from lendloom.plans.feature_table import INPUT_TABLES
from lendloom.runtime import map_concurrently
from lendloom.sources import files
from lendloom.sources.store import Store
from lendloom.sources.tables import read_tables

LOAD_REPORT = "load_report"


def load_raw_tables(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> DataFrame:
    """Write each table to ``<output_folder>/<table>.parquet``, the input of all other jobs.

    A missing table or required column, a wrong field count, malformed quoting or a type mismatch
    fails the job before any table is published. Existing tables are never overwritten. Publishes
    and returns ``load_report``, the output of ``build_load_report`` for the stored tables.
    """
    target_paths = {
        name: files.join(output_folder, f"{name}.parquet") for name in INPUT_TABLES
    }
    if existing_paths := [
        path for path in target_paths.values() if files.exists(spark, path)
    ]:
        raise FileExistsError(
            f"{existing_paths[0]} exists already. Choose a new output folder."
        )
    tables = read_tables(spark, csv_folder, INPUT_TABLES)
    staging_paths = {
        name: files.join(output_folder, f"_draft-{uuid.uuid4().hex}") for name in tables
    }
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(staging_paths[name]), tables
    )
    for name, staging_path in staging_paths.items():
        files.rename(spark, staging_path, target_paths[name])

    stored_tables = read_tables(spark, output_folder, INPUT_TABLES)
    reports = {name: build_load_report(df) for name, df in stored_tables.items()}
    store = Store(spark, output_folder)
    store.write_report(LOAD_REPORT, union_tagged(reports, "source_table"))
    return store.read_table(LOAD_REPORT)


def build_load_report(df: DataFrame) -> DataFrame:
    """Compute per-column control totals in one aggregation, for reconciliation with the source.

    Numeric columns get the minimum, maximum and sum of their finite values. String columns get
    character and line feed counts.
    """

    def build_totals_expr(name: str, data_type: str) -> str:
        column = quote(name)
        is_string = data_type == "string"
        numeric_expr = "double(NULL)" if is_string else finite_or_null(column)
        length_expr = f"length({column})"
        string_metrics = {
            "characters": length_expr,
            "line_feeds": f"{length_expr} - length(replace({column}, '\\n'))",
        }
        return struct(
            {
                "column_name": literal(name),
                "data_type": literal(data_type),
                "row_count": "count(1)",
                "missing_count": f"count(1) - count({column})",
                **{
                    metric: f"{metric}({numeric_expr})"
                    for metric in ("min", "max", "sum")
                },
                **{
                    metric: f"coalesce(sum({expr}), 0)" if is_string else "bigint(NULL)"
                    for metric, expr in string_metrics.items()
                },
            }
        )

    totals_expr = array(
        build_totals_expr(name, data_type) for name, data_type in df.dtypes
    )
    return df.selectExpr(f"{totals_expr} AS columns").selectExpr(
        "inline_outer(columns)"
    )
