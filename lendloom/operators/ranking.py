"""Ranks and running sums over groups too large for one task.

A plain window sends each group to a single task. Here the rows are range-partitioned by the sort
order. Windows run within each range, offset by the totals of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from lendloom.operators.frames import aggregate, with_columns
from lendloom.runtime import checkpointed

RANGE_ID = "_slice"

type Order = Sequence[Column | str]


def with_range_id(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``RANGE_ID``, a partition ID that follows the sort order and splits large groups evenly.

    Range boundaries are resampled for each plan, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        RANGE_ID, spark_partition_id()
    )


def with_running_sums(
    df: DataFrame,
    order_by: Order,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum and ``<name>_total`` for each named expression in ``value_exprs``.

    The running sum includes the current row. ``order_by`` must be unique within a group.
    """
    partitioned_df = checkpointed(with_range_id(df, order_by, group_cols))
    # Wrap the group keys in a struct to make the join below null-safe.
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(lit(0).alias("_all"), *group_cols)
    )

    offset_exprs = {}
    for name in value_exprs:
        offset_exprs[f"{name}_total"] = f"sum({name}) OVER (PARTITION BY _group)"
        offset_exprs[f"_{name}_before"] = (
            f"sum({name}) OVER (PARTITION BY _group ORDER BY {RANGE_ID}) - {name}"
        )
    total_exprs = {name: f"sum({expr})" for name, expr in value_exprs.items()}
    offsets_df = with_columns(
        aggregate(partitioned_df, ["_group", RANGE_ID], total_exprs), offset_exprs
    ).drop(*value_exprs)

    running_window = (
        Window.partitionBy("_group", RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(F.expr(expr)).over(running_window) + col(f"_{name}_before")
        for name, expr in value_exprs.items()
    }
    result_df = partitioned_df.join(offsets_df, ["_group", RANGE_ID]).withColumns(
        running_sums
    )
    return result_df.drop(
        "_group", RANGE_ID, *(f"_{name}_before" for name in value_exprs)
    )


def with_rank(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number within each group."""
    return with_running_sums(df, order_by, {name: "1"}, group_cols).drop(
        f"{name}_total"
    )


def top_n(df: DataFrame, order_by: Order, n: int, name: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, order_by: Order, n: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the per-group
    limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(f"rank <= {n}")


def abs_desc_order(expr: str) -> Column:
    """Sort by descending absolute value, nulls last, rounding to nine decimals to ignore noise."""
    return F.expr(f"round(abs({expr}), 9)").desc_nulls_last()
