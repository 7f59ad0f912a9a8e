"""Per-group minimum covariance determinant (MCD) estimation without sampling.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a group's centre and scatter on the
rows that are closest under its current estimate, which lowers the determinant. Here a step is one
aggregation: tasks sum row moments by group and narrow distance band, and bands are then selected
in order of increasing distance. No task collects a group's rows, and estimates stay in a DataFrame.

As in the regularised estimator of Boudt et al. (2020), the identity is added to every scatter
matrix. Columns should therefore be scaled so that a difference of 1 is ordinary variation. Constant
columns and very small groups then need no special handling.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from lendloom.llm.batches import Batches, build_output_schema, map_batches
from lendloom.llm.staging import group_by_struct_key, staged, stage_with_aggregate

_ESTIMATE_SCHEMA = "center array<double>, whitening array<double>, log_det double"
_BANDS_PER_DOUBLING = 16
_MAX_ITERATIONS = 30
# An estimate has converged when a step lowers its log-determinant by less than this.
_TOLERANCE = 0.01


def fit_mcd(df: DataFrame, columns: Sequence[str], support: float = 0.75) -> DataFrame:
    """Fit an MCD estimate per ``group`` and return ``group, center, whitening, log_det``.

    Each estimate uses the fraction ``support`` of its group's rows. Two runs are initialised at the
    mean, one with the classical scatter and one spherical, and the lower determinant is selected.
    ``whitening`` is the row-major lower triangle of the scatter matrix's inverse Cholesky factor.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must lie between 0.5 and 1.")
    initial_df = df.withColumns({"spherical": lit(False), "log_det": lit(math.inf)})
    classical_df = _refit(initial_df, lit(0), columns, 1.0)
    identity = lit(np.eye(len(columns))[np.tril_indices(len(columns))].tolist())
    active_df = staged(
        classical_df.withColumn("spherical", explode(lit([False, True])))
        .withColumn(
            "whitening", when(col("spherical"), identity).otherwise(col("whitening"))
        )
        .withColumn("log_det", lit(math.inf))
    )

    band = floor(
        log2(squared_mahalanobis_distance(columns) + 2.0**-10) * _BANDS_PER_DOUBLING
    )
    has_improved = col("previous") - col("log_det") >= _TOLERANCE
    iteration_dfs = []
    for _ in range(_MAX_ITERATIONS):
        refitted_df = _refit(df.join(active_df, "group"), band, columns, support)
        estimates_df, n_improved = stage_with_aggregate(
            refitted_df, count_if(has_improved)
        )
        iteration_dfs.append(estimates_df)
        if not n_improved:
            break
        active_df = estimates_df.filter(has_improved)
    best_estimate = F.min(struct("log_det", "center", "whitening")).alias("best")
    best_df = reduce(DataFrame.union, iteration_dfs).groupBy("group").agg(best_estimate)
    return staged(
        best_df.select("group", "best.center", "best.whitening", "best.log_det")
    )


def squared_mahalanobis_distance(columns: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance for rows already joined with their estimate."""
    whitening_index = count()
    whitened_exprs = (
        " + ".join(
            f"whitening[{next(whitening_index)}] * ({name} - center[{j}])"
            for j, name in leading_columns
        )
        for leading_columns in (
            list(enumerate(columns[: i + 1])) for i in range(len(columns))
        )
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(2000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _refit(
    df: DataFrame, band: Column, columns: Sequence[str], support: float
) -> DataFrame:
    """Refit estimates on the closest distance bands; ``previous`` is the old log-determinant."""
    products = [
        f"{columns[i]} * {columns[j]}" for i, j in zip(*np.tril_indices(len(columns)))
    ]
    moments = array(*(F.expr(f"sum({term})") for term in ("1D", *columns, *products)))
    keys = ["group", "spherical", "previous"]
    bands_df = (
        group_by_struct_key(
            df.withColumn("previous", col("log_det")), *keys, band.alias("band")
        )
        .agg(moments.alias("moments"))
        .select("key.*", "moments")
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("band", "moments"))).alias("bands"))
        .select(*keys, flatten("bands.moments").alias("moments"))
    )
    # Trimming a normal sample underestimates its scatter; the consistency factor corrects this.
    cutoff = chi_square_quantile(support, len(columns))
    consistency = support / chi_square_cdf(cutoff, len(columns) + 2)
    estimate = partial(
        _estimate_from_moments,
        width=len(columns),
        support=support,
        consistency=consistency,
    )
    return map_batches(
        bands_df, estimate, build_output_schema(bands_df, keys, _ESTIMATE_SCHEMA)
    )


def _estimate_from_moments(
    batches: Batches, width: int, support: float, consistency: float
) -> Iterator[list]:
    lower = np.tril_indices(width)
    identity = np.eye(width)
    for batch in filter(len, batches):
        estimates = []
        for moments in batch["moments"]:
            bands = moments.values.to_numpy().reshape(-1, 1 + width + len(lower[0]))
            counts = bands[:, 0]
            n_support = math.ceil(support * counts.sum())
            weights = np.clip((n_support - (counts.cumsum() - counts)) / counts, 0, 1)
            center, products = np.split(weights @ bands[:, 1:] / n_support, [width])
            scatter = np.zeros((width, width))
            scatter[lower] = scatter.T[lower] = products
            scatter = consistency * (scatter - np.outer(center, center)) + identity
            whitening = np.linalg.inv(np.linalg.cholesky(scatter))
            estimates.append((center, whitening[lower], np.linalg.slogdet(scatter)[1]))
        yield [*batch.columns[:-1], *map(list, zip(*estimates))]
