"""Tests for distributed quantile computation, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from lendloom.operators.profiling import approx_percentiles
from lendloom.operators.quantiles import Quantiles, lower_quantiles, medians, quantiles

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.731, 0.99, 1]


@pytest.fixture(scope="module")
def awkward():
    rng, size = np.random.default_rng(3), 200_001
    return {
        "normal": rng.normal(size=size),
        "heavy_tail": rng.lognormal(0, 30, size),
        "one_third_tied": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "adjacent_doubles": 1 + rng.integers(0, 1000, size) * np.finfo(float).eps,
        "nested_clusters": 1000 + 10.0 ** -rng.integers(0, 13, size) * rng.random(size),
        "zeros_and_denormals": rng.choice([-5e-324, -0.0, 0.0, 5e-324, 1e-320], size),
        "constant": np.full(size, -7.1),
    }


def test_quantiles_are_exact_on_edge_case_distributions(spark, awkward):
    df = spark.createDataFrame(pa.table(awkward))
    actual = quantiles(df, {name: name for name in awkward}, PROBABILITIES)
    for name, samples in awkward.items():
        expected = np.quantile(samples, PROBABILITIES)
        np.testing.assert_allclose(
            actual[name].values, expected, rtol=3e-16, err_msg=name
        )
        assert actual[name].count == len(samples)


def test_approx_percentiles_are_within_rank_error_bound(spark, awkward):
    df = spark.createDataFrame(pa.table(awkward))
    report = approx_percentiles(
        df, list(awkward), {str(q): q for q in PROBABILITIES}
    ).collect()
    assert len(report) == len(awkward)
    for name, size, *estimates in report:
        samples = awkward[name]
        assert size == len(samples)
        assert (estimates[0], estimates[-1]) == (samples.min(), samples.max())
        assert estimates == sorted(estimates)
        for probability, estimate in zip(PROBABILITIES, estimates):
            assert (samples < estimate).sum() <= (probability + 0.001) * size + 1
            assert (samples <= estimate).sum() >= (probability - 0.001) * size - 1


def test_medians_handle_small_and_empty_inputs(table):
    df = table([(1,), (2,), (3,), (10,), (None,)], "x double")
    exprs = {
        "even": "x",
        "one": "if(x = 3, x, NULL)",
        "none": "if(false, x, NULL)",
        "extreme": "signum(x - 2.5) * 1.7e308",
    }
    assert medians(df, exprs) == {"even": 2.5, "one": 3, "none": None, "extreme": 0}
    assert quantiles(df.limit(0), {"x": "x"}, [0.5]) == {"x": Quantiles(0, (None,))}


def test_lower_quantiles_preserve_bigint_precision(spark):
    df = spark.range(1001)
    actual = lower_quantiles(
        df, [f"{2**63 - 1}L - id", f"{-(2**63)}L + id"], [[0.5], [0.0015]]
    )
    assert actual == [[2**63 - 501], [-(2**63) + 1]]


def test_out_of_range_probability_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(1), {"id": "double(id)"}, [50])
