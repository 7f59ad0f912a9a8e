"""Tests for packing the feature columns of a wide table into arrays."""

from math import inf, nan

from lendloom.ml.tree_input import MISSING_SENTINEL, FeatureLayout
from tests.support import get_physical_plan


def test_pack_fills_missing_values_without_higher_order_functions(table):
    rows = [(1, 1.5, 2), (2, None, None), (3, nan, 0), (4, inf, -1), (5, -inf, 7)]
    df = table(rows, "id int, x double, y int").checkpoint()
    packed_df = FeatureLayout(["x", "y", "absent"], []).pack(df, ["id"])
    assert "lambdafunction" not in get_physical_plan(packed_df)
    assert dict(packed_df.select("id", "_numbers").collect()) == {
        1: [1.5, 2, MISSING_SENTINEL],
        2: [MISSING_SENTINEL, MISSING_SENTINEL, MISSING_SENTINEL],
        3: [MISSING_SENTINEL, 0, MISSING_SENTINEL],
        4: [MISSING_SENTINEL, -1, MISSING_SENTINEL],
        5: [MISSING_SENTINEL, 7, MISSING_SENTINEL],
    }
