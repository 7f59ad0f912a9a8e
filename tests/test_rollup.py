"""Tests for rollup aggregations, mergeable partial aggregates and feature joins."""

from dataclasses import replace
from itertools import product

import pytest

from lendloom.operators import rollup
from lendloom.operators.frames import aggregate
from lendloom.operators.joins import join_summaries, join_from_large_table, lookup_join
from lendloom.operators.rollup import ALL_STATISTICS, RollupSpec, StatusPivot
from tests.support import (
    INF,
    NAN,
    assert_row_contains,
    assert_same_table,
    collect_by_key,
    get_physical_plan,
)

SCHEMA = "key bigint, x double, status string"
HISTORY_ROWS = [
    (1, 10, "Active"),
    (1, 30, "Bad debt"),
    (1, NAN, None),
    (2, INF, None),
    (3, 5, "ACTIVE"),
]
STATUS_PIVOT = StatusPivot("status", "s", ("active", "bad_debt"))
ROLLUP = RollupSpec(
    "key", "h", {"x": ALL_STATISTICS}, (), ["status"], STATUS_PIVOT, record_count=True
)


def test_rollup_distinguishes_missing_values_from_missing_rows(table):
    parent_df = table([(1,), (2,), (3,), (4,)], "key bigint")
    rows = collect_by_key(
        join_summaries(
            parent_df, [rollup.roll_up(table(HISTORY_ROWS, SCHEMA), ROLLUP)], "key"
        ),
        "key",
    )

    assert_row_contains(
        rows[1], h_x_mean=20, h_x_sum=40, h_x_std=14.142136, h_status_nunique=2
    )
    assert_row_contains(
        rows[1], h_record_count=3, s_bad_debt_count=1, s_active_ratio=0.5
    )
    assert_row_contains(
        rows[2], h_x_mean=None, h_x_sum=0, h_status_nunique=0, s_active_count=None
    )
    assert_row_contains(rows[3], h_x_std=None, s_bad_debt_count=0, s_active_ratio=1)
    assert set(rows[4].values()) == {4, None}


def test_pivot_labels_are_discovered_and_normalized(table):
    df = table(
        [
            (1, 0, status)
            for status in ("Paid/closed", "paid-CLOSED", "a.`b`", "", None)
        ],
        SCHEMA,
    )
    pivot = STATUS_PIVOT.with_labels_found_in(df)
    assert pivot.labels == ("", "a.`b`", "active", "bad_debt", "paid_closed")
    features = rollup.roll_up(df, RollupSpec("key", "h", status=pivot)).first()
    assert (features["s_paid_closed_ratio"], features["s_a.`b`_count"]) == (0.5, 1)


def test_max_labels_applies_after_normalization(table):
    spellings = map("".join, product(*zip("written off", "WRITTEN-OFF")))
    df = table(zip(spellings), "status string")
    assert STATUS_PIVOT.with_labels_found_in(df, max_labels=1).labels[2:] == (
        "written_off",
    )
    high_cardinality_df = table(zip(map(str, range(2000))), "status string")
    assert len(STATUS_PIVOT.with_labels_found_in(high_cardinality_df).labels) == 2002
    with pytest.raises(ValueError, match="statuses to pivot"):
        STATUS_PIVOT.with_labels_found_in(high_cardinality_df, max_labels=1000)


def test_distinct_counts_are_exact_with_and_without_a_bitmap(spark):
    cardinalities = (1, 63, 64, rollup.MAX_BITMAP_VALUES, rollup.MAX_BITMAP_VALUES + 1)
    string_exprs = [
        f"if(id % 7 = 0, NULL, string(id % {n})) AS of_{n}" for n in cardinalities
    ]
    df = spark.range(3000).selectExpr(
        "int(log2(id + 1)) AS key", "string(NULL) AS blank", *string_exprs
    )
    columns = df.columns[1:]
    count_exprs = {f"h_{name}_nunique": f"count(DISTINCT {name})" for name in columns}
    actual_df = rollup.roll_up(df, RollupSpec("key", "h", distinct=columns))
    assert_same_table(actual_df, aggregate(df, ["key"], count_exprs))


def test_merged_totals_match_single_pass_rollup_for_large_values(table):
    mergeable_spec = replace(ROLLUP, distinct=())
    old = [
        (1, 1e9 + 1, "Active"),
        (1, 1e9 + 2, None),
        (2, None, None),
        *[(4, 0.1, "x")] * 3,
    ]
    new = [
        (1, 1e9 + 6, "Bad debt"),
        (2, 7, "Active"),
        (3, None, None),
        *[(4, 0.1, "x")] * 7,
    ]
    old_totals, new_totals = (
        rollup.aggregate_totals(table(rows, SCHEMA), mergeable_spec)
        for rows in (old, new)
    )

    merged_df = rollup.finalize_features(
        rollup.merge_totals(new_totals, old_totals, mergeable_spec), mergeable_spec
    )

    assert_same_table(
        merged_df, rollup.roll_up(table(old + new, SCHEMA), mergeable_spec)
    )
    assert collect_by_key(merged_df, "key")[4]["h_x_std"] == 0


def test_join_summaries_rejects_duplicate_feature_columns(table):
    features_df = table([(1, 2)], "key bigint, x int")
    with pytest.raises(ValueError, match="already attached: x"):
        join_summaries(features_df, [features_df], "key")


def test_all_join_strategies_match_left_join(spark):
    skewed_key_expr = "CASE WHEN id < 100 THEN 1 WHEN id < 290 THEN id END"
    df = spark.range(300).selectExpr(f"{skewed_key_expr} AS key", "id")
    lookup_df = spark.range(0, 200).selectExpr("id AS key", "-id AS found")
    expected_df = df.join(lookup_df, "key", "left")
    salted_df = lookup_join(df, lookup_df, "key", spread_by="id", max_broadcast_bytes=0)

    assert "_salt" in get_physical_plan(salted_df)
    assert_same_table(salted_df, expected_df)
    assert_same_table(lookup_join(df, lookup_df, "key", spread_by="id"), expected_df)
    assert_same_table(join_from_large_table(df, lookup_df, "key"), expected_df)


@pytest.mark.parametrize("distinct", [(), ("state",)])
def test_discovered_labels_are_pivoted_with_and_without_distinct_counts(
    table, distinct
):
    df = table(
        [(1, "On hold"), (1, "ON HOLD"), (1, "Open"), (2, None)], "id int, state string"
    )
    spec = RollupSpec(
        "id", "loan", distinct=distinct, status=StatusPivot("state", "is", ("open",))
    )
    features_df = rollup.roll_up(df, spec, find_labels=True)
    counts = (
        features_df.select("id", "is_on_hold_count", "is_open_count")
        .orderBy("id")
        .collect()
    )
    assert counts == [(1, 2, 1), (2, None, None)]
    assert rollup.roll_up(df.limit(0), spec, find_labels=True).collect() == []
