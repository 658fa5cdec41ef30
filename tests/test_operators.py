"""Tests for the generic DataFrame operators against hand-computed and NumPy results."""

import numpy as np
import pytest

from stopclock.errors import ValidationError
from stopclock.operators import grouping, joins, ranking
from tests.support import assert_rows_equal, create_dataframe


def test_attach_preserves_duplicates_and_does_not_match_null_keys(spark):
    df = create_dataframe(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = create_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_rows_equal(
        joins.attach(df, lookup_df, ["key"]),
        [("a", 1), ("a", 1), ("b", None), (None, None)],
    )


def test_require_unique_reports_duplicate_keys_and_ignores_nulls(spark):
    joins.require_unique(
        create_dataframe(spark, "key string", [("a",), (None,), (None,)]),
        ["key"],
        "notes",
    )
    with pytest.raises(
        ValidationError, match="notes lists a key more than once, for example: b"
    ):
        joins.require_unique(
            create_dataframe(spark, "key string", [("a",), ("b",), ("b",)]),
            ["key"],
            "notes",
        )


def test_min_row_per_key_returns_same_full_row_regardless_of_input_order(spark):
    rows = [("a", 2, "x", 1), ("a", 1, "z", 2), ("a", 1, "y", 3), (None, 5, None, 4)]
    for input_rows in (rows, rows[::-1]):
        df = create_dataframe(
            spark, "key string, cost int, tag string, n int", input_rows
        )
        result_df = ranking.min_row_per_key(df, ["key"], ["cost"])
        assert_rows_equal(result_df, [("a", 1, "y", 3), (None, 5, None, 4)])


def test_top_n_breaks_ties_in_code_point_order(spark):
    df = create_dataframe(
        spark,
        "name string, n int",
        [("🚌", 2), ("Ａ", 2), (None, 2), ("a", 1), ("Z", 3)],
    )
    assert_rows_equal(
        ranking.top_n(df, 3, ["n"], ["name"]), [(1, "Z", 3), (2, "Ａ", 2), (3, "🚌", 2)]
    )


def test_running_totals_handle_full_double_range(spark):
    values = [
        float("inf"),
        1e300,
        1.0001,
        1.00001,
        1.0,
        0.5,
        5e-324,
        0.0,
        -5e-324,
        -0.5,
        -1.0,
        -1e300,
        -float("inf"),
    ]
    counts_df = create_dataframe(
        spark,
        "key int, value double, n int",
        [(key, value, 2) for key in (1, None) for value in values],
    )
    expected = [
        (key, value, 2 * rank, 2 * len(values))
        for key in (1, None)
        for rank, value in enumerate(values, 1)
    ]
    totals_df = ranking.running_totals(counts_df, ["key"], "value", ["n"])
    assert_rows_equal(
        totals_df.select("key", "value", "n_running", "n_total"), expected
    )


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        size: np.column_stack([rng.normal(size=size), rng.integers(0, 3, size)])
        for size in range(1, 40)
    }
    rows = [
        (size, *row, None)
        for size, values in groups.items()
        for row in [*values.tolist(), (None, None)]
    ]
    df = create_dataframe(spark, "size int, a double, b double, c int", rows)
    medians_df = ranking.exact_medians(df, ["size"], ["a", "b", "c"])
    assert_rows_equal(
        medians_df,
        [
            (size, *np.median(values, axis=0).tolist(), None)
            for size, values in groups.items()
        ],
    )


def test_value_counts_with_and_without_nulls(spark):
    df = create_dataframe(spark, "a int", [(1,), (1,), (None,)])
    assert_rows_equal(grouping.value_counts(df, ["a"]), [("a", "1", 2)])
    assert_rows_equal(
        grouping.value_counts(df, ["a"], include_null=True),
        [("a", "1", 2), ("a", None, 1)],
    )


def test_infrequent_values_are_bucketed_and_nulls_are_imputed_with_mode(spark):
    df = create_dataframe(
        spark,
        "a string, b string, c string",
        [(a, b, None) for a, b in zip([*"yyxxwvu", None], "pq" * 4)],
    )
    expected = [("a", 1, "x", 3, 1), ("a", 2, "y", 2, 1), ("a", 3, None, 3, 3)]
    expected += [("b", 1, "p", 4, 1), ("b", 2, "q", 4, 1)]
    assert_rows_equal(
        grouping.bucket_frequent_values(df, ["a", "b", "c"], slots=3), expected
    )


def test_histogram_includes_upper_bound_only_in_last_bin(spark):
    counts_df = create_dataframe(
        spark, "value bigint, n bigint", [(-11, 1), (-10, 2), (0, 4), (20, 8), (21, 16)]
    )
    assert_rows_equal(
        grouping.histogram(counts_df, "value", "n", -10, 10, 3),
        [(0, -10, 0, 2), (1, 0, 10, 4), (2, 10, 20, 8)],
    )
