"""Aggregation helpers for value counts, histograms, and overall totals alongside per-group totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.sql import (
    with_columns,
    literal,
    named_columns,
    explode_rows,
    quoted,
)
from stopclock.operators.ranking import with_rank


def with_overall_scope(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Duplicate each row so that grouping by `scope` and `key` yields both overall and per-key aggregates.

    One copy has scope 'all' and key 'ALL'. The other has the given scope and is dropped if its key is null.
    """
    explode_expr = explode_rows(
        [{"scope": "'all'", key: "'ALL'"}, {"scope": literal(scope), key: key}]
    )
    return df.selectExpr(
        explode_expr, *(quoted(name) for name in df.columns if name != key)
    ).filter(f"{key} IS NOT NULL")


def value_counts(
    df: DataFrame, columns: Sequence[str], include_null: bool = False
) -> DataFrame:
    """Return the `row_count` for each `column_name` and `value`, with values cast to string."""
    unpivot_expr = explode_rows(
        {"column_name": literal(name), "value": f"string({quoted(name)})"}
        for name in columns
    )
    values_df = (
        df.selectExpr(unpivot_expr)
        if include_null
        else df.selectExpr(unpivot_expr).filter("value IS NOT NULL")
    )
    return values_df.groupBy("column_name", "value").agg(
        *named_columns(row_count="count(*)")
    )


def value_shares(
    df: DataFrame, columns: Sequence[str], include_null: bool = False
) -> DataFrame:
    """Return `value_counts` with each value's `share` of the rows counted for its column."""
    counts_df = value_counts(df, columns, include_null)
    totals_df = counts_df.groupBy("column_name").agg(
        *named_columns(total="sum(row_count)")
    )
    # The totals have only one row per column, so they are safe to broadcast.
    return with_columns(
        counts_df.join(totals_df.hint("broadcast"), "column_name"),
        share="row_count / total",
    ).drop("total")


def bucket_frequent_values(
    df: DataFrame, columns: Sequence[str], slots: int
) -> DataFrame:
    """Assign each string column's values to at most `slots` buckets by descending frequency, with ties in code point order.

    Each bucket holds a single value, its `category`, except the last, which holds all remaining values and has a null
    category. Nulls are counted towards the most frequent value. An all-null column produces no rows.
    """
    counts_df = value_counts(df, columns, include_null=True)
    top_df = with_rank(
        counts_df, ["value IS NOT NULL", "row_count"], ["value"], within=["column_name"]
    )
    top_df = top_df.filter(f"place < {slots}").filter("value IS NOT NULL")
    totals_df = counts_df.groupBy("column_name").agg(
        *named_columns(
            null_rows="coalesce(sum(row_count) FILTER (WHERE value IS NULL), 0)",
            known_rows="sum(row_count) FILTER (WHERE value IS NOT NULL)",
            known_values="count(value)",
        )
    )
    joined_df = with_columns(
        top_df.join(totals_df, "column_name"),
        placed_rows="sum(row_count) OVER (PARTITION BY column_name)",
    )
    value_bucket = {
        "slot": "place",
        "category": "value",
        "row_count": "row_count + if(place = 1, null_rows, 0)",
        "distinct_values": "1L",
    }
    overflow_bucket = {
        "slot": str(slots),
        "category": "string(NULL)",
        "row_count": "known_rows - placed_rows",
        "distinct_values": f"if(place = {slots - 1}, known_values - place, 0)",
    }
    return joined_df.selectExpr(
        "column_name", explode_rows([value_bucket, overflow_bucket])
    ).filter("distinct_values > 0")


def histogram(
    counts_df: DataFrame,
    value_col: str,
    weight_col: str,
    start: int,
    width: int,
    num_bins: int,
) -> DataFrame:
    """Sum `weight_col` over equal-width bins of the integer column `value_col`, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Out-of-range values are dropped.
    """
    binned_df = (
        counts_df.filter(F.col(value_col).between(start, start + width * num_bins))
        .groupBy(
            *named_columns(
                bin_index=f"int(least(({value_col} - ({start})) DIV {width}, {num_bins - 1}))"
            )
        )
        .agg(*named_columns(**{weight_col: f"sum({weight_col})"}))
    )
    edges = named_columns(
        bin_index="int(id)",
        bin_start=f"{start} + {width} * id",
        bin_end=f"{start} + {width} * (id + 1)",
    )
    return (
        counts_df.sparkSession.range(num_bins)
        .select(*edges)
        .join(binned_df, "bin_index", "left")
        .fillna(0, [weight_col])
    )
