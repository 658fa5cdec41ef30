"""Deduplication, top-N, running totals and exact medians, without sorting an entire group in a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.sql import (
    column_list,
    with_columns,
    literal,
    named_columns,
    explode_rows,
    quoted,
    record,
)
from stopclock.operators.joins import KEY_HASH, with_key_hash
from stopclock.session import shuffle_partitions
from stopclock.sources.scratch import materialize


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending order of the SQL expressions in `order_by`.

    The remaining columns break ties, so the result is independent of input order. Using an aggregate reduces each key
    on the map side before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    sort_fields = ", ".join([*order_by, f"struct({column_list(non_key_cols)}) AS _row"])
    groups = (
        df.groupBy(*keys)
        if KEY_HASH in keys
        else with_key_hash(df, keys).groupBy(KEY_HASH, *keys)
    )
    return groups.agg(*named_columns(_best=f"min(struct({sort_fields}))")).select(
        *keys, "_best._row.*"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key like `min_row_per_key`, where `order_by` lists sort keys such as 'trip_id NULLS LAST'.

    Spark still prunes each key on the map side, but shuffles plain rows sorted by key, which compress much better
    than aggregation buffers. Prefer this when most rows are kept.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    rank_expr = f"row_number() OVER ({_partition_by(keys)} ORDER BY {', '.join(order_by)}, {column_list(non_key_cols)})"
    return (
        with_columns(df, _place=rank_expr)
        .filter("_place = 1")
        .select(*keys, *non_key_cols)
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows in descending order of the `order_by` expressions, ranked in a leading `place` column.

    Ties are broken by the `tie_breakers` columns, ascending with nulls last. Each task emits only its local top rows.
    """
    sort_cols = [F.expr(expr).desc() for expr in order_by] + [
        F.asc_nulls_last(name) for name in tie_breakers
    ]
    return with_rank(df.orderBy(*sort_cols).limit(n), order_by, tie_breakers).select(
        "place", *df.columns
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    tie_breakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `place` column with the 1-based row number within each group, ordered as in `top_n`.

    Groups must be small unless a `place <= n` filter follows, which lets Spark prune each group before the shuffle.
    """
    order_clause = ", ".join(
        [f"{expr} DESC" for expr in order_by]
        + [f"{quoted(name)} NULLS LAST" for name in tie_breakers]
    )
    return with_columns(
        df, place=f"row_number() OVER ({_partition_by(within)} ORDER BY {order_clause})"
    )


def running_totals(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums per key in descending order of the numeric `value_col`.

    The input must have one row per key and distinct value. For each X in `sum_cols`, this adds `X_running` (the sum for
    this and all higher values) and `X_total` (the sum for the key). Values are spread across tasks in quantile buckets,
    even when tightly clustered, so the per-key window processes only one subtotal per bucket.
    """
    counts_df, num_buckets = materialize(counts_df), 2 * shuffle_partitions(
        counts_df.sparkSession
    )
    quantiles = counts_df.approxQuantile(
        value_col,
        [i / num_buckets for i in range(1, num_buckets)],
        1 / (4 * num_buckets),
    )
    edges = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketed_df = Bucketizer(
        splits=edges, inputCol=value_col, outputCol="_level", handleInvalid="keep"
    ).transform(counts_df)
    keyed_df = with_columns(
        bucketed_df,
        _band=record({key: key for key in keys} | {"_level": "int(_level)"}),
    ).drop("_level")
    key_window = _partition_by([f"_band.{key}" for key in keys])
    offset_window = f"{key_window} ORDER BY _band._level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_window = (
        f"PARTITION BY _band ORDER BY {value_col} DESC ROWS UNBOUNDED PRECEDING"
    )
    offsets_df = (
        keyed_df.groupBy("_band")
        .agg(*named_columns(**{name: f"sum({name})" for name in sum_cols}))
        .select(
            "_band",
            *named_columns(
                **{
                    f"{name}_running": f"coalesce(sum({name}) OVER ({offset_window}), 0)"
                    for name in sum_cols
                }
            ),
            *named_columns(
                **{
                    f"{name}_total": f"sum({name}) OVER ({key_window})"
                    for name in sum_cols
                }
            ),
        )
    )
    running_exprs = {
        f"{name}_running": f"{name}_running + sum({name}) OVER ({bucket_window})"
        for name in sum_cols
    }
    return with_columns(keyed_df.join(offsets_df, "_band"), **running_exprs)


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per key, ignoring nulls and averaging the two middle values for even counts."""
    unpivot_expr = explode_rows(
        {"_column": literal(name), "_value": f"double({quoted(name)})"}
        for name in columns
    )
    counts_df = (
        df.selectExpr(*keys, unpivot_expr)
        .groupBy(*keys, "_column", "_value")
        .agg(*named_columns(_rows="count(_value)"))
    )
    is_middle_value = "_rows > 0 AND 2 * _rows_running >= _rows_total AND 2 * (_rows_running - _rows) <= _rows_total"
    medians = {
        name: f"avg(if(_column = {literal(name)} AND {is_middle_value}, _value, NULL))"
        for name in columns
    }
    return (
        running_totals(counts_df, [*keys, "_column"], "_value", ["_rows"])
        .groupBy(*keys)
        .agg(*named_columns(**medians))
    )


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
