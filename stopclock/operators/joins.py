"""Many-to-one joins and the validation checks that prevent join fan-out."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stopclock.errors import MissingInputError, ValidationError
from stopclock.functions.sql import column_list, with_columns, named_columns, quoted

KEY_HASH = "_key_hash"


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of the key columns for use as the leading join or grouping key.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties. IDs often share a
    prefix, whereas their hashes don't.
    """
    return with_columns(rows, **{KEY_HASH: f"xxhash64({column_list(keys)})"})


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` many-to-one to `lookup`, tolerating skewed join keys in `rows`.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions across tasks. Skew join
    optimization applies only if both sides are shuffled specifically for this join and no downstream step reuses that
    partitioning. Adding a hash key that exists only for the join guarantees both.
    """
    return (
        with_key_hash(rows, keys)
        .join(with_key_hash(lookup, keys), [KEY_HASH, *keys], how)
        .drop(KEY_HASH)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into exactly one row."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *named_columns(**{name: f"max({quoted(name)})" for name in union_df.columns})
    )


def require_columns(rows: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `MissingInputError` if any of the columns is missing."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise MissingInputError(
            f"{dataset_name} lacks the column(s) {', '.join(missing)}."
        )


def require_unique(rows: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise `ValidationError` with a few examples if any key is duplicated. Null keys never match, so they are ignored."""
    duplicates = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .take(3)
    )
    if duplicates:
        examples = "; ".join(
            ", ".join(str(row[key]) for key in keys) for row in duplicates
        )
        raise ValidationError(
            f"{dataset_name} lists a {' and '.join(keys)} more than once, for example: {examples}."
        )
