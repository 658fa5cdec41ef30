"""Random splits, folds and samples of exact sizes.

Randomness comes from hashing rather than row order. The same rows and seed give the same result regardless of how the
input is stored, and task retries after executor loss are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from stopclock.functions.sql import column_list, with_columns, literal, named_columns
from stopclock.session import shuffle_partitions
from stopclock.sources.scratch import materialize

SEED = 42
ROW_KEY = "row_key"

# Maximum number of duplicates of one row that a single task is asked to generate.
COPIES_PER_TASK = 100_000


def with_row_keys(rows: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Materialize the rows with a uniformly distributed 64-bit `row_key` that distinguishes even exact duplicates.

    The key is a hash of the `identity` columns (all columns by default) and the duplicate's index. Tables with the same
    identity values therefore get the same keys and the same splits.
    """
    counts_df = materialize(
        rows.groupBy(*rows.columns).agg(*named_columns(_copies="count(*)"))
    )
    unskewed_df = with_columns(
        counts_df.filter(f"_copies <= {COPIES_PER_TASK}"), _first="1L"
    )
    skewed_df = with_columns(
        counts_df.filter(f"_copies > {COPIES_PER_TASK}"),
        _first=f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L))",
    )
    chunks_df = unskewed_df.unionByName(
        skewed_df.repartition(
            shuffle_partitions(rows.sparkSession), "_first", *rows.columns
        )
    )
    exploded_df = with_columns(
        chunks_df,
        _copy=f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _copies)))",
    )
    key_expr = f"xxhash64({column_list(identity or rows.columns)}, _copy)"
    return materialize(
        exploded_df.select(*rows.columns, *named_columns(**{ROW_KEY: key_expr}))
    )


def with_random_positions(
    keyed_df: DataFrame, seed: int = SEED, **orderings: str | None
) -> DataFrame:
    """Add a random 0-based position column for each keyword argument. The input must have a `row_key`.

    Each keyword names a new column, and different names give independent orderings. Its value is None or a 0/1 column to
    stratify by: all of class 0 then precedes class 1, so round-robin assignment by position preserves class proportions.
    Rows are ranked within hash buckets, and only the bucket sizes are collected to the driver.
    """
    bucket_bits = (4 * shuffle_partitions(keyed_df.sparkSession)).bit_length()
    result_df = keyed_df
    for name, label in orderings.items():
        hash_expr = f"xxhash64({ROW_KEY}, {seed}, {literal(name)})"
        bucket = f"int(shiftrightunsigned({hash_expr}, {64 - bucket_bits})) + if({label or 0} = 1, {1 << bucket_bits}, 0)"
        bucket_sizes = dict(
            keyed_df.groupBy(*named_columns(_bucket=bucket)).count().collect()
        )
        offsets = ",".join(
            map(
                str,
                accumulate(
                    (bucket_sizes.get(index, 0) for index in range(2 << bucket_bits)),
                    initial=0,
                ),
            )
        )
        rank = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {hash_expr}, {column_list(keyed_df.columns)})"
        result_df = with_columns(
            result_df,
            **{
                name: f"cast(split('{offsets}', ',') AS array<bigint>)[{bucket}] + {rank} - 1"
            },
        )
    return result_df


@dataclass(frozen=True)
class Holdout:
    """A holdout split that flags `percent` of the rows, rounded up. Optionally stratified by the 0/1 column `stratify`."""

    percent: int
    stratify: str | None = None

    def deal(self, position: str) -> str:
        """Return a SQL expression for whether the row at a random position is held out."""
        return f"(({position} + 1) * {self.percent} + 99) DIV 100 > ({position} * {self.percent} + 99) DIV 100"


@dataclass(frozen=True)
class Folds:
    """A k-fold split numbered 1 to `count`. Fold sizes differ by at most 1, overall and within each `stratify` class."""

    count: int
    stratify: str | None = None

    def deal(self, position: str) -> str:
        """Return a SQL expression for the fold number of the row at a random position."""
        return f"int({position} % {self.count} + 1)"


def with_splits(
    keyed_df: DataFrame, seed: int = SEED, **splits: Holdout | Folds
) -> DataFrame:
    """Add a split assignment column for each keyword argument. Splits of different types are independent."""
    order_cols = {
        name: f"_{type(split).__name__}_{split.stratify}"
        for name, split in splits.items()
    }
    df = with_random_positions(
        keyed_df,
        seed,
        **{order_cols[name]: split.stratify for name, split in splits.items()},
    )
    return with_columns(
        df, **{name: split.deal(order_cols[name]) for name, split in splits.items()}
    ).drop(*order_cols.values())


def class_sizes(rows: DataFrame, label: str) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(
            rows.agg(
                *named_columns(
                    no=f"count_if({label} = 0)", yes=f"count_if({label} = 1)"
                )
            ).first()
        )
    )


def downsample_negatives(
    keyed_df: DataFrame, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Keep all positive rows and sample exactly `size` negative rows without replacement (all, if there are fewer)."""
    negatives_df = with_random_positions(
        keyed_df.filter(f"{label} = 0"), seed, _draw=None
    ).filter(f"_draw < {size}")
    return keyed_df.filter(f"{label} = 1").unionByName(negatives_df.drop("_draw"))
