"""SMOTE (Chawla et al., 2002): oversample the minority class by interpolating between nearest neighbours."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stopclock.functions.sql import column_list, with_columns, named_columns
from stopclock.operators.joins import attach
from stopclock.operators.neighbours import nearest_neighbours
from stopclock.operators.sampling import (
    ROW_KEY,
    SEED,
    class_sizes,
    with_random_positions,
    with_row_keys,
)
from stopclock.sources.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOURS = 5


def balanced_sizes(class_counts: Mapping[int, int]) -> dict[int, int]:
    """Return class counts after oversampling, unchanged if a class lacks the two rows needed to interpolate."""
    return (
        dict(class_counts)
        if min(class_counts.values()) < 2
        else dict.fromkeys(class_counts, max(class_counts.values()))
    )


def generate_synthetic_rows(
    keyed_df: DataFrame,
    label_col: str,
    class_counts: Mapping[int, int],
    num_neighbours: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate the minority-class rows needed to balance a 0/1 `label_col`, given its `class_counts`.

    `keyed_df` must have a `row_key` and a `vector` of doubles. Each synthetic row copies a random minority row, gets a
    new key, and has its vector randomly interpolated towards one of its `num_neighbours` nearest minority neighbours.
    """
    minority_label = min(class_counts, key=class_counts.get)
    num_synthetic = (
        balanced_sizes(class_counts)[minority_label] - class_counts[minority_label]
    )
    if not num_synthetic:
        return keyed_df.filter("false")
    minority_df = materialize(
        with_random_positions(
            keyed_df.filter(f"{label_col} = {minority_label}"), seed, id=None
        )
    )
    pairs_df = (
        nearest_neighbours(minority_df.select("id", "vector"), num_neighbours)
        .transform(
            attach,
            minority_df.select(*named_columns(neighbour_id="id", towards="vector")),
            ["neighbour_id"],
            "inner",
        )
        .join(minority_df, "id")
    )
    samples_df = keyed_df.sparkSession.range(num_synthetic).toDF("number")
    samples_df = samples_df.select(
        *named_columns(
            id=f"pmod(xxhash64(number, {seed}, 'row'), {class_counts[minority_label]})",
            place=f"int(pmod(xxhash64(number, {seed}, 'neighbour'), {min(num_neighbours, class_counts[minority_label] - 1)})) + 1",
            step=f"shiftrightunsigned(xxhash64(number, {seed}, 'step'), 11) / pow(2, 53)",
            new_key=f"xxhash64(number, {seed}, 'key')",
        )
    )
    synthetic_exprs = {
        "vector": "zip_with(vector, towards, (a, b) -> if(a = b, a, a + step * (b - a)))",
        ROW_KEY: "new_key",
    }
    return with_columns(
        attach(samples_df, pairs_df, ["id", "place"], "inner"), **synthetic_exprs
    ).select(*keyed_df.columns)


def balance_classes(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, seed: int = SEED
) -> DataFrame:
    """Append enough synthetic rows, flagged with `is_synthetic`, to balance the two classes."""
    keyed_df = with_row_keys(df)
    class_counts = class_sizes(keyed_df, label_col)
    log.info(
        "Class counts before oversampling: %s; after: %s.",
        class_counts,
        balanced_sizes(class_counts),
    )
    synthetic_df = generate_synthetic_rows(
        with_columns(keyed_df, vector=f"array({column_list(feature_cols)})"),
        label_col,
        class_counts,
        seed=seed,
    )
    synthetic_df = with_columns(
        synthetic_df,
        is_synthetic="true",
        **{name: f"vector[{index}]" for index, name in enumerate(feature_cols)},
    )
    return (
        with_columns(keyed_df, is_synthetic="false")
        .unionByName(synthetic_df.drop("vector"))
        .drop(ROW_KEY)
    )
