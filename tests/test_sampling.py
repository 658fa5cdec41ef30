"""Tests that splits, folds and samples are exactly sized, random, and independent of row order and partitioning."""

import math
from collections import Counter

import pytest

from stopclock.errors import ValidationError
from stopclock.operators import sampling
from stopclock.operators.sampling import Folds, Holdout
from stopclock.plans import labels
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "id int, label int"

# A third of the rows are duplicates of a single row.
ROWS = [(i, int(i % 7 == 0)) for i in range(403)] + [(None, 0)] * 200


def count_imbalance(counts):
    return max(counts.values()) - min(counts.values())


def split(df, seed=sampling.SEED):
    splits = {
        "test": Holdout(25, "label"),
        "plain": Holdout(20),
        "fold": Folds(4, "label"),
    }
    return sampling.with_splits(sampling.with_row_keys(df), seed, **splits).drop(
        sampling.ROW_KEY
    )


def test_duplicate_rows_get_unique_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 64)
    keyed_rows = sampling.with_row_keys(create_dataframe(spark, SCHEMA, ROWS)).collect()
    assert Counter((row.id, row.label) for row in keyed_rows) == Counter(ROWS)
    assert len({row.row_key for row in keyed_rows}) == len(ROWS)


def test_split_sizes_are_exact_and_duplicates_are_assigned_independently(spark):
    rows = split(create_dataframe(spark, SCHEMA, ROWS)).collect()
    assert sum(row.test for row in rows) == math.ceil(len(ROWS) / 4)
    assert sum(row.plain for row in rows) == math.ceil(len(ROWS) / 5)
    assert count_imbalance(Counter(row.fold for row in rows)) <= 1
    for label in (0, 1):
        class_rows = [row for row in rows if row.label == label]
        assert abs(sum(row.test for row in class_rows) - len(class_rows) / 4) < 1
        assert count_imbalance(Counter(row.fold for row in class_rows)) <= 1
    assert len({(row.test, row.fold) for row in rows if row.id is None}) == 8


def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    expected_rows = collect_sorted_rows(split(create_dataframe(spark, SCHEMA, ROWS)))
    assert (
        collect_sorted_rows(
            split(create_dataframe(other_session, SCHEMA, ROWS[::-1]).repartition(5))
        )
        == expected_rows
    )
    assert (
        collect_sorted_rows(split(create_dataframe(spark, SCHEMA, ROWS), seed=1))
        != expected_rows
    )


@pytest.mark.parametrize(
    ("late", "others", "kept"), [(3, 900, 500), (30, 900, 600), (30, 100, 100)]
)
def test_downsampling_sizes(spark, late, others, kept):
    df = create_dataframe(
        spark,
        "id int, is_delayed int",
        [(i, int(i < late)) for i in range(late + others)],
    )
    sampled_rows = labels.downsample(df, identity=["id"]).collect()
    assert Counter(row.is_delayed for row in sampled_rows) == {1: late, 0: kept}
    assert len({row.id for row in sampled_rows}) == len(sampled_rows)


def test_downsampling_raises_without_delayed_rows(spark):
    with pytest.raises(ValidationError, match="No row is late"):
        labels.downsample(
            create_dataframe(spark, "id int, is_delayed int", [(1, 0)]), identity=["id"]
        )
