import random

import numpy as np
import pytest

from stopclock.llm.curriculum import allocate_capped_shares, compute_demands
from stopclock.llm.mixing import training_order, with_training_positions
from tests.llm.corpus import documents, collect_records

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def create_corpus(spark, **counts):
    rng = random.Random(5)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [(n, "w " * rng.randint(1, 20), source) for n, source in enumerate(sources)],
        SOURCED_DOCUMENT_SCHEMA,
    )


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        np.array([5.0, 2, 1, 1, 0]), np.array([10.0, 30, 100, 100, 100]), 100
    )
    assert shares.tolist() == [10, 30, 30, 30, 0]
    assert allocate_capped_shares(
        np.array([1.0, 1]), np.array([3.0, 0]), 100
    ).tolist() == [3, 0]


@pytest.mark.parametrize("schedule", [[], [1, -1], [float("nan")]])
def test_rejects_invalid_schedules(schedule):
    with pytest.raises(ValueError):
        compute_demands([schedule], [1], 1)


def test_sources_reach_their_targets_with_whole_documents(spark):
    schedules = {"rare": [5], "usual": [2], "plenty": [1]}
    rows = collect_records(
        with_training_positions(
            create_corpus(spark, rare=30, usual=300, plenty=700, unwanted=5), schedules
        )
    )
    total_size = sum(row["size"] for row in rows)
    rare_size = sum(row["size"] for row in rows if row["source"] == "rare")
    targets = {
        "rare": 3 * rare_size,
        "usual": (total_size - 3 * rare_size) * 2 / 3,
        "plenty": (total_size - 3 * rare_size) / 3,
        "unwanted": 0,
    }
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        epoch_counts = {row["taken"] / row["size"] for row in source_rows}
        assert source_rows[0]["target"] == pytest.approx(target) and source_rows[0][
            "source_size"
        ] == sum(row["size"] for row in source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 10
        assert (
            epoch_counts <= {0, 1, 2, 3} and max(epoch_counts) - min(epoch_counts) <= 1
        )


def test_training_order_follows_cumulative_schedules(spark):
    schedules = {"early": [4, 0, 0], "steady": [1], "late": [0, 0, 1, 5]}
    ordered_rows = collect_records(
        training_order(
            with_training_positions(
                create_corpus(spark, early=500, steady=900, late=400), schedules
            )
        )
    )
    positions, sizes = (
        np.array([row[name] for row in ordered_rows]) for name in ("position", "size")
    )
    assert (np.diff(positions) >= 0).all()
    assert np.abs(positions - (np.cumsum(sizes) - sizes / 2)).max() <= 20

    times = np.linspace(0, 1, 300_001)
    demand = {
        name: np.cumsum(np.interp(times, np.linspace(0, 1, len(weights)), weights))
        for name, weights in schedules.items()
    }
    total_demand = sum(demand.values())
    scale = sizes.sum() / total_demand[-1]
    for source in schedules:
        cumulative_sizes = np.cumsum(
            sizes * [row["source"] == source for row in ordered_rows]
        )
        assert (
            np.abs(
                cumulative_sizes
                - np.interp(positions, total_demand * scale, demand[source] * scale)
            ).max()
            <= 30
        )


def test_result_is_independent_of_partitioning(spark):
    docs = create_corpus(spark, a=200, b=50)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def collect_positions(df):
        return sorted(
            with_training_positions(df, {"a": [1, 2], "b": [2]})
            .select("doc_id", "positions")
            .collect()
        )

    expected = collect_positions(docs)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        assert collect_positions(docs.repartition(5)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_edge_case_documents(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, "x y", None),
        (None, "x y", None),
        (3, "w " * 500_000, "a"),
    ]
    docs = documents(spark, rows, SOURCED_DOCUMENT_SCHEMA).selectExpr(
        "*", "'stale' AS size", "'stale' AS position"
    )
    positions_df = with_training_positions(
        docs, lambda sources: dict.fromkeys(sources, [1])
    )
    actual = sorted(
        (row["size"], row["target"], row["taken"])
        for row in collect_records(positions_df)
    )
    assert actual == [
        (0, 0, 0),
        (0, 499_992, 0),
        (2, 12, 6),
        (2, 12, 6),
        (500_000, 499_992, 500_000),
    ]
    assert [row["epoch"] for row in collect_records(training_order(positions_df))] == [
        0,
        0,
        1,
        0,
        1,
        2,
        2,
    ]


def test_empty_table(spark):
    assert (
        collect_records(
            training_order(with_training_positions(create_corpus(spark), {}))
        )
        == []
    )
