"""Tests for physical plan properties that matter at cluster scale but are not visible in small results."""

import re
from collections import Counter

import pytest

from stopclock.errors import MissingInputError, ValidationError
from stopclock.network import Network
from stopclock.operators import ranking
from stopclock.operators.joins import attach
from stopclock.operators.neighbours import nearest_neighbours
from stopclock.queries.catalogue import QUERIES
from stopclock.sources import folder, scratch

LAZY_QUERIES = (
    "service_day_delays",
    "route_delay_extremes",
    "daily_route_punctuality",
    "route_defaults",
    "capped_categories",
    "report_match_audit",
    "observation_day_weather",
    "snapshot_value_counts",
)


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session with automatic broadcast joins and small-table optimizations disabled."""
    monkeypatch.setattr(folder, "SMALL_TABLE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_large_tables_are_not_broadcast_or_shuffled_to_single_partition(
    large, small_dir, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        plan_of(QUERIES[name](large, small_dir)),
    )


def test_delay_by_route_prunes_unused_columns(large, small_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(QUERIES["delay_by_route"](large, small_dir), "formatted"),
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == {
        *(
            "route_id",
            "route_short_name",
            "route_type",
            "trip_id",
            "stop_sequence",
            "arrival_time",
        ),
        *("current_stop_sequence", "snapshot_id", "vehicle_id", "vehicle_timestamp"),
    }


def test_modeling_dataset_scans_stop_times_once(large, small_dir, plan_of, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(plan_of(df, "formatted"))
        return scratch.materialize(df)

    monkeypatch.setattr("stopclock.network.materialize", spy_materialize)
    plans.append(plan_of(Network(large, small_dir).modeling_dataset, "formatted"))
    assert "".join(plans).count("stop_times.parquet") == 1


def test_running_totals_avoid_partition_skew_for_clustered_scores(large):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large.conf.set("spark.sql.shuffle.partitions", "16")
    score_counts_df = large.range(4000).selectExpr("1 - id * 1e-12 AS score", "1L AS n")
    totals = (
        ranking.running_totals(score_counts_df, [], "score", ["n"])
        .selectExpr("spark_partition_id()", "n_running")
        .collect()
    )
    assert sorted(running_total for _, running_total in totals) == list(range(1, 4001))
    assert max(Counter(partition_id for partition_id, _ in totals).values()) < 1000


def test_nearest_neighbours_raises_when_tree_exceeds_size_limit(spark):
    points_df = spark.range(200).selectExpr("id", "array(double(id)) AS vector")
    with pytest.raises(ValidationError, match="max_tree_bytes"):
        nearest_neighbours(points_df, 1, cell_size=10, max_tree_bytes=100)


def test_attach_allows_skew_join_optimization_between_aggregations(large, plan_of):
    large.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    large.conf.set("spark.sql.shuffle.partitions", "32")
    ids_df = large.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS x"
    )
    lookup_df = large.range(1000).toDF("key").groupBy("key").count()
    result_df = (
        attach(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg({"x": "max", "count": "sum"})
    )
    assert len(result_df.collect()) == 1000
    assert "skew=true" in plan_of(result_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.make_scratch_folder(spark)
