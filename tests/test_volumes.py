"""Tests for output compression, partitioning and avoiding input recomputation."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stopclock.operators import sampling
from stopclock.plans import labels
from stopclock.sources import schemas
from tests.support import create_dataframe, collect_sorted_rows


def test_parquet_output_is_compressed_with_zstd(spark, output):
    output.write_parquet("numbers", spark.range(100, numPartitions=1))
    (path,) = Path(output.path("numbers.parquet")).glob("part-*")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_labelled_export_round_trips_as_gzip_csv(spark, output):
    table = schemas.LABELLED_TIMETABLE
    stop_times = [
        {"trip_id": 'two\n"lines"', "stop_sequence": stop_sequence, "stop_id": ""}
        for stop_sequence in range(50)
    ]
    stored_df = output.store(
        table, create_dataframe(spark, table.ddl, stop_times).coalesce(1)
    )
    (path,) = Path(output.path(f"{table.name}.csv")).glob("part-*")
    assert (
        gzip.decompress(path.read_bytes()).decode().startswith(",".join(table.columns))
    )
    assert collect_sorted_rows(
        output.read(table, suffixes=("csv",))
    ) == collect_sorted_rows(stored_df)


def test_labelling_by_trip_partitions_by_trip_and_returns_same_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    join_keys = [
        (trip_id, stop_sequence)
        for trip_id in ("a", "b", "c", None)
        for stop_sequence in (*range(12), None)
    ]
    stop_times_df = create_dataframe(
        session, "trip_id string, stop_sequence int", join_keys * 2
    )
    delay_rows = [
        {"trip_id": trip_id, "stop_sequence": n, "delay_minutes": n, "is_delayed": 1}
        for trip_id, n in join_keys[18:]
    ]
    delays_df = create_dataframe(session, schemas.STOP_DELAYS.ddl, delay_rows)
    labelled_df = labels.with_labels_by_trip(stop_times_df, delays_df)
    assert collect_sorted_rows(labelled_df) == collect_sorted_rows(
        labels.with_labels(stop_times_df, delays_df)
    )
    assert (
        len(
            {
                (row.trip_id, row.task)
                for row in labelled_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            }
        )
        == 4
    )


def test_with_row_keys_evaluates_input_once(spark):
    session = spark.newSession()
    call_count = spark.sparkContext.accumulator(0)
    session.conf.set("spark.sql.exchange.reuse", "false")

    @F.udf("bigint")
    def count_calls_udf(value):
        call_count.add(1)
        return value % 7

    keyed_df = sampling.with_row_keys(
        session.range(20, numPartitions=1).select(count_calls_udf("id").alias("x"))
    )
    assert keyed_df.select("row_key").distinct().count() == call_count.value == 20
