"""Tests that streaming tables match their batch results despite out-of-order input and query restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stopclock.network import Network
from stopclock.sources import files
from stopclock.sources.folder import DataFolder
from stopclock.streaming import live, sql
from stopclock.streaming.runner import (
    Destination,
    read_position_stream,
    read_vehicle_message_stream,
)
from tests.support import (
    assert_matches_sql,
    read_report,
    read_table,
    run_sql,
    write_csv_file,
)


@pytest.fixture(scope="module")
def network(spark, awkward_dir):
    return Network(spark, awkward_dir)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Return a function that streams the randomly ordered positions as three files, restarting before the last.

    The second file uses a different column order.
    """

    def replay_positions(start_query):
        positions = read_table(awkward_dir, "vehicle_positions")
        landing_dir = tmp_path / "landing"
        reordered_positions = positions[400:700].select(sorted(positions.column_names))
        for input_files in (
            {"a": positions[:400], "b": reordered_positions},
            {"c": positions[700:]},
        ):
            for name, rows in input_files.items():
                write_csv_file(rows, landing_dir / f"{name}.csv")
            result_df = start_query(
                read_position_stream(spark, str(landing_dir), 1),
                Destination(str(tmp_path / "live")),
            ).finish()
        return result_df

    return replay_positions


def test_small_micro_batch_does_not_shuffle_large_timetable(
    spark, medium_dir, tmp_path, capsys
):
    write_csv_file(
        read_table(medium_dir, "vehicle_positions")[:10],
        tmp_path / "landing" / "few.csv",
    )
    positions_df = read_position_stream(spark, str(tmp_path / "landing"))
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, "20k")
    try:
        stream = live.report_delays(
            positions_df,
            Network(spark, medium_dir).timetable,
            Destination(f"{tmp_path}/live"),
        )
        assert not stream.finish().isEmpty()
    finally:
        spark.conf.unset(threshold_key)
    stream.query.explain()
    plan = capsys.readouterr().out
    assert "BuildLeft" in plan and "hashpartitioning" not in plan


def test_reports_are_deduplicated_across_restarts(spark, awkward_dir, replay, tmp_path):
    assert_matches_sql(
        replay(live.distinct_reports), awkward_dir, sql.statement("distinct_reports")
    )
    metrics_folder = DataFolder(spark, str(tmp_path / "live" / "left_out"))
    dropped_count = sum(
        read_report(metrics_folder, f"batch-{batch_id}")["rows_without_vehicle_or_time"]
        for batch_id in range(3)
    )
    statement = "SELECT count(*) FROM vehicle_positions WHERE vehicle_id IS NULL OR vehicle_timestamp IS NULL"
    assert [(dropped_count,)] == run_sql(awkward_dir, statement)[1]


def test_archive_deduplicates_messages_and_partitions_by_snapshot_date(
    spark, awkward_dir, tmp_path
):
    messages = read_table(awkward_dir, "vehicle_feed")
    landing_dir = tmp_path / "landing"
    destination = Destination(str(tmp_path / "live"))
    landing_dir.mkdir()
    for name, rows in {"first": messages[:20], "with_repeats": messages[10:]}.items():
        pq.write_table(rows, landing_dir / f"{name}.parquet")
        archive_df = live.archive_positions(
            read_vehicle_message_stream(spark, str(landing_dir)), destination
        ).finish()
    assert_matches_sql(archive_df, awkward_dir, sql.statement("archived_positions"))
    assert Path(destination.table_path, "snapshot_date=2025-03-09").is_dir()
