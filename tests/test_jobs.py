"""End-to-end tests for the batch jobs, from raw CSV files to output tables and reports."""

import logging
import math
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from stopclock import cli
from stopclock.errors import MissingInputError, ValidationError
from stopclock.jobs import ingest, rebuild, refresh, stages
from stopclock.plans import labels
from stopclock.queries import sql
from stopclock.sources import files, schemas
from stopclock.sources.folder import DataFolder
from stopclock.streaming import upserts
from stopclock.streaming.runner import Destination
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    read_table,
    collect_sorted_rows,
    write_csv_file,
)

STATEMENTS = {
    "flat_timetable": schemas.FLAT_TIMETABLE,
    "timetable_clean": schemas.CLEAN_TIMETABLE,
    "weather_timetable": schemas.WEATHER_TIMETABLE,
    "stop_delays": schemas.STOP_DELAYS,
    "labelled_timetable": schemas.LABELLED_TIMETABLE,
    "modeling_dataset": schemas.MODELING_DATASET,
}


@pytest.fixture(scope="module")
def raw(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case dataset as raw feed files, varying the column order across snapshot files."""
    path = tmp_path_factory.mktemp("raw")
    for table in (*schemas.TIMETABLE_FILES, schemas.WEATHER_DAILY):
        arrow_table = read_table(awkward_dir, table.name)
        write_csv_file(
            arrow_table.select(sorted(arrow_table.column_names)),
            path / f"{table.name}.txt",
        )
    positions = read_table(awkward_dir, "vehicle_positions")
    write_csv_file(positions[:500], path / "vehicle_positions.csv" / "1.csv")
    write_csv_file(
        positions[500:].select(sorted(positions.column_names)),
        path / "vehicle_positions.csv" / "2.csv",
    )
    write_csv_file(positions[:0], path / "vehicle_positions.csv" / "3.csv")
    return DataFolder(spark, str(path))


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    output = DataFolder(spark, str(tmp_path_factory.mktemp("built")))
    assert cli.main(["rebuild", "--raw", raw.root, "--output", output.root]) == 0
    return output


def copy_folder(folder, path):
    return replace(folder, root=str(shutil.copytree(folder.root, path)))


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder.root).rglob("part-*")}


def raise_interrupt(*args):
    raise InterruptedError


def interrupt_at_marker(marker, create_marker, spark, path):
    return raise_interrupt() if path.endswith(marker) else create_marker(spark, path)


def test_second_rebuild_does_not_rewrite_files(raw, built):
    mtimes_before = get_part_file_mtimes(built)
    table_counts = sorted(rebuild.rebuild(raw, built).collect())
    assert get_part_file_mtimes(built) == mtimes_before
    assert len({table_counts[index].row_count for index in (0, 1, 2, 4)}) == 1
    assert table_counts[5].row_count == table_counts[4].observed_rows


def test_rebuild_fails_on_missing_column_before_writing(raw, output, tmp_path, capsys):
    invalid_raw = copy_folder(raw, tmp_path / "raw")
    Path(invalid_raw.path("weather_daily.txt")).write_text("obs_date,prcp,tmax\n")
    assert (
        cli.main(["rebuild", "--raw", invalid_raw.root, "--output", output.root]) == 1
    )
    assert "lacks the column(s) tmin" in capsys.readouterr().err
    assert not Path(output.root).exists()


def test_stage_requires_upstream_output(raw, output):
    with pytest.raises(MissingInputError, match="timetable_flat is missing"):
        stages.clean_timetable(raw, output)


@pytest.mark.parametrize(
    ("table", "stage"),
    [
        ("routes", stages.load_timetable),
        ("trips", stages.load_timetable),
        ("calendar", stages.clean_timetable),
        ("weather_daily", stages.merge_weather),
    ],
)
def test_stage_rejects_duplicate_keys(raw, built, awkward_dir, tmp_path, table, stage):
    invalid_raw = copy_folder(raw, tmp_path / "raw")
    mtimes_before = get_part_file_mtimes(built)
    write_csv_file(
        pa.concat_tables([read_table(awkward_dir, table)] * 2),
        Path(invalid_raw.path(f"{table}.txt")),
    )
    with pytest.raises(ValidationError, match="more than once"):
        stage(invalid_raw, built)
    assert get_part_file_mtimes(built) == mtimes_before


def test_strict_cleaning_rejects_unparseable_times(raw, built, capsys):
    assert (
        cli.main(
            [
                "stage",
                "timetable_clean",
                "--strict",
                "--raw",
                raw.root,
                "--output",
                built.root,
            ]
        )
        == 1
    )
    assert "missing or unreadable time" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("rows", "message"),
    [([], "no position snapshot"), ([{"snapshot_id": 1}], "No position report")],
)
def test_measure_delays_requires_matching_position_report(
    spark, built, output, rows, message
):
    output.write_csv(
        "vehicle_positions",
        create_dataframe(spark, schemas.VEHICLE_POSITIONS.ddl, rows),
    )
    mtimes_before = get_part_file_mtimes(built)
    with pytest.raises(ValidationError, match=message):
        stages.measure_delays(output, built)
    assert get_part_file_mtimes(built) == mtimes_before


def test_refresh_requires_prior_rebuild(raw, output):
    with pytest.raises(MissingInputError, match="run the rebuild first"):
        refresh.refresh(raw.read(schemas.VEHICLE_POSITIONS), "first", output)


def test_rebuild_accepts_minimal_feed_and_numbered_snapshot_files(
    spark, output, tmp_path, capsys
):
    # Synthetic feed with one scheduled trip, reported 6 minutes late in snapshot 10 and 6 minutes early in snapshot 9.
    feed = {
        "routes": "route_id,route_short_name,route_type\nr,R,3",
        "trips": "route_id,service_id,trip_id\nr,s,1\nr,gone,2",
        "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n1,10:00:00,,a,1\n1,soon,,b,2",
        "stops": "stop_id,stop_name,stop_lat,stop_lon\na,A,1,2",
        "calendar": ",".join(schemas.CALENDAR.columns)
        + "\ns,1,1,1,1,1,0,0,20250301,20250501",
        "calendar_dates": "service_id,date,exception_type",
        "weather_daily": "DATE,PRCP,TMAX,TMIN\n2025-03-01,0,60,50",
    }
    for name, content in feed.items():
        (tmp_path / f"{name}.txt").write_text(content)
    for snapshot_id, delay in ((10, 360), (9, -360)):
        report = {
            "trip_id": "1.0",
            "current_stop_sequence": 1,
            "vehicle_timestamp": 17 * 3600 + delay,
        }
        snapshot = create_arrow_table(
            schemas.VEHICLE_POSITIONS.ddl, [report]
        ).drop_columns(["snapshot_id"])
        write_csv_file(
            snapshot,
            tmp_path / "vehicle_positions.csv" / f"vehicle_positions_{snapshot_id}.csv",
        )

    raw = DataFolder(spark, str(tmp_path))
    findings = {
        f"{table}.{column}": tuple(rest)
        for table, column, *rest in ingest.check_timetable_feed(raw).collect()
    }
    assert len(findings) == 46 and findings["trips.direction_id"] == (False, 2, 2, 0, 0)
    assert findings["stop_times.arrival_time"] == (True, 2, 0, 1, 0)
    assert (
        findings["stop_times.stop_id"]
        == findings["trips.service_id"]
        == (True, 2, 0, 0, 1)
    )
    assert findings["calendar_dates.exception_date"] == (True, 0, 0, 0, 0)

    rebuild.rebuild(raw, output)
    labelled_df = output.read(schemas.LABELLED_TIMETABLE).select(
        "stop_id", "direction_id", "delay_minutes"
    )
    assert collect_sorted_rows(labelled_df) == [("a", None, -6.0), ("b", None, None)]

    (tmp_path / "trips.txt").write_text("route_id,service_id\nr,s")
    assert cli.main(["check-feed", "--raw", raw.root]) == 1
    assert "lacks the column(s) trip_id" in capsys.readouterr().err


def test_import_reads_only_numbered_position_files(spark, output, tmp_path):
    source = DataFolder(spark, str(tmp_path / "polls"))
    # Synthetic position reports; the second is unusable.
    reports = [{"trip_id": "7.0", "current_stop_sequence": 2, "vehicle_id": "007"}]
    reports += [{"trip_id": "NA", "speed_mph": math.nan}]
    snapshot = create_arrow_table(schemas.VEHICLE_POSITIONS.ddl, reports).drop_columns(
        ["snapshot_id"]
    )
    for name in (
        "vehicle_positions_old.csv",
        "vehicle_positions_3_copy.csv",
        "trip_updates_1.csv",
    ):
        write_csv_file(snapshot.select(["trip_id"]), Path(source.path(name)))
    with pytest.raises(MissingInputError, match="no file vehicle_positions_"):
        ingest.import_snapshot_files(source, output)
    assert not Path(output.root).exists()

    for snapshot_id, rows in {
        2: snapshot,
        5: snapshot[:0],
        10: snapshot[:1].select(sorted(snapshot.column_names)),
    }.items():
        write_csv_file(rows, Path(source.path(f"vehicle_positions_{snapshot_id}.csv")))
    imported_df = ingest.import_snapshot_files(source, output)
    expected = [
        (2, "7", "007", None, True),
        (2, None, None, None, False),
        (10, "7", "007", None, True),
    ]
    assert_rows_equal(
        imported_df.select(
            "snapshot_id", "trip_id", "vehicle_id", "speed_mph", "usable"
        ),
        expected,
    )
    summary_df = spark.read.csv(
        output.reports.path("imported_snapshots.csv"), header=True
    )
    assert_rows_equal(summary_df, [("2", "2", "1"), ("10", "1", "0")])
    assert (
        stages.resolve_positions_folder(source, output)
        .read(schemas.VEHICLE_POSITIONS)
        .count()
        == 3
    )


@pytest.mark.parametrize(
    ("feed", "job", "statement"),
    [
        (
            schemas.VEHICLE_FEED,
            ingest.ingest_vehicle_positions,
            "vehicle_positions_ingest",
        ),
        (schemas.TRIP_UPDATE_FEED, ingest.ingest_trip_updates, "trip_updates_ingest"),
    ],
)
def test_ingest_appends_only_new_snapshots(
    spark, awkward_dir, output, feed, job, statement
):
    full_source = DataFolder(spark, awkward_dir)
    partial_source = output.subfolder("early")
    partial_source.write_parquet(
        feed.name, full_source.read(feed).filter("snapshot_id < 15")
    )
    initial_files = set(job(partial_source, output).inputFiles())
    all_files = set(job(full_source, output).inputFiles())
    archive_df = job(full_source, output)
    assert initial_files < all_files == set(archive_df.inputFiles())
    assert_matches_sql(archive_df, awkward_dir, sql.load_statement(statement))


def test_ingest_weather_requires_data_in_observation_period(spark, awkward_dir, output):
    responses_df = DataFolder(spark, awkward_dir).read(schemas.WEATHER_RESPONSES)
    with pytest.raises(ValidationError, match="2020-01-01 to 2020-01-01"):
        ingest.ingest_weather(
            responses_df,
            spark.sql("SELECT DATE '2020-01-01' AS observation_date_local"),
            output,
        )


def test_stream_reads_ingest_archive(spark, awkward_dir, built):
    assert (
        cli.main(["ingest-vehicles", "--raw", awkward_dir, "--output", built.root]) == 0
    )
    landing_path = built.path("vehicle_positions.csv")
    assert (
        cli.main(
            [
                "stream",
                "snapshot_reports",
                "--landing",
                landing_path,
                "--output",
                built.root,
            ]
        )
        == 0
    )
    counts_df = upserts.SNAPSHOT_REPORTS.read(
        spark, Destination(built.path("streams/snapshot_reports"))
    )
    assert (
        counts_df.groupBy().sum("total_rows").first()[0]
        == built.read(schemas.VEHICLE_POSITIONS).count()
        > 0
    )
