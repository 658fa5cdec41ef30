"""Tests for batch job scan counts and for correct handling of edge-case rows within those scans."""

import codecs
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest

from stopclock.errors import MissingInputError, ValidationError
from stopclock.jobs import ingest, rebuild, stages
from stopclock.plans import delays, features, labels
from stopclock.plans.timetable import Timetable
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_dataframe,
    read_report,
    collect_sorted_rows,
    write_csv_file,
)

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


@pytest.fixture
def folder(spark, tmp_path):
    """Return a DataFolder whose session does not truncate file paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return DataFolder(session, str(tmp_path))


def write_table(folder, table, rows):
    return folder.write_parquet(
        table.name, create_dataframe(folder.spark, table.ddl, rows)
    )


@contextmanager
def counted_scans(folder):
    """Yield a Counter of the block's scans by file or directory name, populated when the block exits."""
    spark, scan_counts = folder.spark, Counter()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    yield scan_counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        nodes = status_store.planGraph(execution_id).allNodes()
        for i in range(nodes.size()):
            scan_counts.update(
                re.findall(
                    r"^FileScan .*?Location: [^]]*/([^/\]]+)]", nodes.apply(i).desc()
                )
            )


def test_clean_timetable_counts_anomalous_stop_times_in_one_scan(folder):
    stop_times = [
        {"service_id": service_id, "arrival_time": "24:00:00"}
        for service_id in ("s", "s", "gone", None)
    ]
    stop_times += [
        {"service_id": "s", "arrival_time": "23:59:59", "departure_time": "24:00:01"},
        {},
    ]
    write_table(folder, schemas.FLAT_TIMETABLE, stop_times)
    write_table(
        folder,
        schemas.CALENDAR,
        [{"service_id": service_id} for service_id in ("s", "unused", None, None)],
    )
    write_table(folder, schemas.CALENDAR_DATES, [])
    with counted_scans(folder) as scan_counts:
        stages.clean_timetable(folder, folder)
    report = read_report(folder.reports, "timetable_clean")
    assert (report["rows_past_midnight"], report["rows_without_calendar"]) == (
        {"arrivals": 4, "departures": 1},
        3,
    )
    # The other scan is for column profiling.
    assert scan_counts["timetable_clean.parquet"] == 2


def test_empty_timetables_report_zero_counts(folder):
    for table in (
        schemas.FLAT_TIMETABLE,
        schemas.CALENDAR,
        schemas.CALENDAR_DATES,
        schemas.LABELLED_TIMETABLE,
    ):
        write_table(folder, table, [])
    assert stages.clean_timetable(folder, folder).isEmpty()
    report = read_report(folder.reports, "timetable_clean")
    assert (report["rows_past_midnight"], report["rows_without_calendar"]) == (
        {"arrivals": 0, "departures": 0},
        0,
    )
    assert stages.prepare_modeling_dataset(folder, folder).isEmpty()
    assert read_report(folder.reports, "modeling_dataset")["all_rows"] == 0


def test_trips_and_trip_lengths_are_computed_in_one_scan(folder):
    # Trip b belongs to two routes, trip c has a null route and stop sequence, and one stop time has a null trip ID.
    stop_times = [
        ("a", "R", "x", 1),
        ("a", "R", "y", 4),
        ("a", "R", "y", 4),
        ("b", "R", None, 2),
        ("b", "S", "z", 9),
    ]
    stop_times += [("c", None, "x", None), (None, "R", "w", 20)]
    columns = ("trip_id", "route_short_name", "stop_id", "stop_sequence")
    labelled_df = write_table(
        folder,
        schemas.LABELLED_TIMETABLE,
        [dict(zip(columns, row), delay_minutes=1.0) for row in stop_times],
    )
    with counted_scans(folder) as scan_counts:
        modeling_df = stages.prepare_modeling_dataset(folder, folder)
    expected_df = features.training_rows(labelled_df, Timetable.from_rows(labelled_df))
    assert collect_sorted_rows(modeling_df) == collect_sorted_rows(
        expected_df.select(*modeling_df.columns)
    )
    trip_sizes = set(
        collect_sorted_rows(
            modeling_df.select("trip_id", "trip_length", "route_stop_count")
        )
    )
    assert trip_sizes == {("a", 4, 3), ("b", 9, 3), ("b", 9, 1), ("c", None, None)}
    # The other scans are for observed rows, route stop counts and label coverage.
    assert scan_counts["labelled_timetable.parquet"] == 4


def test_rebuild_computes_coverage_once_per_run(folder, awkward_dir, monkeypatch):
    raw_folder = DataFolder(folder.spark, awkward_dir)
    original_coverage = labels.coverage
    coverage_calls = []
    monkeypatch.setattr(
        labels,
        "coverage",
        lambda df: coverage_calls.append(df) or original_coverage(df),
    )
    rebuild.rebuild(raw_folder, folder)
    summary = read_report(folder.reports, "modeling_dataset")
    assert len(coverage_calls) == 1

    Path(folder.path("finished_stages/modeling_dataset.json")).write_text("")
    rebuild.rebuild(raw_folder, folder)
    assert (
        len(coverage_calls) == 2
        and read_report(folder.reports, "modeling_dataset") == summary
    )


def write_snapshots(folder, report_counts):
    """Write one synthetic snapshot CSV per count, with that many identical reports plus one without a trip ID."""
    for snapshot_id, report_count in enumerate(report_counts):
        reports = [{"trip_id": "7", "current_stop_sequence": 1}] * report_count + [
            {"vehicle_id": "v"}
        ]
        snapshot = create_arrow_table(
            schemas.VEHICLE_POSITIONS.ddl, reports
        ).drop_columns(["snapshot_id"])
        columns = sorted(snapshot.column_names, reverse=snapshot_id % 2 == 1)
        write_csv_file(
            snapshot.select(columns),
            Path(folder.path(f"polls/vehicle_positions_{snapshot_id}.csv")),
        )
    return folder.subfolder("polls")


def test_import_scans_once_and_coalesces_small_files(folder):
    folder.spark.conf.set("spark.sql.files.minPartitionNum", "1")
    snapshot_folder = write_snapshots(folder, range(100))
    with counted_scans(folder) as scan_counts:
        imported_df = ingest.import_snapshot_files(snapshot_folder, folder)
    assert scan_counts["polls"] == len(imported_df.inputFiles()) == 1
    file_stats_df = folder.spark.read.csv(
        folder.reports.path("imported_snapshots.csv"), header=True, inferSchema=True
    )
    assert_rows_equal(
        file_stats_df, [(snapshot_id, snapshot_id + 1, 1) for snapshot_id in range(100)]
    )
    assert folder.spark.conf.get(OPEN_COST_KEY, None) is None


def test_import_uses_one_partition_per_large_file(folder):
    folder.spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    imported_df = ingest.import_snapshot_files(
        write_snapshots(folder, [30_000] * 2 + [1] * 12), folder
    )
    snapshots_by_file = (
        imported_df.groupBy("_metadata.file_name")
        .agg({"snapshot_id": "collect_set"})
        .collect()
    )
    assert {(0,), (1,)} < {tuple(snapshot_ids) for _, snapshot_ids in snapshots_by_file}


def test_import_respects_session_open_cost(folder):
    folder.spark.conf.set(OPEN_COST_KEY, "1g")
    assert (
        len(
            ingest.import_snapshot_files(
                write_snapshots(folder, [1] * 12), folder
            ).inputFiles()
        )
        == 12
    )
    assert folder.spark.conf.get(OPEN_COST_KEY) == "1g"


@pytest.mark.parametrize("nothing", [b"", codecs.BOM_UTF8])
def test_import_requires_position_file_with_at_least_one_line(
    folder, tmp_path, nothing
):
    output = folder.subfolder("output")
    (tmp_path / "vehicle_positions_1.csv").write_bytes(nothing)
    with pytest.raises(MissingInputError, match="no file vehicle_positions_"):
        ingest.import_snapshot_files(folder, output)
    assert not Path(output.root).exists()
    (tmp_path / "vehicle_positions_1.csv").write_bytes(nothing + b"\n")
    assert ingest.import_snapshot_files(folder, output).isEmpty()


def make_vehicle_report(snapshot_id, trip_id, stop_sequence, delay_seconds=0):
    """Build a synthetic position report for a vehicle scheduled to arrive at 10:00."""
    key_fields = {
        "snapshot_id": snapshot_id,
        "trip_id": trip_id,
        "current_stop_sequence": stop_sequence,
    }
    return key_fields | {
        "vehicle_timestamp": (
            None if delay_seconds is None else 17 * 3600 + delay_seconds
        )
    }


def make_stop_time(trip_id, stop_sequence, arrival_sec=36000, route="r"):
    return {
        "trip_id": trip_id,
        "stop_sequence": stop_sequence,
        "arrival_sec": arrival_sec,
        "route_id": route,
    }


def test_snapshot_stats_do_not_rescan_timetable(folder, monkeypatch):
    # Covers duplicate, conflicting, untimed and unreported stop times, a trip on two routes, and null join keys.
    stop_times = [
        make_stop_time("1", 1),
        make_stop_time("1", 1),
        make_stop_time("1", 1, 36600),
        make_stop_time("1", 2, None),
        make_stop_time("1", 3),
    ]
    stop_times += [
        make_stop_time("2", 1),
        make_stop_time("2", 2, route="other"),
        make_stop_time(None, 1),
        make_stop_time("1", None),
    ]
    write_table(folder, schemas.CLEAN_TIMETABLE, stop_times)
    reports = [make_vehicle_report(1, "1.0", 1, 360)] * 2 + [
        make_vehicle_report(1, "1", 2),
        make_vehicle_report(1, None, 1),
        make_vehicle_report(1, "1", None),
    ]
    reports += [
        make_vehicle_report(2, "1", 1, -600),
        make_vehicle_report(2, "2", 1, None),
        make_vehicle_report(3, "9", 1),
        make_vehicle_report(None, "2", 1),
    ]
    write_table(folder, schemas.VEHICLE_POSITIONS, reports)
    original_snapshot_tallies = delays.snapshot_tallies
    source_tables = set()

    def spy_snapshot_tallies(positions_df, visits_df):
        source_tables.update(Path(file).parent.name for file in visits_df.inputFiles())
        return original_snapshot_tallies(positions_df, visits_df)

    monkeypatch.setattr(delays, "snapshot_tallies", spy_snapshot_tallies)
    with counted_scans(folder) as scan_counts:
        stages.measure_delays(folder, folder)
    snapshot_stats_df = folder.spark.read.csv(
        folder.reports.path("snapshot_delays.csv"), header=True, inferSchema=True
    )
    expected_rows = [
        (1, 5, 2, 3, 2, 6.0),
        (2, 2, 0, 2, 0, -10.0),
        (3, 1, 0, 0, 0, None),
        (None, 1, 0, 1, 0, 0.0),
    ]
    assert_rows_equal(
        snapshot_stats_df.select(
            "snapshot_id", "total_rows", "dropped", "matched", "delayed", "avg_delay"
        ),
        expected_rows,
    )
    expected_totals = {
        "snapshots": 4,
        "snapshots_passed_over": 1,
        "reports": 9,
        "dropped": 2,
        "rows_before": 6,
        "rows_after": 4,
    }
    assert read_report(folder.reports, "stop_delays") == expected_totals
    assert (
        source_tables == {"stop_delays.parquet"} and not scan_counts["stop_delays.csv"]
    )


def test_measure_delays_finds_single_match_among_many_unmatched_reports(folder):
    write_table(
        folder,
        schemas.CLEAN_TIMETABLE,
        [make_stop_time("1", 1), make_stop_time(None, None)],
    )
    unmatched_reports = [make_vehicle_report(1, None, None)] + [
        make_vehicle_report(1, "1", 2 + i) for i in range(3000)
    ]
    write_table(folder, schemas.VEHICLE_POSITIONS, unmatched_reports)
    with pytest.raises(ValidationError, match="No position report"):
        stages.measure_delays(folder, folder)
    assert (
        not folder.copies(schemas.STOP_DELAYS)
        and not Path(folder.reports.root).exists()
    )

    write_table(
        folder,
        schemas.VEHICLE_POSITIONS,
        [*unmatched_reports, make_vehicle_report(2, "1", 1, 60)],
    )
    assert collect_sorted_rows(
        stages.measure_delays(folder, folder).select("trip_id", "delay_minutes")
    ) == [("1", 1.0)]
