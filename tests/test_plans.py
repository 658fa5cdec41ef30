"""Tests for delay, feed and label transformations on small, hand-checkable inputs."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from stopclock.errors import MissingInputError, ValidationError
from stopclock.functions.clock import LOCAL_ZONE
from stopclock.plans import delays, feeds, labels
from stopclock.plans.timetable import Timetable
from stopclock.sources import schemas
from tests.support import assert_rows_equal, create_dataframe


def create_single_stop_timetable(spark, scheduled_sec):
    ddl = "trip_id string, stop_sequence int, stop_id string, arrival_sec int, departure_sec int"
    trips_df = create_dataframe(
        spark,
        "trip_id string, route_id string, route_short_name string",
        [("1", "r", "R")],
    )
    return Timetable(
        create_dataframe(spark, ddl, [("1", 1, "s", scheduled_sec, scheduled_sec)]),
        trips_df,
    )


def report(local_time, **columns):
    epoch_seconds = local_time and int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo(LOCAL_ZONE))
        .timestamp()
    )
    return {
        "snapshot_id": 1,
        "trip_id": "1",
        "current_stop_sequence": 1,
        "vehicle_timestamp": epoch_seconds,
    } | columns


def positions(spark, *reports):
    return create_dataframe(spark, schemas.VEHICLE_POSITIONS.ddl, reports)


def test_worst_delay_can_be_negative(spark):
    positions_df = positions(
        spark, report("2025-04-01 10:04"), report("2025-04-02 09:51"), report(None)
    )
    worst_delays_df = delays.worst_clock_delays(
        positions_df, create_single_stop_timetable(spark, 36000)
    )
    assert_rows_equal(
        worst_delays_df.select("delay_minutes", "is_delayed"), [(-9.0, 0)]
    )


@pytest.mark.parametrize("due", [36000, None])
def test_worst_delay_breaks_ties_by_snapshot_then_vehicle(spark, due):
    positions_df = positions(
        spark,
        report("2025-04-01 09:54", snapshot_id=2, vehicle_id="a"),
        report("2025-04-01 09:54", vehicle_id=None),
        report("2025-04-01 10:06", vehicle_id="b"),
    )
    assert (
        delays.worst_clock_delays(
            positions_df, create_single_stop_timetable(spark, due)
        )
        .first()
        .vehicle_id
        == "b"
    )


@pytest.mark.parametrize("start_date", ["20250401", None, "20250431"])
def test_only_service_day_delay_handles_midnight_rollover(spark, start_date):
    positions_df = positions(spark, report("2025-04-02 00:15", start_date=start_date))
    timetable = create_single_stop_timetable(spark, 87000)
    assert (
        delays.worst_clock_delays(positions_df, timetable).first().delay_minutes
        == -1435
    )
    daily_delays_df = delays.service_day_delays(positions_df, timetable).select(
        "service_date", "delay_minutes", "is_delayed"
    )
    assert_rows_equal(daily_delays_df, [(date(2025, 4, 1), 5.0, 0)])


def test_service_days_remain_distinct_across_dst_transition(spark):
    service_dates = [date(2025, 3, day) for day in (8, 9, 10)]
    positions_df = positions(spark, *(report(f"{day} 10:01") for day in service_dates))
    daily_delays_df = delays.service_day_delays(
        positions_df, create_single_stop_timetable(spark, 36000)
    )
    assert_rows_equal(
        daily_delays_df.select("service_date", "delay_seconds"),
        [(day, 60) for day in service_dates],
    )


def test_extreme_timestamps_do_not_raise(spark):
    extreme_cases = [
        {"vehicle_timestamp": t, "start_date": d}
        for t in (2**63 - 1, -(2**63))
        for d in ("20250401", None)
    ]
    positions_df = positions(
        spark, *(report(None) | overrides for overrides in extreme_cases)
    )
    timetable = create_single_stop_timetable(spark, 36000)
    assert delays.worst_clock_delays(positions_df, timetable).count() == 1
    assert [
        row.is_delayed
        for row in delays.service_day_delays(positions_df, timetable).collect()
    ] == [1]


def test_flatten_vehicle_positions_can_preserve_nulls_and_use_spec_status_labels(spark):
    entities = [{"vehicle": {"current_status": 1}}]
    feed_df = create_dataframe(
        spark, schemas.VEHICLE_FEED.ddl, [{"snapshot_id": 1, "entity": entities}]
    )
    columns = ("current_status_name", "occupancy_label", "speed_mph")
    assert feeds.vehicle_positions(feed_df).select(*columns).first() == (
        "INCOMING_AT",
        "EMPTY",
        0,
    )
    spec_compliant_df = feeds.vehicle_positions(
        feed_df, feeds.SPECIFICATION_STATUS_LABELS, absent_as_null=True
    )
    assert spec_compliant_df.select(*columns).first() == ("STOPPED_AT", None, None)


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("string", ["\tNot Delayed\n", " YES "]),
        ("boolean", [False, True]),
        ("double", [0.0, 1.0]),
    ],
)
def test_clean_label_normalizes_values_and_drops_nulls(spark, sql_type, values):
    df = create_dataframe(
        spark, f"n int, is_delayed {sql_type}", enumerate([*values, None])
    )
    assert_rows_equal(labels.clean_label(df), [(0, 0), (1, 1)])


def test_label_value_report_counts_non_null_raw_values(spark):
    df = create_dataframe(
        spark, "late string", [("yes",), ("No",), ("No",), ("no",), (None,)]
    )
    assert_rows_equal(
        labels.label_value_report(df, "late"),
        [("yes", 1, 1, 0.25), ("No", 0, 2, 0.5), ("no", 0, 1, 0.25)],
    )


def test_clean_label_raises_on_missing_column_or_invalid_value(spark):
    with pytest.raises(MissingInputError, match="is_delayed"):
        labels.clean_label(create_dataframe(spark, "n int", [(1,)]))
    with pytest.raises(ValidationError, match="perhaps"):
        labels.clean_label(
            create_dataframe(spark, "is_delayed string", [("yes",), ("perhaps",)])
        )
