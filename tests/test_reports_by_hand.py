"""Tests for reports on synthetic inputs with hand-computed expected results."""

from datetime import date

from stopclock.plans import punctuality, schedule, segments
from stopclock.plans.timetable import Timetable
from stopclock.sources import schemas
from tests.support import assert_rows_equal, create_dataframe

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (10, 11, 12))


def timetable(spark, stop_times, trips):
    return Timetable(
        create_dataframe(
            spark,
            "trip_id string, stop_sequence int, stop_id string, arrival_sec int, departure_sec int",
            stop_times,
        ),
        create_dataframe(
            spark, "trip_id string, route_id string, service_id string", trips
        ),
    )


def test_headways(spark):
    arrival_by_trip = {
        "a": 100,
        "b": 700,
        "c": 700,
        "d": 1000,
        "weekend": 400,
        "untimed": None,
    }
    stop_times = [
        (trip_id, 1, "s", arrival_sec)
        for trip_id, arrival_sec in arrival_by_trip.items()
    ] + [("b", 1, "s", 700)]
    trips = [
        (trip_id, "r", "sat" if trip_id == "weekend" else "mon")
        for trip_id in arrival_by_trip
    ]
    headways_df = schedule.compute_headways(timetable(spark, stop_times, trips))
    assert_rows_equal(
        headways_df.select(
            "trip_id", "headway_sec", "route_mean_headway_sec", "deviation_sec"
        ),
        [
            ("a", None, 300.0, None),
            ("b", 600, 300.0, 300.0),
            ("c", 0, 300.0, -300.0),
            ("d", 300, 300.0, 0.0),
            ("weekend", None, 300.0, None),
        ],
    )


def test_daily_coverage(spark):
    trips = [
        ("a", "r", "week"),
        ("b", "r", "week"),
        ("c", "r", "extra"),
        ("no calls", "r", "week"),
    ]
    calendar_df = create_dataframe(
        spark, schemas.CALENDAR.ddl, [("week", *"1111100", "20250101", "20251231")]
    )
    calendar_dates_df = create_dataframe(
        spark,
        schemas.CALENDAR_DATES.ddl,
        [("week", "20250311", "2"), ("extra", "20250312", "1")],
    )
    observed_trips = [
        (MONDAY, "a"),
        (MONDAY, "a"),
        (MONDAY, "c"),
        (TUESDAY, "a"),
        (WEDNESDAY, "c"),
    ]
    coverage_df = schedule.daily_coverage(
        timetable(spark, [(trip_id, 1, "s", 0) for trip_id in "abc"], trips),
        calendar_df,
        calendar_dates_df,
        create_dataframe(spark, "service_date date, trip_id string", observed_trips),
    )
    assert_rows_equal(
        coverage_df, [(MONDAY, "r", 2, 1, 0.5), (WEDNESDAY, "r", 3, 1, 1 / 3)]
    )


def test_rain_effect(spark):
    weather_rows = [(MONDAY, 0.5, 1), (TUESDAY, 0.0, 0), (WEDNESDAY, None, 0)]
    delay_minutes = {
        ("r", MONDAY): [3, 6, 9],
        ("r", TUESDAY): [0, 1, 2],
        ("r", WEDNESDAY): [50],
        ("q", TUESDAY): [7],
    }
    delay_rows = [
        (route, day, delay, int(delay > 5))
        for (route, day), delays in delay_minutes.items()
        for delay in delays
    ]
    rain_effect_df = punctuality.rain_effect(
        create_dataframe(
            spark,
            "route_id string, service_date date, delay_minutes double, is_delayed int",
            delay_rows,
        ),
        create_dataframe(
            spark, "wx_date date, prcp double, is_rainy int", weather_rows
        ),
    )
    assert_rows_equal(
        rain_effect_df,
        [
            ("r", 3, 3, 6.0, 1.0, 2 / 3, 0.0, 5.0),
            ("q", 0, 1, None, 7.0, None, 1.0, None),
        ],
    )


def test_route_extremes(spark):
    delay_minutes = {
        "late": [1, 2, 9],
        "twin": [4, 4, 4],
        "early": [-8, -2, 0, 2],
        "rare": [60, 60],
        None: [99, 99, 99],
    }
    delay_rows = [
        (route, "v", delay, int(delay > 5))
        for route, delays in delay_minutes.items()
        for delay in delays
    ]
    delays_df = create_dataframe(
        spark,
        "route_short_name string, vehicle_id string, delay_minutes double, is_delayed int",
        delay_rows,
    )
    assert_rows_equal(
        punctuality.route_extremes(delays_df, length=2),
        [
            ("latest", 1, "late", 3, 4.0, 2.0, 1 / 3),
            ("latest", 2, "twin", 3, 4.0, 4.0, 0.0),
            ("earliest", 1, "early", 4, -2.0, -1.0, 0.0),
            ("earliest", 2, "late", 3, 4.0, 2.0, 1 / 3),
        ],
    )


def test_delay_growth_counts_only_consecutive_stops_on_same_service_day(spark):
    stop_times = [
        ("t", stop_sequence, stop_id, 0)
        for stop_sequence, stop_id in ((1, "a"), (5, "b"), (5, "b"), (6, "c"))
    ]
    delay_seconds = {
        MONDAY: {"a": 100, "b": 400, "c": 350},
        TUESDAY: {"a": 0, "b": 20},
        WEDNESDAY: {"a": 0, "c": 900},
    }
    delay_rows = [
        (
            day,
            "t",
            {"a": 1, "b": 5, "c": 6}[stop_id],
            "r",
            stop_id,
            delay,
            int(delay > 300),
        )
        for day, delay_by_stop in delay_seconds.items()
        for stop_id, delay in delay_by_stop.items()
    ]
    ddl = """service_date date, trip_id string, stop_sequence int, route_id string, stop_id string,
        delay_seconds bigint, is_delayed int"""
    growth_df = segments.delay_growth(
        create_dataframe(spark, ddl, delay_rows), timetable(spark, stop_times, [])
    )
    assert_rows_equal(
        growth_df,
        [
            ("r", "a", "b", 2, 1, 320, 160.0, 160.0, 1),
            ("r", "b", "c", 1, 0, -50, -50.0, -50.0, 2),
        ],
    )
