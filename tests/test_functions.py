"""Tests for scalar SQL expressions against hand-computed values."""

from datetime import date

import pytest

from stopclock.functions import clock, lateness, numbers, text
from stopclock.functions.sql import literal
from tests.support import create_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_expression_results(expression, sql_type, cases):
        rows = (
            create_dataframe(session, f"n int, x {sql_type}", enumerate(cases))
            .selectExpr("n", expression)
            .collect()
        )
        assert [value for _, value in sorted(rows)] == list(cases.values())

    return assert_expression_results


def test_null_markers_must_match_exactly(check):
    check(
        text.marker_to_null("x"),
        "string",
        {"": None, "N/A": None, "None": None, "na": "na", " ": " ", " NA": " NA"},
    )


def test_timetable_code_parsing(check):
    valid_cases = {"3": 3, " 3": 3, "03": 3, "3.0": 3, "-2": -2, "32767": 32767}
    check(
        text.timetable_code("x"),
        "string",
        valid_cases | dict.fromkeys(["3.5", "x", "", ".", "32768", "1 2", None]),
    )


def test_normalize_trip_id_strips_decimal_suffix_from_numeric_ids_only(check):
    cases = {
        "123.0": "123",
        "007.0": "007",
        "A.0": "A.0",
        "1.00": "1.00",
        ".0": ".0",
        "1.0\n": "1.0\n",
        None: None,
    }
    check(text.normalize_trip_id("x"), "string", cases)


def test_code_label_falls_back_to_numeric_code(check):
    check(
        text.code_label("x", {1: "it's one"}),
        "int",
        {1: "it's one", 7: "7", None: None},
    )


def test_literal_escapes_quotes_and_backslashes(check):
    value = "a'b\\c"
    check(literal(value), "int", {0: value})


def test_service_seconds(check):
    valid_cases = {
        "25:30:00": 91800,
        "00:00:00": 0,
        " 7:5:9 ": 25509,
        "100:00:00": 360000,
    }
    invalid_cases = dict.fromkeys(
        [
            "12:xx:00",
            "07:05",
            "1:2:3:4",
            "-1:00:00",
            "1000:00:00",
            "7:05:00\n",
            "",
            None,
        ]
    )
    check(clock.service_seconds("x"), "string", valid_cases | invalid_cases)


def test_seconds_to_interval_round_trip(check):
    check(
        clock.interval_to_seconds(clock.seconds_to_interval("x")),
        "int",
        {0: 0.0, 91800: 91800.0, None: None},
    )


def test_service_hour_clipping_and_rush_hour_bounds(check):
    check(clock.service_hour("x"), "int", {3599: 0, 91800: 25, None: None})
    check(clock.service_hour("x", clip=True), "int", {3600: 1, 91800: 23, None: None})
    check(
        clock.within_hours("x", clock.RUSH_HOURS),
        "int",
        {5: False, 6: True, 19: True, 20: False, None: None},
    )


def test_compact_date_parsing(check):
    invalid_cases = dict.fromkeys(
        ["20250229", "2025039", "202503090", "2025-03-09", None]
    )
    check(
        clock.compact_date("x"),
        "string",
        {"20240229": date(2024, 2, 29)} | invalid_cases,
    )


def test_parse_iso_date_returns_local_date(check):
    cases = {
        "2025-03-09T07:59:59+00:00": date(2025, 3, 8),
        "2025-03-10T07:00:00.5Z": date(2025, 3, 10),
        "2025-03-10T06:59:59": date(2025, 3, 9),
        "2025-03-10T04:00:00-03:00": date(2025, 3, 10),
        "2025-03-10T07:00": date(2025, 3, 10),
        "2025-03-10T07:00+01:00": date(2025, 3, 9),
        "2025-03-10": date(2025, 3, 9),
    }
    check(
        clock.parse_iso_date("x"),
        "string",
        cases | dict.fromkeys(["12:30", "2025", "2025-13-01T00:00:00", None]),
    )


def test_service_day_starts_one_hour_early_when_dst_begins(check):
    previous_midnight = 1741420800
    cases = {
        date(2025, 3, 8): previous_midnight,
        date(2025, 3, 9): previous_midnight + 23 * 3600,
        None: None,
    }
    check(clock.service_day_start("x"), "date", cases)


def test_out_of_range_epochs_do_not_raise(check):
    check(
        clock.summer_second_of_day("x"),
        "bigint",
        {0: 61200, -(2**63): (-(2**63) - 25200) % 86400},
    )
    check(
        clock.local_date("x"),
        "bigint",
        {0: date(1969, 12, 31), 2**63 - 1: None, -(2**63): None},
    )
    check(
        clock.format_summer_time("x"),
        "bigint",
        {25200: "1970-01-01 00:00:00", 2**63 - 1: None},
    )


def test_punctuality_threshold_is_five_minutes(check):
    minutes = lateness.to_minutes("x")
    check(
        minutes,
        "bigint",
        {seconds: round(seconds / 60, 2) for seconds in range(-130, 130)},
    )
    check(
        lateness.classify_punctuality(minutes),
        "bigint",
        {301: "late", 300: "on_time", -301: "early", None: "on_time"},
    )


def test_rounded_ratio_rounds_half_to_even(check):
    check(
        numbers.rounded_ratio("x", "200", 2),
        "bigint",
        {1: 0.0, 3: 0.02, 203: 1.02, 205: 1.02, 400: 2.0},
    )
    check(numbers.rounded_ratio("1", "x", 2), "bigint", {0: None})


def test_non_finite_and_out_of_range_values_are_sanitized(check):
    infinity = float("inf")
    check(
        numbers.sanitize_measurement("x"),
        "double",
        {1.5: 1.5, float("nan"): None, -infinity: None, 1e300: None},
    )
    check(
        numbers.clamp("x", 10.0),
        "double",
        {1.5: 1.5, -99.0: -10.0, infinity: 0.0, None: 0.0},
    )
