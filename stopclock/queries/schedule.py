"""Queries on scheduled service in the timetable."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import overviews
from stopclock.network import Network
from stopclock.plans import schedule
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder


def schedule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the timetable: totals, top routes and stops, peak hour, busiest day and night service."""
    network = Network(spark, data_dir)
    output = DataFolder.scratch(spark)
    output.store(schemas.CLEAN_TIMETABLE, network.clean_timetable)
    return overviews.report_schedule(network.folder, output)


def trip_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stop and start time of each trip."""
    return schedule.trip_starts(Network(spark, data_dir).timetable)


def trips_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips by start hour."""
    return schedule.trips_by_start_hour(Network(spark, data_dir).timetable)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trip runs by day of the week."""
    return schedule.trips_by_weekday(Network(spark, data_dir).dated_timetable)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by stop count and the top 20 by trip count."""
    return schedule.top_routes(Network(spark, data_dir).timetable)


def busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stops by trip count."""
    network = Network(spark, data_dir)
    return schedule.busiest_stops(network.timetable, network.read(schemas.STOPS))


def route_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trip runs by route and day of the week."""
    return schedule.route_weekday_matrix(Network(spark, data_dir).dated_timetable)


def past_midnight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per route, the trips with stop times after midnight."""
    return schedule.past_midnight_routes(Network(spark, data_dir).timetable)


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by average trip length."""
    return schedule.longest_routes(Network(spark, data_dir).timetable)


def headway_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop visit's scheduled headway and its deviation from the route's mean headway."""
    return schedule.compute_headways(Network(spark, data_dir).timetable)


def daily_service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips scheduled by the service calendar with observed trips, per date and route."""
    network = Network(spark, data_dir)
    calendar_df = network.read(schemas.CALENDAR)
    exceptions_df = network.read(schemas.CALENDAR_DATES)
    return schedule.daily_coverage(
        network.timetable, calendar_df, exceptions_df, network.service_day_delays
    )
