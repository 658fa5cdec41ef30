"""Data quality audits for the raw tables, derived tables and feed snapshots."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stopclock.functions.sql import literal, named_columns
from stopclock.network import Network
from stopclock.operators import grouping, profiling
from stopclock.operators.joins import union_by_name
from stopclock.plans import delays, estimates, feeds, labels, weather
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder

_JOIN_KEYS = (
    (schemas.ROUTES, ["route_id"]),
    (schemas.TRIPS, ["trip_id"]),
    (schemas.STOPS, ["stop_id"]),
    (schemas.CALENDAR, ["service_id"]),
    (schemas.CALENDAR_DATES, ["service_id", "exception_date"]),
    (schemas.STOP_TIMES, ["trip_id", "stop_sequence"]),
    (schemas.WEATHER_DAILY, ["obs_date"]),
    (schemas.VEHICLE_POSITIONS, ["trip_id", "current_stop_sequence"]),
)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables' join keys for uniqueness, as stored, and count rows that would cause join fan-out."""
    raw_dfs = DataFolder(spark, data_dir).read_all(
        replace(table, null_markers=False) for table, _ in _JOIN_KEYS
    )
    return union_by_name(
        profiling.key_profile(df, keys).select(
            *named_columns(table_name=literal(table.name)), "*"
        )
        for df, (table, keys) in zip(raw_dfs, _JOIN_KEYS)
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of missing values for each flat timetable column that has any."""
    return profiling.missing_values(Network(spark, data_dir).flat_timetable)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each labelled timetable column: data type, missing values and exact distinct count."""
    return profiling.column_profile(Network(spark, data_dir).labelled_timetable)


def report_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per route, the reasons a delay cannot be computed from a position report."""
    network = Network(spark, data_dir)
    return delays.audit_matches(network.positions, network.timetable)


def weather_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage between the weather data and the timetable's start dates."""
    network = Network(spark, data_dir)
    return weather.join_report(
        network.weather_days,
        network.dated_timetable.rows(),
        network.weather_timetable.rows(),
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the proportion of timetable rows with an observed delay, and the dates covered."""
    return labels.coverage(Network(spark, data_dir).labelled(details=["snapshot_ts"]))


def observed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed stop events by label, occupancy, vehicle status and rain flag, including nulls."""
    network = Network(spark, data_dir)
    detail_columns = ["current_status_name", "occupancy_label"]
    observed_df = network.observed(network.weather_timetable, detail_columns)
    return grouping.value_shares(
        observed_df, [labels.LABEL, *detail_columns, "is_rainy"], include_null=True
    )


def clock_delay_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per service day whose delay or label is wrong if midnight rollover and DST are ignored."""
    network = Network(spark, data_dir)
    return delays.summarize_clock_errors(
        delays.match_reports(network.positions, network.visits)
    )


def trip_update_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip update snapshot: size, trips, routes and published arrival delays."""
    return feeds.trip_update_summary(
        Network(spark, data_dir).read(schemas.TRIP_UPDATE_FEED)
    )


def vehicle_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle snapshot: real and schedule-based vehicles, routes, trips and speeds."""
    return feeds.vehicle_summary(Network(spark, data_dir).read(schemas.VEHICLE_FEED))


def snapshot_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-snapshot value counts for vehicle status, occupancy and the five most frequent routes."""
    network = Network(spark, data_dir)
    return feeds.snapshot_breakdowns(
        network.read(schemas.VEHICLE_FEED), network.read(schemas.TRIP_UPDATE_FEED)
    )


def snapshot_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingested position snapshot: dropped, matched and late row counts, and delays."""
    network = Network(spark, data_dir)
    return delays.snapshot_report(
        delays.snapshot_tallies(network.positions, network.visits)
    )


def approx_daily_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of archived vehicles, trips, routes and stops, per day and overall."""
    return estimates.fleet_counts(Network(spark, data_dir).positions)
