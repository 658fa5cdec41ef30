"""Queries for bus delays and on-time performance."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import overviews
from stopclock.network import Network
from stopclock.plans import delays, feeds, punctuality, segments
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder


def delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed delays: coverage, punctuality, spread, worst route and worst hour."""
    output = DataFolder.scratch(spark)
    output.write_csv(
        schemas.LABELLED_TIMETABLE.name,
        Network(spark, data_dir).labelled_with_durations,
    )
    return overviews.report_delays(output)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late, early and on-time rates and delay statistics, overall and by vehicle status."""
    return punctuality.on_time_performance(
        Network(spark, data_dir).stop_delays(["current_status_name"])
    )


def route_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five routes furthest behind schedule and the five furthest ahead."""
    return punctuality.route_extremes(Network(spark, data_dir).stop_delays())


def worst_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed stop visits, each with its source vehicle report."""
    return punctuality.worst_observations(
        Network(spark, data_dir).stop_delays(delays.LABEL_DETAILS)
    )


def service_day_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum delay per service day, trip and stop, handling midnight rollover and DST transitions."""
    return Network(spark, data_dir).service_day_delays.select(
        *delays.SERVICE_DAY_KEY,
        *(
            "route_id",
            "route_short_name",
            "stop_id",
            "vehicle_id",
            "vehicle_timestamp",
            "scheduled_timestamp",
        ),
        *("delay_seconds", "delay_minutes", "is_delayed"),
    )


def daily_route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily on-time performance per route."""
    return punctuality.by_route_and_day(Network(spark, data_dir).service_day_delays)


def feed_vs_measured_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the agency's published delays with measured delays per route."""
    network = Network(spark, data_dir)
    published = feeds.flatten_stop_updates(
        network.read(schemas.TRIP_UPDATE_FEED), ["route_id", "arrival_delay"]
    )
    return punctuality.compare_published_and_measured(
        published, network.service_day_delays
    )


def rain_effect_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's delays on rainy and dry service days."""
    network = Network(spark, data_dir)
    return punctuality.rain_effect(network.service_day_delays, network.weather_days)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of observed delays over the full range and from -20 to +20 minutes."""
    return punctuality.delay_histograms(Network(spark, data_dir).observed())


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay and late rate for each route with at least three observations."""
    return punctuality.by_route(Network(spark, data_dir).observed())


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay, median delay and standard error for each scheduled hour."""
    return punctuality.by_hour(Network(spark, data_dir).observed())


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed delays and scheduled trip counts by day of the week."""
    network = Network(spark, data_dir)
    return punctuality.by_weekday(network.labelled(network.dated_timetable))


def delay_by_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays by occupancy level: empty, few seats available or full."""
    return punctuality.by_occupancy(
        Network(spark, data_dir).observed(details=["occupancy_label"])
    )


def delay_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed delays by the labelled timetable's rainfall and maximum temperature."""
    network = Network(spark, data_dir)
    return punctuality.by_weather(network.observed(network.weather_timetable))


def stop_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay statistics and the late rate of observed visits per stop."""
    return punctuality.by_stop(Network(spark, data_dir).observed(details=["speed_mph"]))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail delay quantiles across all matched reports, overall and per route."""
    network = Network(spark, data_dir)
    return punctuality.delay_quantiles(
        delays.with_clock_delay(delays.match_reports(network.positions, network.visits))
    )


def segment_delay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in delay on each route segment and how often buses become late there."""
    network = Network(spark, data_dir)
    return segments.delay_growth(network.service_day_delays, network.timetable)
