"""Schedule and delay overview reports: one table per chart, plus summary metrics."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stopclock.functions.clock import WEEKDAYS
from stopclock.jobs import current
from stopclock.plans import punctuality, schedule
from stopclock.plans.labels import IS_OBSERVED, LABEL
from stopclock.plans.timetable import Timetable
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize


def report_schedule(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Write chart tables for the clean timetable under `schedule_report/`, and return the summary metrics."""
    clean_df = output.read(schemas.CLEAN_TIMETABLE)
    stops_df = raw.read(schemas.STOPS)
    timetable = Timetable.from_rows(clean_df)
    timetable = replace(timetable, trips=materialize(timetable.trips))
    folder = output.subfolder("schedule_report")
    charts = {
        "totals": lambda: schedule.totals(clean_df),
        "trips_by_start_hour": lambda: schedule.trips_by_start_hour(timetable),
        "trips_by_weekday": lambda: schedule.trips_by_weekday(timetable),
        "top_routes": lambda: schedule.top_routes(timetable),
        "busiest_stops": lambda: schedule.busiest_stops(timetable, stops_df),
        "route_weekday_matrix": lambda: schedule.route_weekday_matrix(timetable),
        "past_midnight_routes": lambda: schedule.past_midnight_routes(timetable),
        "longest_routes": lambda: schedule.longest_routes(timetable),
    }
    return folder.publish("overview", schedule.overview(_publish_all(folder, charts)))


def report_delays(output: DataFolder) -> DataFrame:
    """Write chart tables for the labelled CSV export under `delay_report/`, and return the summary metrics."""
    export_df = current.labelled_timetable(output, suffixes=("csv",))
    report_cols = (
        "trip_id",
        "route_short_name",
        "arrival_sec",
        *WEEKDAYS,
        "prcp",
        "tmax",
        "occupancy_label",
    )
    labelled_df = materialize(
        export_df.selectExpr(*report_cols, "delay_minutes", LABEL)
    )
    observed_df = labelled_df.filter(IS_OBSERVED)
    charts = {
        "delay_histogram": lambda: punctuality.delay_histograms(observed_df),
        "delay_by_route": lambda: punctuality.by_route(observed_df),
        "delay_vs_weather": lambda: punctuality.by_weather(observed_df),
        "delay_by_hour": lambda: punctuality.by_hour(observed_df),
        "delay_by_weekday": lambda: punctuality.by_weekday(labelled_df),
        "delay_by_occupancy": lambda: punctuality.by_occupancy(observed_df),
        "overview": lambda: punctuality.overview(labelled_df),
    }
    return _publish_all(output.subfolder("delay_report"), charts)["overview"]


def _publish_all(
    folder: DataFolder, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def publish(name: str) -> DataFrame:
        return folder.publish(name, builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                folder.spark, [partial(publish, name) for name in builders]
            ),
        )
    )
