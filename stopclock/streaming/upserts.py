"""Upsert specs for the keyed live tables. Each is readable at any time, e.g. `WORST_DELAYS.read(spark, destination)`."""

from pyspark.sql import DataFrame

from stopclock.functions.clock import epoch_to_timestamp
from stopclock.functions.lateness import is_early, is_late, is_on_time
from stopclock.functions.sql import named_columns
from stopclock.operators.ranking import first_per_key
from stopclock.plans import delays
from stopclock.streaming.runner import UpsertSpec

REPORT_KEY = ("vehicle_id", "vehicle_timestamp")
PUNCTUALITY_COUNTS = {
    "reports": "true",
    "late": is_late(),
    "early": is_early(),
    "on_time": is_on_time(),
}
WORST_DELAY_COLUMNS = (
    *delays.SERVICE_DAY_KEY,
    *(
        "route_id",
        "stop_id",
        "vehicle_id",
        "vehicle_timestamp",
        "delay_seconds",
        "delay_minutes",
        "is_delayed",
    ),
)


def _merge_worst_delays(rows: DataFrame) -> DataFrame:
    return delays.keep_worst_delay(rows, delays.SERVICE_DAY_KEY, "delay_seconds")


def _deduplicate_reports(rows: DataFrame) -> DataFrame:
    return first_per_key(
        rows,
        REPORT_KEY,
        ["snapshot_id", "trip_id NULLS LAST", "current_stop_sequence NULLS LAST"],
    )


def _merge_hourly_counts(tallies: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in (*PUNCTUALITY_COUNTS, "total_delay_sec")
    }
    return tallies.groupBy("route_id", "hour_start").agg(
        *named_columns(**sum_exprs, max_delay_sec="max(max_delay_sec)")
    )


def _format_hourly_punctuality(tallies: DataFrame) -> DataFrame:
    window_start, mean_delay = named_columns(
        window_start=epoch_to_timestamp("hour_start"),
        mean_delay_sec="total_delay_sec / reports",
    )
    return tallies.select(
        "route_id", window_start, *PUNCTUALITY_COUNTS, mean_delay, "max_delay_sec"
    )


WORST_DELAYS = UpsertSpec(
    _merge_worst_delays, lambda rows: rows.select(*WORST_DELAY_COLUMNS)
)
DISTINCT_REPORTS = UpsertSpec(_deduplicate_reports)
SNAPSHOT_REPORTS = UpsertSpec(delays.add_snapshot_tallies, delays.snapshot_report)
ROUTE_PUNCTUALITY = UpsertSpec(_merge_hourly_counts, _format_hourly_punctuality)
