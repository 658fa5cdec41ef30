"""Parse and join the GTFS schedule: regular bus routes, trips, stop times and service calendars."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stopclock.functions.clock import (
    WEEKDAYS,
    compact_date,
    seconds_to_interval,
    service_seconds,
)
from stopclock.functions.sql import with_columns, literal, named_columns, nulls_last
from stopclock.functions.text import timetable_code
from stopclock.operators.joins import KEY_HASH, attach, with_key_hash

# Regular bus routes have GTFS route type 3 and exclude school and rail replacement routes.
BUS_ROUTE_TYPE = 3
SCHOOL_ROUTE_PREFIX = "School"
RAIL_REPLACEMENT_ROUTE = "CTBUS"

# GTFS exception_type values in calendar_dates.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

VISIT_KEY = ("trip_id", "stop_sequence")
CALL_COLUMNS = (*VISIT_KEY, "stop_id", "arrival_sec", "departure_sec")

CODES = (
    "stop_sequence",
    "pickup_type",
    "drop_off_type",
    "timepoint",
    "direction_id",
    "bikes_allowed",
    "wheelchair_accessible",
    "route_type",
)
TIMES = {"arrival_time": "arrival_sec", "departure_time": "departure_sec"}

DROPPED_COLUMNS = {
    "hardly ever filled": ("stop_headsign", "shape_dist_traveled", "trip_short_name"),
    "only of use to the operator's own systems": ("block_id", "shape_id", "agency_id"),
    "only of use for display": (
        "route_desc",
        "route_url",
        "route_color",
        "route_text_color",
    ),
}


@dataclass(frozen=True)
class Timetable:
    """A timetable split into calls and trips, so plans can filter or aggregate the large calls table before joining."""

    calls: DataFrame
    """One row per call (GTFS stop time), including duplicates. Calls with no match in `trips` are ignored."""
    trips: DataFrame
    """One row per bus trip, with its route and service attributes."""
    has_few_trips: bool = False
    """Whether `trips` is known to be small enough to broadcast."""
    joined: DataFrame | None = None
    """The pre-joined calls and trips, if the source is already denormalised."""

    @classmethod
    def from_files(
        cls,
        routes: DataFrame,
        trips: DataFrame,
        stop_times: DataFrame,
        has_few_trips: bool = False,
    ) -> "Timetable":
        """Build a typed timetable of regular bus routes from the raw GTFS tables."""
        return cls(
            cast_raw_columns(stop_times),
            cast_raw_columns(bus_trips(routes, trips)),
            has_few_trips,
        )

    @classmethod
    def from_rows(cls, clean_df: DataFrame) -> "Timetable":
        """Build a timetable from a cleaned, denormalised table with one row per call."""
        trip_cols = [
            "trip_id",
            "route_id",
            "route_short_name",
            "service_id",
            "direction_id",
            *WEEKDAYS,
        ]
        return cls(
            clean_df.select(*CALL_COLUMNS),
            clean_df.select(*trip_cols).distinct(),
            joined=clean_df,
        )

    def with_trips(
        self, enrich: Callable[..., DataFrame], *tables: DataFrame
    ) -> "Timetable":
        """Return a new timetable with `trips` replaced by `enrich(trips, *tables)`."""
        return Timetable(self.calls, enrich(self.trips, *tables), self.has_few_trips)

    def with_calls(self, calls: DataFrame) -> "Timetable":
        """Return a new timetable with the given calls and the same trips."""
        return Timetable(calls, self.trips, self.has_few_trips)

    def join_trips(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Inner join `rows` to the bus trips on `trip_id`, adding the given trip columns (all by default)."""
        trips = self.trips.select("trip_id", *columns) if columns else self.trips
        return attach(
            rows,
            trips.hint("broadcast") if self.has_few_trips else trips,
            ["trip_id"],
            "inner",
        )

    def rows(self) -> DataFrame:
        """Return one row per call, including duplicates, with all trip columns."""
        return self.join_trips(self.calls) if self.joined is None else self.joined

    def visits(self) -> DataFrame:
        """Deduplicate calls by trip and stop sequence and add the key hash. Non-bus trips are included.

        The earliest call is kept for each key. Each column is aggregated separately to allow column pruning, so
        a plan that needs only the arrival time does not read or shuffle the other columns.
        """
        sort_key = f"{nulls_last('arrival_sec')}, {nulls_last('stop_id')}"
        aggregates = named_columns(
            stop_id=f"min(struct({sort_key})).stop_id",
            arrival_sec="min(arrival_sec)",
            departure_sec=f"min(struct({sort_key}, departure_sec)).departure_sec",
        )
        return (
            with_key_hash(self.calls, VISIT_KEY)
            .groupBy(KEY_HASH, *VISIT_KEY)
            .agg(*aggregates)
        )

    def per_trip(self, **aggregates: str) -> DataFrame:
        """Aggregate calls by trip and join the trip columns. Trips without calls are excluded."""
        return self.join_trips(
            self.calls.groupBy("trip_id").agg(
                *named_columns(call_count="count(*)", **aggregates)
            )
        )


def is_bus_route() -> str:
    """Return a SQL predicate that matches regular bus routes in the raw routes table."""
    is_excluded = f"startswith(route_id, {literal(SCHOOL_ROUTE_PREFIX)}) OR route_id = {literal(RAIL_REPLACEMENT_ROUTE)}"
    return f"coalesce({timetable_code('route_type')} = {BUS_ROUTE_TYPE} AND NOT ({is_excluded}), false)"


def bus_trips(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the raw trips of regular bus routes, joined to their route columns."""
    return trips.join(routes.filter(is_bus_route()), "route_id")


def flatten(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Denormalise the three raw tables into one row per bus call, keeping all columns as strings.

    Routes are joined last to avoid broadcasting or shuffling their long descriptions once per trip.
    """
    columns = dict.fromkeys(stop_times.columns + trips.columns + routes.columns)
    calls = attach(stop_times, trips, ["trip_id"], "inner")
    return attach(calls, routes.filter(is_bus_route()), ["route_id"], "inner").select(
        *columns
    )


def cast_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Parse any code and time columns present, and drop the columns that no analysis uses."""
    dropped_cols = {name for names in DROPPED_COLUMNS.values() for name in names}
    cast_exprs = {name: f"{timetable_code(name)} AS {name}" for name in CODES}
    cast_exprs |= {
        name: f"{service_seconds(name)} AS {alias}" for name, alias in TIMES.items()
    }
    return raw_df.selectExpr(
        *(
            cast_exprs.get(name, name)
            for name in raw_df.columns
            if name not in dropped_cols
        )
    )


def with_durations(rows: DataFrame) -> DataFrame:
    """Add the scheduled arrival and departure as intervals since the start of the service day."""
    return with_columns(
        rows,
        arrival_td=seconds_to_interval("arrival_sec"),
        departure_td=seconds_to_interval("departure_sec"),
    )


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse the raw calendar's weekday flags and start and end dates."""
    flags = {day: timetable_code(day) for day in WEEKDAYS}
    date_bounds = {name: compact_date(name) for name in ("start_date", "end_date")}
    return calendar.select("service_id", *named_columns(**flags, **date_bounds))


def with_calendar(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the service's weekday flags and date range. Null flags default to 0."""
    flags = {day: f"coalesce({day}, 0)" for day in WEEKDAYS}
    return with_columns(
        rows.join(parse_calendar(calendar), "service_id", "left"), **flags
    )


def parse_calendar_dates(calendar_dates: DataFrame) -> DataFrame:
    """Parse the dates and types of the raw calendar exceptions."""
    columns = named_columns(
        exception_date=compact_date("exception_date"),
        exception_type=timetable_code("exception_type"),
    )
    return calendar_dates.select("service_id", *columns)


def exception_counts(calendar_dates: DataFrame) -> DataFrame:
    """Count the added-date and removed-date exceptions per service."""
    counts = named_columns(
        exception_added_count=f"count_if(exception_type = {SERVICE_ADDED})",
        exception_removed_count=f"count_if(exception_type = {SERVICE_REMOVED})",
    )
    return parse_calendar_dates(calendar_dates).groupBy("service_id").agg(*counts)


def with_exceptions(rows: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Add the service's exception counts, defaulting to 0, and a `has_exception` flag."""
    return with_columns(
        rows.join(exception_counts(calendar_dates), "service_id", "left"),
        exception_added_count="coalesce(exception_added_count, 0)",
        exception_removed_count="coalesce(exception_removed_count, 0)",
        has_exception="if(exception_added_count + exception_removed_count > 0, 1, 0)",
    )
