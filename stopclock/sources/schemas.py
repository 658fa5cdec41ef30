"""Schema definitions for all file-based tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from stopclock.functions.clock import WEEKDAYS
from stopclock.functions.sql import quoted

DURATION = "interval day to second"
_PARQUET, _CSV = ("parquet",), ("csv",)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their SQL types, and read and write options."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    """Columns that may be missing from a file, in which case they are read as null."""
    aliases: Mapping[str, str] = field(default_factory=dict)
    """Mapping from publishers' header names to canonical column names."""
    null_markers: bool = False
    """Whether strings such as 'NA' are parsed as null."""
    numbered_by: str | None = None
    """A column that, if missing from a file, is populated from the file name's numeric suffix."""
    written_as: tuple[str, ...] = ()
    """Formats in which this library's jobs write the table. An output is valid only once the write has completed."""
    gzip_export: bool = False
    """Whether to gzip the CSV export written alongside the Parquet output. Useful for large, repetitive tables."""

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def _timetable_table(name: str, columns: str, optional: str = "", **options) -> Table:
    return Table(
        name,
        _columns_of_type("string", *columns.split()),
        tuple(optional.split()),
        null_markers=True,
        **options,
    )


ROUTES = _timetable_table(
    "routes",
    "route_id agency_id route_short_name route_long_name route_desc route_type route_url route_color route_text_color",
    optional="agency_id route_short_name route_long_name route_desc route_url route_color route_text_color",
)
TRIPS = _timetable_table(
    "trips",
    "trip_id route_id service_id trip_headsign trip_short_name direction_id block_id shape_id bikes_allowed"
    " wheelchair_accessible",
    optional="trip_headsign trip_short_name direction_id block_id shape_id bikes_allowed wheelchair_accessible",
)
STOP_TIMES = _timetable_table(
    "stop_times",
    "trip_id arrival_time departure_time stop_id stop_sequence stop_headsign pickup_type drop_off_type"
    " shape_dist_traveled timepoint",
    optional="stop_headsign pickup_type drop_off_type shape_dist_traveled timepoint",
)
CALENDAR = _timetable_table(
    "calendar", f"service_id {' '.join(WEEKDAYS)} start_date end_date"
)
CALENDAR_DATES = _timetable_table(
    "calendar_dates",
    "service_id exception_date exception_type",
    aliases={"date": "exception_date"},
)
STOPS = Table(
    "stops",
    _columns_of_type("string", "stop_id", "stop_name")
    | _columns_of_type("double", "stop_lat", "stop_lon"),
    null_markers=True,
)
TIMETABLE_FILES = (ROUTES, TRIPS, STOP_TIMES, STOPS, CALENDAR, CALENDAR_DATES)

VEHICLE_POSITIONS = Table(
    "vehicle_positions",
    {
        "snapshot_id": "bigint",
        "snapshot_ts": "string",
        "feed_ts": "bigint",
        **_columns_of_type("string", "vehicle_id", "trip_id", "route_id"),
        "direction_id": "int",
        **_columns_of_type("string", "start_time", "start_date"),
        "schedule_relationship": "int",
        "stop_id": "string",
        **_columns_of_type("int", "current_stop_sequence", "current_status"),
        "current_status_name": "string",
        **_columns_of_type("double", "latitude", "longitude", "bearing", "speed_mph"),
        "occupancy_status": "int",
        "occupancy_label": "string",
        "vehicle_timestamp": "bigint",
    },
    numbered_by="snapshot_id",
)
TRIP_UPDATES = Table(
    "trip_updates",
    {
        "snapshot_id": "bigint",
        "snapshot_ts": "string",
        "feed_ts": "bigint",
        **_columns_of_type(
            "string", "entity_id", "trip_id", "route_id", "vehicle_id", "stop_id"
        ),
        "stop_sequence": "int",
        "arrival_time": "bigint",
        "arrival_delay": "int",
        "departure_time": "bigint",
        "departure_delay": "int",
    },
)

_MESSAGE_COLUMNS = {
    "snapshot_id": "bigint",
    "snapshot_ts": "string",
    "header": "struct<timestamp: bigint>",
}
VEHICLE_FEED = Table(
    "vehicle_feed",
    {
        **_MESSAGE_COLUMNS,
        "entity": """array<struct<id: string, vehicle: struct<
            trip: struct<trip_id: string, route_id: string, direction_id: int, start_time: string,
                         start_date: string, schedule_relationship: int>,
            vehicle: struct<id: string, label: string>,
            position: struct<latitude: double, longitude: double, bearing: double, speed: double>,
            stop_id: string, current_stop_sequence: int, current_status: int, occupancy_status: int,
            timestamp: bigint>>>""",
    },
)
TRIP_UPDATE_FEED = Table(
    "trip_update_feed",
    {
        **_MESSAGE_COLUMNS,
        "entity": """array<struct<id: string, trip_update: struct<
            trip: struct<trip_id: string, route_id: string>,
            vehicle: struct<id: string, label: string>,
            stop_time_update: array<struct<stop_id: string, stop_sequence: int,
                arrival: struct<delay: int, time: bigint>, departure: struct<delay: int, time: bigint>>>>>>""",
    },
)

WEATHER_DAILY = Table(
    "weather_daily",
    {"obs_date": "date", "prcp": "double", "tmax": "int", "tmin": "int"},
    aliases={"date": "obs_date"},
)
WEATHER_RESPONSES = Table(
    "weather_responses", {"response_id": "bigint", "body": "string"}
)

SCORING_REQUESTS = Table(
    "scoring_requests",
    {
        "request_id": "bigint",
        "route_short_name": "string",
        **_columns_of_type(
            "int", "hour_of_day", "is_weekend", "is_rush_hour", "direction_id"
        ),
        **_columns_of_type("string", "occupancy_label", "current_status_name"),
        **_columns_of_type("double", "speed_mph", "stop_position_pct"),
    },
)

DURATION_COLUMNS = _columns_of_type(DURATION, "arrival_td", "departure_td")
_CLEAN_COLUMNS = {
    **_columns_of_type("string", "trip_id", "stop_id"),
    **_columns_of_type(
        "int", "stop_sequence", "pickup_type", "drop_off_type", "timepoint"
    ),
    **_columns_of_type("string", "route_id", "service_id", "trip_headsign"),
    **_columns_of_type("int", "direction_id", "bikes_allowed", "wheelchair_accessible"),
    **_columns_of_type("string", "route_short_name", "route_long_name"),
    **_columns_of_type("int", "route_type", "arrival_sec", "departure_sec", *WEEKDAYS),
    **_columns_of_type("date", "start_date", "end_date"),
    **_columns_of_type("bigint", "exception_added_count", "exception_removed_count"),
    "has_exception": "int",
}
_WEATHER_COLUMNS = {
    "wx_date": "date",
    "prcp": "double",
    **_columns_of_type("int", "tmax", "tmin", "is_rainy", "temp_range"),
}
_LABEL_COLUMNS = {
    "delay_minutes": "double",
    "is_delayed": "int",
    "speed_mph": "double",
    **_columns_of_type(
        "string",
        "occupancy_label",
        "delay_vehicle_id",
        "current_status_name",
        "delay_snapshot_ts",
    ),
    "actual_delay_seconds": "bigint",
}
LABELLED_COLUMNS = tuple(_CLEAN_COLUMNS | _WEATHER_COLUMNS | _LABEL_COLUMNS)

FLAT_TIMETABLE = Table(
    "timetable_flat",
    {**STOP_TIMES.columns, **TRIPS.columns, **ROUTES.columns},
    written_as=_PARQUET,
)
CLEAN_TIMETABLE = Table(
    "timetable_clean", _CLEAN_COLUMNS | DURATION_COLUMNS, written_as=_PARQUET
)
WEATHER_TIMETABLE = Table(
    "timetable_weather",
    _CLEAN_COLUMNS | _WEATHER_COLUMNS | DURATION_COLUMNS,
    written_as=_PARQUET,
)
LABELLED_TIMETABLE = Table(
    "labelled_timetable",
    _CLEAN_COLUMNS | _WEATHER_COLUMNS | _LABEL_COLUMNS | DURATION_COLUMNS,
    written_as=_PARQUET + _CSV,
    gzip_export=True,
)

STOP_DELAYS = Table(
    "stop_delays",
    {
        "trip_id": "string",
        "stop_sequence": "int",
        **_columns_of_type(
            "string",
            "vehicle_id",
            "route_id",
            "route_short_name",
            "stop_id",
            "current_status_name",
        ),
        **_columns_of_type("double", "latitude", "longitude", "speed_mph"),
        "occupancy_label": "string",
        **_columns_of_type("bigint", "vehicle_timestamp", "vehicle_ts_sod"),
        **_columns_of_type("int", "arrival_sec", "departure_sec"),
        "actual_delay_seconds": "bigint",
        "delay_minutes": "double",
        "is_delayed": "int",
        "snapshot_ts": "string",
    },
    written_as=_CSV,
)
# The Parquet output also stores each delay's source snapshot_id, which later loads use as a tie-breaker.
WORST_REPORTS = Table(
    STOP_DELAYS.name,
    {**STOP_DELAYS.columns, "snapshot_id": "bigint"},
    written_as=_PARQUET,
)
MODELING_DATASET = Table(
    "modeling_dataset",
    {
        **_columns_of_type("string", "trip_id", "stop_id", "route_short_name"),
        "delay_minutes": "double",
        "is_delayed": "int",
        "observation_date_local": "date",
        **_columns_of_type("string", "occupancy_label", "current_status_name"),
        **_columns_of_type("int", "hour_of_day", "is_rush_hour", "is_weekend"),
        "route_stop_count": "bigint",
        "trip_length": "int",
        "stop_position_pct": "double",
        **_columns_of_type("int", "stop_sequence", "direction_id"),
        "speed_mph": "double",
    },
    written_as=_CSV,
)
WEATHER_WINDOW = Table(
    "weather_window",
    {
        "observation_date_local": "date",
        **_columns_of_type("double", "prcp", "tmax", "tmin"),
    },
    written_as=_CSV,
)

# Feature columns for the models trained on the oversampled table.
WEATHER_MODEL_FEATURES = (
    "hour_of_day",
    "is_rush_hour",
    "is_weekend",
    "route_stop_count",
    "stop_position_pct",
    "tmax",
    "prcp",
    "is_rainy",
    "temp_range",
    "stop_sequence",
    "direction_id",
    "speed_mph",
)
BALANCED_FEATURES = Table(
    "balanced_features",
    {
        "source_trip_id": "string",
        "source_sequence": "int",
        **_columns_of_type("double", *WEATHER_MODEL_FEATURES),
        "is_delayed": "int",
        "is_synthetic": "boolean",
    },
    written_as=_PARQUET + _CSV,
)
