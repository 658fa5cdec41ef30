"""Flatten polled GTFS Realtime messages into rows or summarise them per snapshot.

Each message is one input row, so its arrays are pruned or aggregated in place with array functions. Only the reduced
data is shuffled for deduplication.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stopclock.functions.clock import epoch_to_timestamp
from stopclock.functions.numbers import nan_to_null
from stopclock.functions.sql import (
    with_columns,
    literal,
    named_columns,
    explode_rows,
    record,
)
from stopclock.functions.text import code_label, empty_to_null
from stopclock.operators.ranking import with_rank

MPH_PER_METRE_PER_SECOND = 2.23694

# Vehicle ID substring that identifies a synthetic vehicle the feed generated from the timetable.
SCHEDULE_BASED_MARK = "schedBased"

# Stop status labels as used in this network's archive and as defined by the GTFS Realtime specification.
STATUS_LABELS = {1: "INCOMING_AT", 2: "IN_TRANSIT_TO", 3: "STOPPED_AT"}
SPECIFICATION_STATUS_LABELS = {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}
DEFAULT_STATUS = 2

# GTFS Realtime occupancy codes.
OCCUPANCY_LABELS = {
    0: "EMPTY",
    1: "MANY_SEATS_AVAILABLE",
    2: "FEW_SEATS_AVAILABLE",
    3: "STANDING_ROOM_ONLY",
    4: "CRUSHED_STANDING_ROOM_ONLY",
    5: "FULL",
    6: "NOT_ACCEPTING_PASSENGERS",
}

MOVING_THRESHOLD_MPH = 1
ROUTES_PER_BREAKDOWN = 5

_FEED_TS = "coalesce(header.timestamp, 0)"


def vehicle_positions(
    messages: DataFrame,
    status_labels: Mapping[int, str] = STATUS_LABELS,
    absent_as_null: bool = False,
) -> DataFrame:
    """Deduplicate messages and flatten them to one row per real (not schedule-based) vehicle.

    Missing numeric fields default to 0, as in protobuf, so a bus without an occupancy sensor counts as EMPTY. With
    `absent_as_null` they stay null.
    """
    return _flatten_messages(
        messages, _real_vehicles_expr(_vehicle_fields(status_labels, absent_as_null))
    )


def flatten_stop_updates(
    messages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate messages and flatten them to one row per stop time update; `columns` selects the fields."""
    return _flatten_messages(messages, _stop_updates_expr(columns))


def vehicle_summary(messages: DataFrame) -> DataFrame:
    """Summarise each snapshot: real and schedule-based vehicle counts, and real vehicles' routes, trips and speeds."""
    real_vehicles = _real_vehicles_expr(
        _vehicle_fields(), ["route_id", "trip_id", "speed_mph"]
    )
    snapshots = messages.select(
        "snapshot_id",
        *named_columns(
            feed_time=epoch_to_timestamp(_FEED_TS),
            vehicles=f"size({_entities_expr('vehicle')})",
            real=real_vehicles,
        ),
    )
    metrics = named_columns(
        vehicles="bigint(vehicles)",
        real_vehicles="bigint(size(real))",
        schedule_based="bigint(vehicles - size(real))",
        routes=_distinct_count("real.route_id"),
        trips=_distinct_count("real.trip_id"),
        moving=_count("real.speed_mph", f"> {MOVING_THRESHOLD_MPH}"),
        mean_speed_mph=_mean("real.speed_mph"),
        max_speed_mph="array_max(real.speed_mph)",
    )
    return snapshots.select("snapshot_id", "feed_time", *metrics).dropDuplicates(
        ["snapshot_id"]
    )


def trip_update_summary(messages: DataFrame) -> DataFrame:
    """Summarise each snapshot: update, trip and route counts, and published arrival delay statistics in seconds."""
    stop_updates = _stop_updates_expr(
        ["trip_id", "route_id", "arrival_delay", "departure_delay"]
    )
    snapshots = messages.select(
        "snapshot_id",
        *named_columns(
            feed_time=epoch_to_timestamp(_FEED_TS),
            updates=f"size({_entities_expr('trip_update')})",
            stops=stop_updates,
        ),
    )
    snapshots = with_columns(
        snapshots, delays="sort_array(array_compact(stops.arrival_delay))"
    )
    metrics = named_columns(
        trip_updates="bigint(updates)",
        stop_updates="bigint(size(stops))",
        trips=_distinct_count("stops.trip_id"),
        routes=_distinct_count("stops.route_id"),
        with_arrival_delay="bigint(size(delays))",
        with_departure_delay=_count("stops.departure_delay", "IS NOT NULL"),
        mean_delay=_mean("delays"),
        median_delay="(double(get(delays, int((size(delays) - 1) / 2))) + get(delays, int(size(delays) / 2))) / 2",
        min_delay="array_min(delays)",
        max_delay="array_max(delays)",
        late=_count("delays", "> 0"),
        on_time=_count("delays", "= 0"),
        early=_count("delays", "< 0"),
    )
    return snapshots.select("snapshot_id", "feed_time", *metrics).dropDuplicates(
        ["snapshot_id"]
    )


def snapshot_breakdowns(
    vehicle_messages: DataFrame, update_messages: DataFrame
) -> DataFrame:
    """Return ranked counts per snapshot for vehicle status, occupancy and the top routes in each feed."""
    breakdowns = {
        "status": "current_status_name",
        "occupancy": "occupancy_label",
        "vehicle_route": "route_id",
    }
    vehicles = _flatten_messages(
        vehicle_messages,
        _real_vehicles_expr(_vehicle_fields(), list(breakdowns.values())),
    )
    updates = flatten_stop_updates(update_messages, ["route_id"])
    ranked = _ranked_counts(vehicles, breakdowns).unionByName(
        _ranked_counts(updates, {"update_route": "route_id"})
    )
    filtered = ranked.filter(
        f"place <= {ROUTES_PER_BREAKDOWN} OR breakdown IN ('status', 'occupancy')"
    )
    return filtered.select("breakdown", "snapshot_id", "place", "label", "row_count")


def _ranked_counts(df: DataFrame, breakdowns: Mapping[str, str]) -> DataFrame:
    unpivot_expr = explode_rows(
        {"breakdown": literal(name), "label": column}
        for name, column in breakdowns.items()
    )
    counts = (
        df.selectExpr("snapshot_id", unpivot_expr)
        .filter("label IS NOT NULL")
        .groupBy("snapshot_id", "breakdown", "label")
        .agg(*named_columns(row_count="count(*)"))
    )
    return with_rank(
        counts, ["row_count"], ["label"], within=["snapshot_id", "breakdown"]
    )


def _flatten_messages(messages: DataFrame, records_expr: str) -> DataFrame:
    snapshots = messages.select(
        "snapshot_id",
        "snapshot_ts",
        *named_columns(feed_ts=_FEED_TS, records=records_expr),
    )
    return snapshots.dropDuplicates(["snapshot_id"]).selectExpr(
        "snapshot_id", "snapshot_ts", "feed_ts", "inline(records)"
    )


def _entities_expr(entity_type: str) -> str:
    """Return a SQL expression for the message's entities of the given type. The array is never null."""
    return f"coalesce(filter(entity, e -> e.{entity_type} IS NOT NULL), array())"


def _vehicle_id(descriptor: str) -> str:
    return f"coalesce({empty_to_null(f'{descriptor}.label')}, {empty_to_null(f'{descriptor}.id')})"


def _real_vehicles_expr(
    fields: Mapping[str, str], columns: Sequence[str] | None = None
) -> str:
    is_schedule_based = (
        f"contains({_vehicle_id('v.vehicle')}, {literal(SCHEDULE_BASED_MARK)})"
    )
    real_vehicles = f"filter({_entities_expr('vehicle')}.vehicle, v -> {is_schedule_based} IS NOT TRUE)"
    return f"transform({real_vehicles}, v -> {record({name: fields[name] for name in columns or fields})})"


def _vehicle_fields(
    status_labels: Mapping[int, str] = STATUS_LABELS, absent_as_null: bool = False
) -> dict[str, str]:
    """Map each output column to the SQL expression that extracts it from a vehicle struct `v`."""

    def with_default(field: str, default: int = 0) -> str:
        return field if absent_as_null else f"coalesce({field}, {default})"

    status = with_default("v.current_status", DEFAULT_STATUS)
    occupancy = with_default("v.occupancy_status")
    return {
        "vehicle_id": _vehicle_id("v.vehicle"),
        "trip_id": empty_to_null("v.trip.trip_id"),
        "route_id": empty_to_null("v.trip.route_id"),
        "direction_id": with_default("v.trip.direction_id"),
        "start_time": empty_to_null("v.trip.start_time"),
        "start_date": empty_to_null("v.trip.start_date"),
        "schedule_relationship": with_default("v.trip.schedule_relationship"),
        "stop_id": empty_to_null("v.stop_id"),
        "current_stop_sequence": "nullif(v.current_stop_sequence, 0)",
        "current_status": status,
        "current_status_name": code_label(status, status_labels),
        "latitude": with_default(nan_to_null("v.position.latitude")),
        "longitude": with_default(nan_to_null("v.position.longitude")),
        "bearing": f"nullif({nan_to_null('v.position.bearing')}, 0)",
        "speed_mph": f"round({with_default(nan_to_null('v.position.speed'))} * {literal(MPH_PER_METRE_PER_SECOND)}, 2)",
        "occupancy_status": occupancy,
        "occupancy_label": code_label(occupancy, OCCUPANCY_LABELS),
        "vehicle_timestamp": "nullif(v.timestamp, 0)",
    }


def _stop_updates_expr(columns: Sequence[str] | None) -> str:
    """Return a SQL expression that flattens every stop time update `s` of every entity `e` into one array."""
    fields = {
        "entity_id": "e.id",
        "trip_id": empty_to_null("e.trip_update.trip.trip_id"),
        "route_id": empty_to_null("e.trip_update.trip.route_id"),
        "vehicle_id": _vehicle_id("e.trip_update.vehicle"),
        "stop_id": empty_to_null("s.stop_id"),
        "stop_sequence": "nullif(s.stop_sequence, 0)",
    }
    for event in ("arrival", "departure"):
        fields[f"{event}_time"] = f"nullif(s.{event}.time, 0)"
        fields[f"{event}_delay"] = (
            f"if(s.{event} IS NULL, NULL, coalesce(s.{event}.delay, 0))"
        )
    stop_struct = record({name: fields[name] for name in columns or fields})
    stop_updates = (
        "coalesce(filter(e.trip_update.stop_time_update, s -> s IS NOT NULL), array())"
    )
    return f"flatten(transform({_entities_expr('trip_update')}, e -> transform({stop_updates}, s -> {stop_struct})))"


def _count(array_expr: str, condition: str) -> str:
    return f"bigint(size(filter({array_expr}, x -> x {condition})))"


def _distinct_count(array_expr: str) -> str:
    return _count(f"array_distinct({array_expr})", "IS NOT NULL")


def _mean(array_expr: str) -> str:
    return f"try_divide(aggregate({array_expr}, 0D, (total, x) -> total + x), size({array_expr}))"
