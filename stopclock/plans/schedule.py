"""Schedule analytics: trip counts by hour and day, route and stop rankings, and headways."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from stopclock.functions.clock import (
    DAY_SECONDS,
    PEAK_HOURS,
    WEEKDAYS,
    service_hour,
    within_hours,
)
from stopclock.functions.numbers import rounded_ratio
from stopclock.functions.sql import (
    with_columns,
    literal,
    named_columns,
    nulls_last,
    explode_rows,
)
from stopclock.operators.joins import attach, union_by_name
from stopclock.operators.ranking import top_n
from stopclock.plans.timetable import (
    SERVICE_ADDED,
    SERVICE_REMOVED,
    VISIT_KEY,
    Timetable,
    parse_calendar,
    parse_calendar_dates,
)
from stopclock.sources.scratch import materialize

TOP_LIST_LENGTH = 20

_HAS_ROUTE_NAME = "route_short_name IS NOT NULL"


def unpivot_weekdays(**columns: str) -> str:
    """Build a SQL generator with one row per day, Monday first. `{day}` in an expression becomes the full day name."""
    return explode_rows(
        {"day_number": str(day_number), "day_name": literal(day[:3].title())}
        | {name: template.format(day=day) for name, template in columns.items()}
        for day_number, day in enumerate(WEEKDAYS)
    )


def fill_missing_hours(hourly: DataFrame, hour_col: str, count_col: str) -> DataFrame:
    """Return a row for each of the 24 hours, with `count_col` set to 0 for hours missing from `hourly`."""
    hours = hourly.sparkSession.range(24, numPartitions=1).select(
        *named_columns(**{hour_col: "int(id)"})
    )
    return hours.join(hourly, hour_col, "left").fillna(0, [count_col])


def trip_starts(timetable: Timetable) -> DataFrame:
    """Return each trip's starting stop and times, taking each column's first non-null value by stop sequence."""
    sort_key = nulls_last("stop_sequence")
    first_values = {
        name: f"(min(struct({sort_key}, {name})) FILTER (WHERE {name} IS NOT NULL)).{name}"
        for name in ("stop_id", "arrival_sec", "departure_sec")
    }
    starts = timetable.per_trip(stop_sequence="min(stop_sequence)", **first_values)
    return starts.select(
        "trip_id",
        "route_short_name",
        "service_id",
        "direction_id",
        "stop_sequence",
        *first_values,
    )


def trips_by_start_hour(timetable: Timetable) -> DataFrame:
    """Count trips by start hour and flag the peak hours."""
    start_hour = named_columns(start_hour=service_hour("arrival_sec", clip=True))
    hourly = (
        trip_starts(timetable)
        .groupBy(*start_hour)
        .agg(*named_columns(trips="count(*)"))
    )
    return with_columns(
        fill_missing_hours(hourly, "start_hour", "trips"),
        is_peak=within_hours("start_hour", PEAK_HOURS),
    )


def trips_by_weekday(timetable: Timetable) -> DataFrame:
    """Count scheduled trips by day of the week."""
    return (
        timetable.per_trip()
        .agg(*_weekday_sums())
        .selectExpr(unpivot_weekdays(trip_runs="{day}"))
    )


def route_weekday_matrix(timetable: Timetable) -> DataFrame:
    """Count scheduled trips per route, with one column per day of the week."""
    return (
        timetable.per_trip()
        .filter(_HAS_ROUTE_NAME)
        .groupBy("route_short_name")
        .agg(*_weekday_sums())
    )


def top_routes(timetable: Timetable, limit: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top routes by distinct stop count (ranking 'stops') and by trip count (ranking 'trips')."""
    metrics = {
        "stops": (timetable.rows(), "count(DISTINCT stop_id)"),
        "trips": (timetable.per_trip(), "count(*)"),
    }
    rankings = []
    for ranking, (df, agg_expr) in metrics.items():
        routes = (
            df.filter(_HAS_ROUTE_NAME)
            .groupBy("route_short_name")
            .agg(*named_columns(amount=agg_expr))
        )
        ranked = top_n(routes, limit, ["amount"], ["route_short_name"])
        rankings.append(ranked.select(*named_columns(ranking=literal(ranking)), "*"))
    return union_by_name(rankings)


def busiest_stops(
    timetable: Timetable, stops: DataFrame, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the top stops by distinct trip count, labelled by stop name, or by ID if the name is null."""
    calls_by_stop = timetable.rows().filter("stop_id IS NOT NULL").groupBy("stop_id")
    ranked = top_n(
        calls_by_stop.agg(*named_columns(trips="count(DISTINCT trip_id)")),
        limit,
        ["trips"],
        ["stop_id"],
    )
    labelled = ranked.join(stops, "stop_id", "left")
    return labelled.select(
        "place",
        "stop_id",
        *named_columns(label="coalesce(stop_name, stop_id)"),
        "trips",
    )


def past_midnight_routes(timetable: Timetable) -> DataFrame:
    """Count each route's trips and calls with a scheduled arrival at or after 24:00:00."""
    night_calls = timetable.rows().filter(
        f"arrival_sec >= {DAY_SECONDS} AND {_HAS_ROUTE_NAME}"
    )
    return night_calls.groupBy("route_short_name").agg(
        *named_columns(trips="count(DISTINCT trip_id)", stop_visits="count(*)")
    )


def longest_routes(timetable: Timetable, limit: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top routes by average trip length, measured as each trip's maximum stop sequence."""
    trips = timetable.per_trip(last_stop="max(stop_sequence)").filter(
        f"last_stop IS NOT NULL AND {_HAS_ROUTE_NAME}"
    )
    routes = trips.groupBy("route_short_name").agg(
        *named_columns(stops="sum(last_stop)", trips="count(*)")
    )
    return top_n(routes, limit, ["stops / trips"], ["route_short_name"]).select(
        "place",
        "route_short_name",
        *named_columns(avg_trip_length=rounded_ratio("stops", "trips", 1)),
        "trips",
    )


def totals(clean_df: DataFrame) -> DataFrame:
    """Return one row with a cleaned timetable's row count and distinct trip, route and stop counts."""
    distinct_counts = {
        f"{entity}s": f"count(DISTINCT {entity}_id)"
        for entity in ("trip", "route", "stop")
    }
    return clean_df.agg(*named_columns(rows="count(*)", **distinct_counts))


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the timetable by section and rank. `tables` maps this module's function names to their results."""

    def build_section(
        name: str,
        df: DataFrame,
        label_expr: str = "string(NULL)",
        amount_expr: str = "amount",
    ) -> DataFrame:
        return df.select(
            *named_columns(
                section=literal(name),
                place="place",
                label=label_expr,
                amount=amount_expr,
            )
        )

    night_routes = tables["past_midnight_routes"]
    hourly = tables["trips_by_start_hour"]
    daily = tables["trips_by_weekday"]
    counts = with_columns(tables["totals"], place="1")
    routes = tables["top_routes"].filter("place <= 5")
    return union_by_name(
        [
            *(
                build_section(name, counts, amount_expr=name)
                for name in tables["totals"].columns
            ),
            build_section(
                "night_routes",
                night_routes.agg(*named_columns(place="1", amount="count(*)")),
            ),
            build_section(
                "routes_by_trips",
                routes.filter("ranking = 'trips'"),
                "route_short_name",
            ),
            build_section(
                "routes_by_stops",
                routes.filter("ranking = 'stops'"),
                "route_short_name",
            ),
            build_section(
                "busiest_stops",
                tables["busiest_stops"].filter("place <= 5"),
                "label",
                "trips",
            ),
            build_section(
                "past_midnight",
                top_n(night_routes, 3, ["trips"], ["route_short_name"]),
                "route_short_name",
                "trips",
            ),
            build_section(
                "peak_hour",
                top_n(hourly, 1, ["trips"], ["start_hour"]),
                "lpad(start_hour, 2, '0')",
                "trips",
            ),
            build_section(
                "busiest_day",
                top_n(daily, 1, ["trip_runs"], ["day_number"]),
                "day_name",
                "trip_runs",
            ),
        ]
    )


def compute_headways(timetable: Timetable) -> DataFrame:
    """Compute each visit's scheduled headway within its route, stop and service, plus the route's mean headway.

    Headways are computed between distinct arrival times, so window partitions do not grow with the number of buses
    at a stop. When arrivals tie, the visit with the lowest key gets the headway and the others get 0.
    """
    partition_cols = ["route_id", "stop_id", "service_id"]
    valid_timetable = timetable.with_calls(
        timetable.calls.dropna(subset=["stop_sequence", "stop_id", "arrival_sec"])
    )
    visits = valid_timetable.join_trips(valid_timetable.visits()).filter(
        "service_id IS NOT NULL"
    )
    visits = visits.select(*VISIT_KEY, *partition_cols, "arrival_sec")
    key_struct = f"struct({', '.join(VISIT_KEY)})"
    arrivals = with_columns(
        visits.groupBy(*partition_cols, "arrival_sec").agg(
            *named_columns(leader=f"min({key_struct})", buses="count(*)")
        ),
        gap=f"arrival_sec - lag(arrival_sec) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY arrival_sec)",
    )
    arrivals = materialize(arrivals)
    mean_headway = "try_divide(sum(coalesce(gap, 0)), count(gap) + sum(buses - 1))"
    route_means = materialize(
        arrivals.groupBy("route_id").agg(
            *named_columns(route_mean_headway_sec=mean_headway)
        )
    )
    first_visits = arrivals.select(
        "leader.*", *partition_cols, "arrival_sec", *named_columns(headway_sec="gap")
    )
    tied_visits = attach(
        visits, arrivals.filter("buses > 1"), [*partition_cols, "arrival_sec"], "inner"
    )
    zero_headway_visits = tied_visits.filter(f"{key_struct} != leader").select(
        *visits.columns, *named_columns(headway_sec="0")
    )
    return attach(
        first_visits.unionByName(zero_headway_visits),
        route_means,
        ["route_id"],
        "inner",
    ).select(
        *first_visits.columns,
        "route_mean_headway_sec",
        *named_columns(deviation_sec="headway_sec - route_mean_headway_sec"),
    )


def active_service_dates(
    calendar: DataFrame, calendar_dates: DataFrame, start: str, end: str
) -> DataFrame:
    """Return one row per service and active date between the SQL date expressions `start` and `end`, inclusive.

    Removal exceptions take precedence over both the regular calendar and added dates.
    """
    date_bounds = named_columns(
        since=f"greatest(start_date, {start})", until=f"least(end_date, {end})"
    )
    regular_dates = (
        parse_calendar(calendar)
        .filter(
            f"start_date <= {end} AND end_date >= {start} AND start_date <= end_date"
        )
        .select(
            "service_id",
            *date_bounds,
            *named_columns(flags=f"array({', '.join(WEEKDAYS)})"),
        )
        .select(
            "service_id",
            "flags",
            *named_columns(service_date="explode(sequence(since, until))"),
        )
        .filter("flags[weekday(service_date)] = 1")
        .drop("flags")
    )
    exceptions = (
        parse_calendar_dates(calendar_dates)
        .withColumnRenamed("exception_date", "service_date")
        .filter(
            f"service_date BETWEEN {start} AND {end} AND exception_type IN ({SERVICE_ADDED}, {SERVICE_REMOVED})"
        )
    )
    grouped = union_by_name([regular_dates, exceptions]).groupBy(
        "service_id", "service_date"
    )
    removal_counts = grouped.agg(
        *named_columns(removals=f"count_if(exception_type = {SERVICE_REMOVED})")
    )
    return removal_counts.filter("removals = 0").drop("removals")


def daily_coverage(
    timetable: Timetable,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    delays: DataFrame,
) -> DataFrame:
    """Count scheduled and observed trips per route and date, over the service date range of `delays`.

    Trips are pre-aggregated per service before the join to dates, which avoids a row per trip and date.
    """
    observed = materialize(delays.select("service_date", "trip_id").distinct())
    date_bounds = observed.agg(
        *named_columns(
            first="unix_date(min(service_date))", last="unix_date(max(service_date))"
        )
    ).first()
    start, end = (
        f"date_from_unix_date({'NULL' if day is None else day})" for day in date_bounds
    )
    trips = timetable.per_trip().select("trip_id", "service_id", "route_id")
    scheduled_counts = trips.groupBy("service_id", "route_id").agg(
        *named_columns(scheduled="count(*)")
    )
    join_keys = ["service_id", "route_id", "service_date"]
    observed_counts = (
        timetable.join_trips(observed)
        .groupBy(*join_keys)
        .agg(*named_columns(seen="count(*)"))
    )
    route_counts = (
        scheduled_counts.join(
            active_service_dates(calendar, calendar_dates, start, end), "service_id"
        )
        .join(observed_counts, join_keys, "left")
        .groupBy("service_date", "route_id")
        .agg(
            *named_columns(
                scheduled_trips="sum(scheduled)",
                observed_trips="coalesce(sum(seen), 0)",
            )
        )
    )
    return with_columns(route_counts, coverage="observed_trips / scheduled_trips")


def trips_per_day(timetable: Timetable) -> DataFrame:
    """Compute each stop's daily trip count, averaged over the week."""
    trips = (
        timetable.rows()
        .select("stop_id", "trip_id", *named_columns(runs=" + ".join(WEEKDAYS)))
        .distinct()
    )
    return trips.groupBy("stop_id").agg(
        *named_columns(trips_per_day=f"sum(runs) / {len(WEEKDAYS)}")
    )


def _weekday_sums() -> list[Column]:
    return named_columns(**{day: f"coalesce(sum({day}), 0)" for day in WEEKDAYS})
