"""On-time performance metrics by route, hour, weekday, occupancy, weather and stop.

`observed` holds the observed rows of the labelled timetable, `delays` the worst clock delay of each visit, and
`daily_delays` the worst service-day delays.

Exact medians are computed from a frequency table: rows are first counted per distinct delay, in parallel. Delays are
whole seconds, so the size of a group's frequency table is bounded by its delay range, regardless of its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopclock.functions.clock import WEEKDAYS, service_hour
from stopclock.functions.lateness import (
    TOLERANCE_MINUTES,
    to_hundredths,
    is_early,
    is_late,
    is_on_time,
    mean_minutes,
    classify_punctuality,
)
from stopclock.functions.sql import (
    with_columns,
    literal,
    literal_list,
    named_columns,
    nulls_last,
    explode_rows,
)
from stopclock.operators import grouping
from stopclock.operators.joins import combine_summaries, union_by_name
from stopclock.operators.ranking import top_n, with_rank
from stopclock.plans.labels import IS_OBSERVED
from stopclock.plans.schedule import unpivot_weekdays, fill_missing_hours
from stopclock.plans.timetable import VISIT_KEY
from stopclock.sources.scratch import materialize

# Metrics based on fewer observations than these thresholds are excluded as noise.
MIN_ROUTE_OBSERVATIONS = 3
MIN_STOP_OBSERVATIONS = 2

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
COMPARED_OCCUPANCY_LABELS = ("EMPTY", "FEW_SEATS_AVAILABLE", "FULL")

# Histogram bins, in hundredths of a minute.
_FULL_BIN_WIDTH, _FULL_MARGIN = 200, 100
_ZOOM_BIN_WIDTH, _ZOOM_REACH = 100, 2000

# Aggregate expressions over the frequency table from `_count_by_delay`.
_OBSERVED_COUNT = f"sum(n) FILTER (WHERE {IS_OBSERVED})"
_SUM = f"sum(n * {to_hundredths('delay_minutes')})"
_SUM_OF_SQUARES = f"sum(n * pow({to_hundredths('delay_minutes')}, 2))"
_MEAN = f"{_SUM} / {_OBSERVED_COUNT} / 100"
_MEDIAN = "percentile(delay_minutes, 0.5, n)"
_STDDEV = f"sqrt(try_divide(abs({_SUM_OF_SQUARES} - {_SUM} / {_OBSERVED_COUNT} * {_SUM}), {_OBSERVED_COUNT} - 1)) / 100"
_LATE, _EARLY, _ON_TIME = (
    f"coalesce(sum(n) FILTER (WHERE {predicate()}), 0)"
    for predicate in (is_late, is_early, is_on_time)
)


def _count_by_delay(
    df: DataFrame, keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Group by `keys` and delay, returning the row count `n` and any extra aggregates."""
    return df.groupBy(*keys, "delay_minutes").agg(
        *named_columns(n="count(*)", **extra_aggs)
    )


def on_time_performance(delays: DataFrame) -> DataFrame:
    """Compute late, early and on-time percentages and delay statistics, overall and by vehicle status."""
    delay_counts = _count_by_delay(
        delays.withColumnRenamed("current_status_name", "status"), ["status"]
    )
    metrics = named_columns(
        matched="sum(n)",
        late=_LATE,
        early=_EARLY,
        on_time=_ON_TIME,
        unmeasured=f"sum(if({IS_OBSERVED}, 0, n))",
        late_pct=f"100 * {_LATE} / sum(n)",
        early_pct=f"100 * {_EARLY} / sum(n)",
        on_time_pct=f"100 * {_ON_TIME} / sum(n)",
        mean_delay=_MEAN,
        median_delay=_MEDIAN,
        min_delay="min(delay_minutes)",
        max_delay="max(delay_minutes)",
    )
    return (
        grouping.with_overall_scope(delay_counts, "status", "status")
        .groupBy("scope", "status")
        .agg(*metrics)
    )


def delay_quantiles(report_delays: DataFrame) -> DataFrame:
    """Compute the median and tail percentiles of clock delay for all matched reports, overall and per route."""
    delay_counts = _count_by_delay(report_delays.filter(IS_OBSERVED), ["route_id"])
    metrics = named_columns(
        reports="sum(n)",
        min_delay="min(delay_minutes)",
        levels=f"percentile(delay_minutes, array({literal_list(QUANTILES.values())}), n)",
        max_delay="max(delay_minutes)",
    )
    quantile_columns = named_columns(
        **{name: f"levels[{index}]" for index, name in enumerate(QUANTILES)}
    )
    stats = (
        grouping.with_overall_scope(delay_counts, "route_id", "route")
        .groupBy("scope", "route_id")
        .agg(*metrics)
    )
    return stats.select(
        "scope", "route_id", "reports", "min_delay", *quantile_columns, "max_delay"
    )


def route_extremes(delays: DataFrame, length: int = 5) -> DataFrame:
    """Return the routes with the highest and lowest mean delay."""
    delay_counts = _count_by_delay(
        delays.filter("route_short_name IS NOT NULL"),
        ["route_short_name"],
        vehicles="count(vehicle_id)",
    )
    metrics = named_columns(
        n_vehicles="sum(vehicles)",
        mean_delay=_MEAN,
        median_delay=_MEDIAN,
        late_share=f"{_LATE} / sum(n)",
    )
    routes = delay_counts.groupBy("route_short_name").agg(*metrics)
    routes = routes.filter(
        f"n_vehicles >= {MIN_ROUTE_OBSERVATIONS} AND mean_delay IS NOT NULL"
    )
    sort_directions = explode_rows(
        [{"ranking": "'latest'", "sign": "1"}, {"ranking": "'earliest'", "sign": "-1"}]
    )
    ranked = with_rank(
        routes.selectExpr("*", sort_directions),
        ["sign * mean_delay"],
        ["route_short_name"],
        ["ranking"],
    )
    return ranked.filter(f"place <= {length}").select(
        "ranking", "place", *routes.columns
    )


def worst_observations(delays: DataFrame, length: int = 10) -> DataFrame:
    """Return the most delayed visits, each with the vehicle report its delay was measured from."""
    measured = delays.filter(IS_OBSERVED).select(
        *VISIT_KEY,
        *(
            "vehicle_id",
            "route_short_name",
            "current_status_name",
            "occupancy_label",
            "arrival_sec",
        ),
        *("delay_minutes", "is_delayed", "speed_mph", "snapshot_ts"),
    )
    return top_n(measured, length, ["delay_minutes"], VISIT_KEY)


def delay_histograms(observed: DataFrame) -> DataFrame:
    """Build delay histograms: two-minute bins over the whole range ('full') and one-minute bins near zero ('zoom')."""
    group_keys = named_columns(step=f"bigint({to_hundredths('delay_minutes')})")
    delay_counts = materialize(
        observed.groupBy(*group_keys).agg(*named_columns(observations="count(*)"))
    )
    min_delay, max_delay = delay_counts.selectExpr(
        "coalesce(min(step), 0)", "coalesce(max(step), 0)"
    ).first()
    start = min_delay - _FULL_MARGIN
    bin_specs = {
        "full": (
            start,
            _FULL_BIN_WIDTH,
            math.ceil((max_delay - start) / _FULL_BIN_WIDTH),
        ),
        "zoom": (-_ZOOM_REACH, _ZOOM_BIN_WIDTH, 2 * _ZOOM_REACH // _ZOOM_BIN_WIDTH),
    }
    bins = union_by_name(
        with_columns(
            grouping.histogram(delay_counts, "step", "observations", *bin_spec),
            histogram=literal(name),
        )
        for name, bin_spec in bin_specs.items()
    )
    edges = named_columns(bin_start="bin_start / 100", bin_end="bin_end / 100")
    result = bins.select("histogram", "bin_index", *edges, "observations")
    return result.filter("false") if delay_counts.isEmpty() else result


def by_route(
    observed: DataFrame, min_observations: int = MIN_ROUTE_OBSERVATIONS
) -> DataFrame:
    """Compute the mean delay and share of late visits for each route with at least `min_observations` rows."""
    return (
        observed.filter("route_short_name IS NOT NULL")
        .groupBy("route_short_name")
        .agg(
            *named_columns(
                observations="count(*)",
                mean_delay=mean_minutes(),
                late_share="avg(is_delayed)",
            )
        )
        .filter(f"observations >= {min_observations}")
    )


def by_hour(observed: DataFrame) -> DataFrame:
    """Compute the mean delay, its standard error and the median delay for each scheduled hour of the day."""
    delay_counts = _count_by_delay(
        with_columns(observed, hour_of_day=service_hour("arrival_sec", clip=True)),
        ["hour_of_day"],
    )
    hourly = delay_counts.groupBy("hour_of_day").agg(
        *named_columns(
            observations="sum(n)",
            mean_delay=_MEAN,
            median_delay=_MEDIAN,
            sem_delay=f"{_STDDEV} / sqrt(sum(n))",
        )
    )
    return fill_missing_hours(hourly, "hour_of_day", "observations")


def by_weekday(labelled: DataFrame) -> DataFrame:
    """Aggregate scheduled trips and observed delays by day of week. A row counts towards every day its service runs."""
    trips = labelled.groupBy("trip_id", *WEEKDAYS).agg(
        *named_columns(
            seen="count(delay_minutes)", total=f"sum({to_hundredths('delay_minutes')})"
        )
    )
    metrics = {"trips": "count(*)", "seen": "sum(seen)", "total": "sum(total)"}
    weekday_aggs = {
        f"{day}_{name}": f"{expr} FILTER (WHERE {day} = 1)"
        for day in WEEKDAYS
        for name, expr in metrics.items()
    }
    unpivot_expr = unpivot_weekdays(
        scheduled_trips="{day}_trips",
        observations="coalesce({day}_seen, 0)",
        mean_delay="try_divide({day}_total, {day}_seen) / 100",
    )
    return trips.agg(*named_columns(**weekday_aggs)).selectExpr(unpivot_expr)


def by_occupancy(observed: DataFrame) -> DataFrame:
    """Compute delay statistics per compared occupancy level. Min, median and max require at least two observations."""
    labels_sql = literal_list(COMPARED_OCCUPANCY_LABELS)
    distribution_aggs = {
        "min_delay": "min(delay_minutes)",
        "median_delay": _MEDIAN,
        "max_delay": "max(delay_minutes)",
    }
    metrics = named_columns(
        observations="sum(n)",
        mean_delay=_MEAN,
        late_share=f"{_LATE} / sum(n)",
        **{
            name: f"if(sum(n) >= 2, {expr}, NULL)"
            for name, expr in distribution_aggs.items()
        },
    )
    delay_counts = _count_by_delay(
        observed.filter(f"occupancy_label IN ({labels_sql})"), ["occupancy_label"]
    )
    occupancy_levels = observed.sparkSession.range(
        len(COMPARED_OCCUPANCY_LABELS), numPartitions=1
    ).select(
        *named_columns(place="int(id + 1)", occupancy_label=f"array({labels_sql})[id]")
    )
    occupancy_stats = delay_counts.groupBy("occupancy_label").agg(*metrics)
    joined = occupancy_levels.join(occupancy_stats, "occupancy_label", "left").fillna(
        0, ["observations"]
    )
    return joined.select("place", *occupancy_stats.columns)


def by_weather(observed: DataFrame) -> DataFrame:
    """Aggregate late, early and on-time visits by precipitation and by max temperature; flag zero-variance measures."""
    unpivot_expr = explode_rows(
        {"measure": literal(name), "weather_value": f"double({name})"}
        for name in ("prcp", "tmax")
    )
    weather_stats = (
        observed.selectExpr("delay_minutes", unpivot_expr)
        .filter("weather_value IS NOT NULL")
        .groupBy(
            "measure", "weather_value", *named_columns(category=classify_punctuality())
        )
        .agg(
            *named_columns(observations="count(*)", mean_delay=mean_minutes()),
            *named_columns(
                min_delay="min(delay_minutes)", max_delay="max(delay_minutes)"
            ),
        )
    )
    over_clause = "OVER (PARTITION BY measure)"
    return with_columns(
        weather_stats,
        no_variance=f"min(weather_value) {over_clause} = max(weather_value) {over_clause}",
    )


def by_stop(observed: DataFrame) -> DataFrame:
    """Compute minutes late and late rate for each stop with enough observations. Negative delays are clipped to 0."""
    late_minutes = "greatest(delay_minutes, 0)"
    metrics = named_columns(
        mean_late_minutes=mean_minutes(late_minutes),
        max_late_minutes=f"max({late_minutes})",
        late_rate="avg(is_delayed)",
        observations="count(*)",
        mean_speed="avg(speed_mph)",
    )
    stops = observed.filter("stop_id IS NOT NULL").groupBy("stop_id").agg(*metrics)
    return stops.filter(f"observations >= {MIN_STOP_OBSERVATIONS}")


def overview(labelled: DataFrame) -> DataFrame:
    """Return a single-row summary of the observed delays."""
    observed = labelled.filter(IS_OBSERVED)
    observed_filter = f"FILTER (WHERE {IS_OBSERVED})"
    max_delay_row = f"(min(struct(-delay_minutes, {nulls_last('route_short_name')})) {observed_filter})"
    coverage_stats = labelled.agg(
        *named_columns(
            total_rows="count(*)",
            observed_rows="count(delay_minutes)",
            observed_trips=f"count(DISTINCT trip_id) {observed_filter}",
            observed_routes=f"count(DISTINCT route_short_name) {observed_filter}",
            worst_delay_route=f"{max_delay_row}.route_short_name",
        )
    )
    delay_stats = _count_by_delay(observed).agg(
        *named_columns(late_rows=_LATE, early_rows=_EARLY, on_time_rows=_ON_TIME),
        *named_columns(
            mean_delay=_MEAN,
            median_delay=_MEDIAN,
            std_delay=_STDDEV,
            max_delay="max(delay_minutes)",
        ),
    )
    worst_route = top_n(
        by_route(observed, min_observations=1), 1, ["mean_delay"], ["route_short_name"]
    )
    hour_groups = observed.groupBy(
        *named_columns(peak_delay_hour=service_hour("arrival_sec", clip=True))
    )
    worst_hour = top_n(
        hour_groups.agg(*named_columns(mean_delay=mean_minutes())),
        1,
        ["mean_delay"],
        ["peak_delay_hour"],
    )
    top_ranked = [
        worst_route.select(*named_columns(most_delayed_route="route_short_name")),
        worst_hour.select("peak_delay_hour"),
    ]
    return combine_summaries(coverage_stats, delay_stats, *top_ranked).select(
        *coverage_stats.columns[:-1],
        *delay_stats.columns,
        "worst_delay_route",
        "most_delayed_route",
        "peak_delay_hour",
    )


def by_route_and_day(daily_delays: DataFrame) -> DataFrame:
    """Compute on-time performance per route and service day."""
    keys = ["service_date", "route_id"]
    # A trip has at most one row per stop sequence and day, so each window partition is small.
    window_spec = "PARTITION BY trip_id, service_date ORDER BY stop_sequence"
    flagged = with_columns(
        daily_delays, opens_trip=f"row_number() OVER ({window_spec}) = 1"
    )
    metrics = named_columns(
        observations="sum(n)",
        trips="sum(trips)",
        late=_LATE,
        early=_EARLY,
        on_time=_ON_TIME,
        on_time_share=f"{_ON_TIME} / sum(n)",
        mean_delay=_MEAN,
        median_delay=_MEDIAN,
        max_delay="max(delay_minutes)",
    )
    return (
        _count_by_delay(flagged, keys, trips="count_if(opens_trip)")
        .groupBy(*keys)
        .agg(*metrics)
    )


def rain_effect(daily_delays: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compare each route's delays on rainy and dry service days. Days without precipitation data are excluded."""
    rain_flags = daily_weather.filter("prcp IS NOT NULL").select(
        *named_columns(service_date="wx_date"), "is_rainy"
    )
    conditions = {"rainy": "is_rainy = 1", "dry": "is_rainy = 0"}
    metrics = named_columns(
        **{
            f"{name}_observations": f"count_if({condition})"
            for name, condition in conditions.items()
        },
        **{
            f"{name}_mean_delay": mean_minutes(f"if({condition}, delay_minutes, NULL)")
            for name, condition in conditions.items()
        },
        **{
            f"{name}_late_share": f"avg(is_delayed) FILTER (WHERE {condition})"
            for name, condition in conditions.items()
        },
    )
    is_comparable = (
        f"least(rainy_observations, dry_observations) >= {MIN_ROUTE_OBSERVATIONS}"
    )
    routes = (
        daily_delays.join(rain_flags, "service_date").groupBy("route_id").agg(*metrics)
    )
    return with_columns(
        routes,
        rain_effect_minutes=f"if({is_comparable}, rainy_mean_delay - dry_mean_delay, NULL)",
    )


def compare_published_and_measured(
    stop_updates: DataFrame, daily_delays: DataFrame
) -> DataFrame:
    """Compare the agency's published delays with those measured from vehicle positions, per route."""
    published = (
        stop_updates.dropna(subset=["route_id", "arrival_delay"])
        .groupBy("route_id")
        .agg(
            *named_columns(
                published_updates="count(*)",
                published_zero_share="avg(int(arrival_delay = 0))",
                published_late_share=f"avg(int(arrival_delay > {60 * TOLERANCE_MINUTES}))",
                published_mean_sec="avg(arrival_delay)",
            )
        )
    )
    measured = daily_delays.groupBy("route_id").agg(
        *named_columns(
            measured_visits="count(*)",
            measured_late_share="avg(is_delayed)",
            measured_mean_sec="avg(delay_seconds)",
        )
    )
    routes = published.join(measured, "route_id", "full").fillna(
        0, ["published_updates", "measured_visits"]
    )
    return with_columns(
        routes, late_share_gap="measured_late_share - published_late_share"
    )
