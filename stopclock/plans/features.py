"""Feature engineering for delay prediction, shared by training data, live reports and what-if requests."""

from pyspark.sql import DataFrame

from stopclock.functions.clock import (
    RUSH_HOURS,
    WEEKDAYS,
    parse_iso_date,
    service_hour,
    within_hours,
)
from stopclock.functions.numbers import clamp, nan_to_null
from stopclock.functions.sql import with_columns, named_columns
from stopclock.operators.joins import attach
from stopclock.operators.ranking import exact_medians
from stopclock.plans import delays
from stopclock.plans.labels import IS_OBSERVED, LABEL
from stopclock.plans.timetable import VISIT_KEY, Timetable
from stopclock.sources.schemas import WEATHER_MODEL_FEATURES

NUMERIC_FEATURES = (
    "hour_of_day",
    "is_rush_hour",
    "is_weekend",
    "route_stop_count",
    "trip_length",
    "stop_position_pct",
    "stop_sequence",
    "direction_id",
    "speed_mph",
)
CATEGORICAL_FEATURES = ("route_short_name", "occupancy_label", "current_status_name")
HEADWAY_FLAGS = ("long_gap", "short_gap")

# Features whose per-route medians are stored to impute missing values in scoring requests.
MEDIAN_IMPUTED_FEATURES = (
    "route_stop_count",
    "trip_length",
    "stop_sequence",
    "stop_position_pct",
    "speed_mph",
    "direction_id",
)

# Features are clipped to plus or minus this value before training on the oversampled table.
FEATURE_LIMIT = 1e6


def trip_sizes(timetable: Timetable) -> DataFrame:
    """Return each trip's max stop sequence (`trip_length`) and its route's distinct stop count (`route_stop_count`)."""
    routes = (
        timetable.rows()
        .groupBy("route_short_name")
        .agg(*named_columns(route_stop_count="count(DISTINCT stop_id)"))
    )
    trips = timetable.per_trip(trip_length="max(stop_sequence)")
    return attach(trips, routes, ["route_short_name"]).select(
        "trip_id", "trip_length", "route_stop_count"
    )


def fill_unknown_category(expr: str) -> str:
    """Return a SQL expression that replaces nulls in a categorical feature with UNKNOWN."""
    return f"coalesce({expr}, 'UNKNOWN')"


def with_trip_position(df: DataFrame, timetable: Timetable) -> DataFrame:
    """Join `trip_sizes` computed over the full `timetable` and add each row's relative position in its trip."""
    joined = attach(df, trip_sizes(timetable), ["trip_id"], "inner")
    return with_columns(
        joined, stop_position_pct="try_divide(stop_sequence, trip_length)"
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the hour, rush-hour and weekend features, and fill nulls in the categorical features."""
    hour = service_hour("arrival_sec")
    return with_columns(
        df,
        hour_of_day=hour,
        is_rush_hour=f"int({within_hours(hour, RUSH_HOURS)})",
        is_weekend="if(saturday = 1 OR sunday = 1, 1, 0)",
        **{name: fill_unknown_category(name) for name in CATEGORICAL_FEATURES},
    )


def training_rows(labelled: DataFrame, timetable: Timetable) -> DataFrame:
    """Return the observed rows of a labelled timetable with all features added."""
    return with_observation_date(
        with_features(with_trip_position(labelled.filter(IS_OBSERVED), timetable))
    )


def build_service_day_training_set(
    positions: DataFrame, timetable: Timetable
) -> DataFrame:
    """Build training rows with corrected labels from service-day delays, one per service day and observed visit.

    The service date is used as the observation date and determines the weekend flag.
    """
    daily_delays = with_columns(
        delays.service_day_delays(positions, timetable, delays.LABEL_DETAILS),
        observation_date_local="service_date",
        **{
            day: f"int(weekday(service_date) = {WEEKDAYS.index(day)})"
            for day in ("saturday", "sunday")
        },
    )
    return with_features(with_trip_position(daily_delays, timetable))


def service_day_rows(positions: DataFrame, timetable: Timetable) -> DataFrame:
    """Return service-day delays with the same features as `training_rows`. Requires the timetable's weekday flags."""
    daily_delays = delays.service_day_delays(positions, timetable, delays.LABEL_DETAILS)
    return with_features(with_trip_position(daily_delays, timetable))


def with_headway_flags(df: DataFrame, headways: DataFrame) -> DataFrame:
    """Add each visit's `headway_sec` and flag headways more than 50% above or below the route mean."""
    headway_stats = headways.select(
        *VISIT_KEY, "headway_sec", "route_mean_headway_sec", "deviation_sec"
    )
    return attach(df, headway_stats, VISIT_KEY).select(
        *df.columns,
        "headway_sec",
        *named_columns(long_gap="if(deviation_sec > route_mean_headway_sec / 2, 1, 0)"),
        *named_columns(
            short_gap="if(deviation_sec < -route_mean_headway_sec / 2, 1, 0)"
        ),
    )


def with_observation_date(labelled: DataFrame) -> DataFrame:
    """Add the local date of the snapshot in which each row's delay was observed."""
    return with_columns(
        labelled, observation_date_local=parse_iso_date("delay_snapshot_ts")
    )


def weather_model_rows(training: DataFrame) -> DataFrame:
    """Select the source key, twelve features (as doubles, nulls as 0) and label from weather-enriched training rows."""
    return training.select(
        *named_columns(source_trip_id="trip_id", source_sequence="stop_sequence"),
        *named_columns(
            **{name: f"coalesce(double({name}), 0D)" for name in WEATHER_MODEL_FEATURES}
        ),
        LABEL,
    )


def clip_features(
    df: DataFrame, features: tuple[str, ...] = WEATHER_MODEL_FEATURES
) -> DataFrame:
    """Replace infinite feature values with 0 and clip the rest so that a single outlier can't dominate a model."""
    return with_columns(df, **{name: clamp(name, FEATURE_LIMIT) for name in features})


def route_defaults(training: DataFrame) -> DataFrame:
    """Compute exact feature medians for each observed route, for use as imputation defaults."""
    filled = with_columns(
        training, route_short_name=fill_unknown_category("route_short_name")
    )
    return exact_medians(filled, ["route_short_name"], MEDIAN_IMPUTED_FEATURES)


def fill_request_defaults(requests: DataFrame, defaults: DataFrame) -> DataFrame:
    """Deduplicate what-if requests by `request_id` and impute missing features from the route defaults."""
    route_defaults = defaults.select(
        "route_short_name",
        *("route_stop_count", "trip_length"),
        *named_columns(
            known_route="true",
            typical="struct(direction_id, speed_mph, stop_position_pct)",
        ),
    )
    imputed = with_columns(
        attach(
            requests.dropDuplicates(["request_id"]),
            route_defaults,
            ["route_short_name"],
        ),
        known_route="known_route IS NOT NULL",
        direction_id="coalesce(direction_id, int(floor(typical.direction_id)))",
        **{
            name: f"coalesce({nan_to_null(name)}, typical.{name})"
            for name in ("speed_mph", "stop_position_pct")
        },
    )
    nearest_stop = "rint(trip_length * stop_position_pct)"
    return with_columns(
        imputed, stop_sequence=f"if({nearest_stop} < 1, 1D, {nearest_stop})"
    ).drop("typical")
