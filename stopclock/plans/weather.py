"""Prepare daily weather from station data or weather API responses and join it to other tables."""

from pyspark.sql import DataFrame

from stopclock.functions.clock import parse_date_prefix
from stopclock.functions.numbers import nan_to_null
from stopclock.functions.sql import with_columns, literal, literal_list, named_columns
from stopclock.operators.joins import attach, combine_summaries

# A day counts as rainy when its precipitation exceeds this threshold.
RAIN_THRESHOLD_INCHES = 0.1

# Maps weather API datatypes to output column names.
MEASURES = {"PRCP": "prcp", "TMAX": "tmax", "TMIN": "tmin"}

WEATHER_FEATURES = ("prcp", "tmax", "is_rainy", "temp_range")

_RESULTS_SCHEMA = "array<struct<date: string, datatype: string, value: variant>>"


def with_rain_and_range(days: DataFrame) -> DataFrame:
    """Add `is_rainy` (0 when precipitation is null) and the daily `temp_range`."""
    return with_columns(
        days,
        is_rainy=f"if(prcp > {literal(RAIN_THRESHOLD_INCHES)}, 1, 0)",
        temp_range="try_subtract(tmax, tmin)",
    )


def prepare_station_weather(weather_daily: DataFrame) -> DataFrame:
    """Return station weather keyed by `wx_date`, with the derived features."""
    measurements = weather_daily.select(
        *named_columns(wx_date="obs_date", prcp=nan_to_null("prcp")), "tmax", "tmin"
    )
    return with_rain_and_range(measurements)


def with_start_date_weather(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Left join station weather on each row's service start date."""
    return rows.join(days, rows.start_date == days.wx_date, "left")


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Parse weather API JSON responses into one row per day, keeping the first reported value of each measure.

    Malformed bodies, entries without a valid date or numeric value, and later revisions are ignored.
    """
    # The parser stops after the first JSON value, so trailing content needs a separate check.
    parsed_body = (
        "if(json_array_length(concat('[', body, ']')) = 1, try_parse_json(body), NULL)"
    )
    results = f"try_variant_get({parsed_body}, '$.results', {literal(_RESULTS_SCHEMA)})"
    numeric_value = "if(schema_of_variant(entry.value) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double(entry.value), NULL)"
    entries = responses.selectExpr(
        "response_id", f"posexplode({results}) AS (place, entry)"
    ).select(
        "response_id",
        "place",
        *named_columns(
            observation_date_local=parse_date_prefix("entry.date"),
            datatype="entry.datatype",
            value=numeric_value,
        ),
    )
    first_values = {
        column: f"min_by(value, struct(response_id, place)) FILTER (WHERE datatype = {literal(datatype)})"
        for datatype, column in MEASURES.items()
    }
    return (
        entries.filter(f"datatype IN ({literal_list(MEASURES)})")
        .dropna(subset=["observation_date_local", "value"])
        .groupBy("observation_date_local")
        .agg(*named_columns(**first_values))
    )


def with_observation_day_weather(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Join daily weather from `parse_weather_responses` on each row's local observation date."""
    weather_df = with_rain_and_range(
        days.select(
            "observation_date_local",
            *named_columns(has_weather="true"),
            *MEASURES.values(),
        )
    )
    return with_columns(
        attach(rows, weather_df, ["observation_date_local"]),
        has_weather="has_weather IS NOT NULL",
    )


def summary(days: DataFrame) -> DataFrame:
    """Summarise station weather in one row: date range, value ranges and rainy day count."""
    range_exprs = {
        f"{agg}_{name}": f"{agg}({name})"
        for name in MEASURES.values()
        for agg in ("min", "max")
    }
    return days.agg(
        *named_columns(
            weather_days="count(*)", first_date="min(wx_date)", last_date="max(wx_date)"
        ),
        *named_columns(
            **range_exprs,
            mean_temp_range="avg(temp_range)",
            rainy_days="count_if(is_rainy = 1)",
        ),
    )


def join_report(
    days: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return one row of data quality metrics for the weather join, given the timetable before and after it."""
    null_check_cols = ("start_date", "wx_date", "prcp", "tmax", "tmin", "temp_range")
    join_metrics = named_columns(
        rows_after="count(*)",
        **{f"null_{name}": f"count_if({name} IS NULL)" for name in null_check_cols},
        rainy_rows="count_if(is_rainy = 1)",
        dry_rows="count_if(is_rainy = 0)",
        mean_prcp="avg(prcp)",
        max_prcp="max(prcp)",
        mean_tmax="avg(tmax)",
        min_tmin="min(tmin)",
        max_tmax="max(tmax)",
        mean_temp_range="avg(temp_range)",
        max_temp_range="max(temp_range)",
    )
    return combine_summaries(
        summary(days).select("weather_days", "rainy_days"),
        before_df.agg(*named_columns(rows_before="count(*)")),
        after_df.agg(*join_metrics),
    )
