"""The six pipeline stages that turn raw files into the modelling dataset.

Every stage takes the raw and output folders, reads the output of upstream stages, overwrites its own table, writes its
metrics to `reports/`, and returns the stored table.
"""

import logging

from pyspark.sql import DataFrame

from stopclock.errors import ValidationError
from stopclock.functions.clock import DAY_SECONDS
from stopclock.functions.sql import with_columns, named_columns
from stopclock.jobs import current
from stopclock.operators import profiling
from stopclock.operators.joins import require_unique
from stopclock.operators.ranking import min_row_per_key
from stopclock.plans import delays, features, labels, timetable, weather
from stopclock.plans.timetable import VISIT_KEY, Timetable
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize

log = logging.getLogger(__name__)


def load_timetable(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Read the timetable files, filter to regular bus routes, and write one denormalized row of strings per call."""
    raw_dfs = raw.parse_all(schemas.TIMETABLE_FILES)
    tables = {table.name: df for table, df in zip(schemas.TIMETABLE_FILES, raw_dfs)}
    routes = tables["routes"]
    trips = tables["trips"]
    is_bus = timetable.is_bus_route()
    route_counts_df = routes.agg(
        *named_columns(
            total="count(*)",
            excluded=f"count_if(NOT {is_bus})",
            kept=f"count_if({is_bus})",
        )
    )
    _, _, route_counts, *row_counts = run_concurrently(
        raw.spark,
        [
            lambda: require_unique(routes.filter(is_bus), ["route_id"], "routes"),
            lambda: require_unique(
                timetable.bus_trips(routes, trips), ["trip_id"], "trips"
            ),
            route_counts_df.first,
            *(df.count for df in raw_dfs),
        ],
    )
    calls_df = timetable.flatten(routes, trips, tables["stop_times"])
    flat_df = output.store(schemas.FLAT_TIMETABLE, calls_df)
    shapes = {
        name: {"rows": count, "columns": len(tables[name].columns)}
        for name, count in zip(tables, row_counts)
    }
    output.reports.report("timetable_load", files=shapes, routes=route_counts.asDict())
    return flat_df


def clean_timetable(
    raw: DataFolder, output: DataFolder, strict: bool = False
) -> DataFrame:
    """Cast the flat timetable and join the service calendar. With `strict`, raise on missing or unparseable times."""
    flat_df = output.read(schemas.FLAT_TIMETABLE)
    calendar, exceptions = raw.parse_all([schemas.CALENDAR, schemas.CALENDAR_DATES])
    typed_df = timetable.cast_raw_columns(flat_df)
    require_unique(calendar, ["service_id"], "calendar")
    if strict and (
        invalid_row := typed_df.filter(
            "arrival_sec IS NULL OR departure_sec IS NULL"
        ).first()
    ):
        raise ValidationError(
            f"Trip {invalid_row.trip_id} has a missing or unreadable time at stop sequence {invalid_row.stop_sequence}."
        )

    enriched_df = timetable.with_durations(
        timetable.with_exceptions(
            timetable.with_calendar(typed_df, calendar), exceptions
        )
    )
    null_stats, clean_df = run_concurrently(
        raw.spark,
        [
            profiling.missing_values(flat_df).collect,
            lambda: output.store(schemas.CLEAN_TIMETABLE, enriched_df),
        ],
    )
    anomalies, profile = run_concurrently(
        raw.spark,
        [
            _count_call_anomalies(clean_df, calendar).first,
            profiling.column_profile(clean_df).collect,
        ],
    )
    output.reports.report(
        "timetable_clean",
        missing_before_cleaning=[row.asDict() for row in null_stats],
        dropped_columns=timetable.DROPPED_COLUMNS,
        rows_past_midnight={
            "arrivals": anomalies.night_arrivals,
            "departures": anomalies.night_departures,
        },
        rows_without_calendar=anomalies.without_calendar,
        columns=[row.asDict() for row in profile],
    )
    return clean_df


def merge_weather(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Join daily weather to the clean timetable on the start date of each row's service period."""
    clean_df = output.read(schemas.CLEAN_TIMETABLE)
    weather_df = weather.prepare_station_weather(raw.parsed(schemas.WEATHER_DAILY))
    _, summary = run_concurrently(
        raw.spark,
        [
            lambda: require_unique(weather_df, ["wx_date"], "The daily weather"),
            weather.summary(weather_df).first,
        ],
    )
    merged_df = output.store(
        schemas.WEATHER_TIMETABLE, weather.with_start_date_weather(clean_df, weather_df)
    )
    join_stats = weather.join_report(weather_df, clean_df, merged_df).first()
    output.reports.report(
        "timetable_weather_merge", weather=summary.asDict(), join=join_stats.asDict()
    )
    return merged_df


def resolve_positions_folder(raw: DataFolder, output: DataFolder) -> DataFolder:
    """Return the folder containing position snapshots, preferring `raw` over imported or ingested data in `output`."""
    return next(
        (
            folder
            for folder in (raw, output)
            if folder.copies(schemas.VEHICLE_POSITIONS)
        ),
        raw,
    )


def measure_delays(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Match all position snapshots to the clean timetable and write the worst delay per trip and stop."""
    positions_df = resolve_positions_folder(raw, output).parsed(
        schemas.VEHICLE_POSITIONS
    )
    schedule = Timetable.from_rows(output.read(schemas.CLEAN_TIMETABLE))
    if not delays.has_match(positions_df, schedule):
        if positions_df.isEmpty():
            raise ValidationError(
                f"There is no position snapshot in {raw.root}; nothing was written."
            )
        raise ValidationError(
            "No position report matches a trip and stop of the timetable; nothing was written."
        )

    delays_df = current.replace_delays(
        output, delays.stop_delays(positions_df, schedule)
    )
    worst_reports_df = output.read(schemas.WORST_REPORTS, suffixes=("parquet",))
    # Every matched visit has a worst report, so the snapshot counts only need this subset of the timetable.
    counts_df = delays.snapshot_tallies(
        positions_df, schedule.with_calls(worst_reports_df).visits()
    )
    snapshots_df, rows_after = run_concurrently(
        raw.spark,
        [
            lambda: output.reports.publish(
                "snapshot_delays", delays.snapshot_report(counts_df)
            ),
            worst_reports_df.count,
        ],
    )
    totals = snapshots_df.agg(
        *named_columns(
            snapshots="count(*)", snapshots_passed_over="count_if(matched = 0)"
        ),
        *named_columns(
            reports="sum(total_rows)",
            dropped="sum(dropped)",
            rows_before="sum(matched)",
        ),
    ).first()
    output.reports.report("stop_delays", **totals.asDict(), rows_after=rows_after)
    return delays_df


def label_timetable(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Join the stored delays to the weather-enriched timetable and write the labelled table as Parquet and CSV."""
    calls_df = output.read(schemas.WEATHER_TIMETABLE)
    delays_df, duplicate_count = _deduplicate_visits(
        output.read(schemas.STOP_DELAYS, suffixes=("csv",))
    )
    labelled_df = output.store(
        schemas.LABELLED_TIMETABLE, labels.with_labels_by_trip(calls_df, delays_df)
    )
    coverage, null_stats = run_concurrently(
        raw.spark,
        [
            labels.coverage(labelled_df).first,
            profiling.missing_values(labelled_df).collect,
        ],
    )
    null_counts = {row.column_name: row.null_count for row in null_stats}
    columns = {
        name: {"type": sql_type, "nulls": null_counts.get(name, 0)}
        for name, sql_type in labelled_df.dtypes
    }
    output.reports.report(
        "labelled_timetable",
        repeated_delays=duplicate_count,
        coverage=coverage.asDict(),
        columns=columns,
    )
    return labelled_df


def prepare_modeling_dataset(
    raw: DataFolder, output: DataFolder, coverage: dict | None = None
) -> DataFrame:
    """Compute features for the observed rows of the labelled timetable, and write the training table and a summary.

    The summary uses the labelled timetable's `coverage` metrics, which are computed here if not provided.
    """
    labelled_df = output.read(schemas.LABELLED_TIMETABLE)
    training_df = features.training_rows(
        labelled_df, _with_last_calls(Timetable.from_rows(labelled_df))
    )
    dataset, coverage = run_concurrently(
        raw.spark,
        [
            lambda: output.store(schemas.MODELING_DATASET, training_df),
            lambda: coverage or labels.coverage(labelled_df).first(),
        ],
    )
    output.reports.report(
        "modeling_dataset",
        all_rows=coverage["total_rows"],
        observed_rows=coverage["observed_rows"],
        late_rate=coverage["late_pct"] / 100,
        routes=coverage["observed_routes"],
        stops=coverage["observed_stops"],
        first_date=coverage["first_date"],
        last_date=coverage["last_date"],
    )
    return dataset


def _count_call_anomalies(clean_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row counting calls past midnight and calls with no match in `calendar`, whose ids must be unique."""
    services_df = calendar.select("service_id", *named_columns(has_calendar="true"))
    return clean_df.join(services_df, "service_id", "left").agg(
        *named_columns(
            night_arrivals=f"count_if(arrival_sec >= {DAY_SECONDS})",
            night_departures=f"count_if(departure_sec >= {DAY_SECONDS})",
            without_calendar="count_if(has_calendar IS NULL)",
        )
    )


def _with_last_calls(schedule: Timetable) -> Timetable:
    """Return the timetable with all its rows, but with `calls` reduced to each trip's maximum stop sequence.

    This is enough to derive trip length, and a single aggregation produces both the calls and the trips.
    """
    timetable_df = schedule.rows()
    trip_columns = schedule.trips.columns
    last_calls_df = materialize(
        timetable_df.groupBy(*trip_columns).agg(
            *named_columns(stop_sequence="max(stop_sequence)")
        )
    )
    # Hint a sort-merge join: Spark would underestimate the trips from the compressed file size and broadcast them.
    return Timetable(
        last_calls_df.select(*VISIT_KEY),
        last_calls_df.select(*trip_columns).hint("merge"),
        joined=timetable_df,
    )


def _deduplicate_visits(delays_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the first delay per trip and stop sequence, in file order, and the number of duplicates dropped."""
    duplicate_count = profiling.key_profile(delays_df, VISIT_KEY).first().surplus_rows
    if not duplicate_count:
        return delays_df, 0
    log.warning(
        "The delays hold %d row(s) whose trip and stop sequence came before; keeping the first.",
        duplicate_count,
    )
    indexed_df = with_columns(
        delays_df, _file="input_file_name()", _line="monotonically_increasing_id()"
    )
    return (
        min_row_per_key(indexed_df, VISIT_KEY, ["_file", "_line"]).drop(
            "_file", "_line"
        ),
        duplicate_count,
    )
