"""Ingest polled data: feed messages into snapshot archives, and weather API responses into a daily table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.numbers import nan_to_null
from stopclock.functions.sql import with_columns, named_columns
from stopclock.functions.text import normalize_trip_id
from stopclock.plans import feed_check, feeds, weather
from stopclock.session import run_concurrently, small_files_packed
from stopclock.sources import schemas
from stopclock.sources.archive import SnapshotArchive
from stopclock.sources.csv_files import read_numbered_files
from stopclock.sources.folder import DataFolder, replace_null_markers
from stopclock.sources.schemas import Table
from stopclock.sources.scratch import materialize


def ingest_trip_updates(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Append stop predictions from new trip-update messages to the CSV archive, and return the full archive."""
    messages_df = raw.read(schemas.TRIP_UPDATE_FEED)
    archive = _get_archive(output, schemas.TRIP_UPDATES)
    updates_df = feeds.flatten_stop_updates(archive.unseen(messages_df))
    summary_df = feeds.trip_update_summary(messages_df)
    return _append_and_summarize(
        output,
        archive,
        updates_df,
        summary_df,
        messages_without_rows="count_if(stop_updates = 0)",
    )


def ingest_vehicle_positions(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Append new vehicle positions, excluding schedule-based ones, to the CSV archive, and return the full archive."""
    messages_df = raw.read(schemas.VEHICLE_FEED)
    archive = _get_archive(output, schemas.VEHICLE_POSITIONS)
    return _append_and_summarize(
        output,
        archive,
        feeds.vehicle_positions(archive.unseen(messages_df)),
        feeds.vehicle_summary(messages_df),
        messages_without_rows="count_if(real_vehicles = 0)",
        schedule_based_left_out="coalesce(sum(schedule_based), 0)",
    )


def import_snapshot_files(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Turn a poller's files vehicle_positions_<number>.csv into one typed table; each file is one snapshot."""
    table = schemas.VEHICLE_POSITIONS
    positions_df = replace_null_markers(
        read_numbered_files(raw.spark, raw.root, table), table
    )
    typed_df = with_columns(
        positions_df,
        trip_id=normalize_trip_id("trip_id"),
        usable="trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL",
        **{
            name: nan_to_null(name)
            for name, sql_type in table.columns.items()
            if sql_type == "double"
        },
    )
    with small_files_packed(raw.spark):
        stored_df = output.write_parquet(table.name, typed_df)
    counts_df = stored_df.groupBy("snapshot_id").agg(
        *named_columns(rows="count(*)", unusable_rows="count_if(NOT usable)")
    )
    output.reports.write_csv("imported_snapshots", counts_df)
    return stored_df


def check_timetable_feed(raw: DataFolder) -> DataFrame:
    """Count missing values, malformed values and orphaned keys per timetable column. Optional columns may be absent."""
    string_schemas = [
        replace(table, columns=dict.fromkeys(table.columns, "string"))
        for table in schemas.TIMETABLE_FILES
    ]
    tables = {
        table.name: df
        for table, df in zip(string_schemas, raw.read_all(string_schemas))
    }
    return feed_check.validate_tables(
        tables, {table.name: raw.present_columns(table) for table in string_schemas}
    )


def ingest_weather(
    responses_df: DataFrame, observed_df: DataFrame, output: DataFolder
) -> DataFrame:
    """Write the weather of each day between the first and last `observation_date_local` of the observed rows."""
    date_col = "observation_date_local"
    (start_date, end_date), weather_df = run_concurrently(
        output.spark,
        [
            observed_df.selectExpr(
                f"string(min({date_col}))", f"string(max({date_col}))"
            ).first,
            lambda: materialize(weather.parse_weather_responses(responses_df)),
        ],
    )
    in_range_df = weather_df.filter(
        F.col(date_col).between(
            F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
        )
    )
    day_count = in_range_df.count()
    if not day_count:
        raise ValidationError(
            f"No weather entry falls in the observed period, {start_date} to {end_date}."
        )
    stored_df = output.store(schemas.WEATHER_WINDOW, in_range_df.orderBy(date_col))
    output.reports.report(
        "weather_window", first_date=start_date, last_date=end_date, days=day_count
    )
    return stored_df


def _get_archive(output: DataFolder, table: Table) -> SnapshotArchive:
    return SnapshotArchive(output.spark, output.path(f"{table.name}.csv"), table)


def _append_and_summarize(
    output: DataFolder,
    archive: SnapshotArchive,
    df: DataFrame,
    summary_df: DataFrame,
    **agg_exprs: str,
) -> DataFrame:
    """Append `df` to the archive, publish the per-snapshot `summary_df`, and report its totals using `agg_exprs`."""
    name = archive.table.name
    _, snapshots_df = run_concurrently(
        output.spark,
        [
            lambda: archive.append(df),
            lambda: output.reports.publish(f"{name}_snapshots", summary_df),
        ],
    )
    output.reports.report(
        f"{name}_ingest",
        **snapshots_df.agg(*named_columns(messages="count(*)", **agg_exprs))
        .first()
        .asDict(),
    )
    return archive.read().selectExpr(*archive.table.columns)
