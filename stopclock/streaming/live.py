"""Streaming jobs for the live tables. Final results are independent of arrival order, batch size and restarts."""

import logging

from pyspark.sql import DataFrame

from stopclock.functions.clock import epoch_to_timestamp
from stopclock.functions.sql import named_columns
from stopclock.ml.predictor import Predictor
from stopclock.operators.joins import with_key_hash
from stopclock.plans import delays, features, feeds
from stopclock.plans.timetable import VISIT_KEY, Timetable
from stopclock.sources import schemas
from stopclock.sources.archive import SnapshotArchive
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize
from stopclock.streaming import upserts
from stopclock.streaming.runner import Destination, LiveTable

log = logging.getLogger(__name__)


def archive_positions(messages: DataFrame, destination: Destination) -> LiveTable:
    """Flatten incoming vehicle messages into an archive partitioned by day, skipping redelivered messages."""
    archive = SnapshotArchive(
        messages.sparkSession,
        destination.table_path,
        schemas.VEHICLE_POSITIONS,
        "parquet",
    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(feeds.vehicle_positions(archive.unseen(batch_df)))
        log.info("Batch %d is archived.", batch_id)

    return LiveTable(destination.each_batch(messages, archive_batch), archive.read)


def report_delays(
    positions: DataFrame, timetable: Timetable, destination: Destination
) -> LiveTable:
    """Append the clock delay of each incoming report that matches the timetable."""
    delays_df = delays.with_clock_delay(
        delays.match_reports(positions, _static_visits(timetable))
    )
    return destination.append(
        delays_df.select(
            *(
                "snapshot_id",
                "vehicle_id",
                *VISIT_KEY,
                "route_id",
                "stop_id",
                "vehicle_timestamp",
            ),
            *("arrival_sec", "actual_delay_seconds", "delay_minutes", "is_delayed"),
        )
    )


def worst_delays(
    positions: DataFrame, timetable: Timetable, destination: Destination
) -> LiveTable:
    """Upsert the worst service-day delay seen so far for each day, trip and stop sequence."""
    visits_df = _static_visits(timetable)

    def compute_worst_delays(batch_df: DataFrame) -> DataFrame:
        reported_visits_df = with_key_hash(
            delays.prefilter_reported_trips(visits_df, batch_df), VISIT_KEY
        )
        return delays.worst_service_day_delays(batch_df, reported_visits_df).select(
            *upserts.WORST_DELAY_COLUMNS, "snapshot_id"
        )

    return destination.merge(
        delays.nullify_details(positions), compute_worst_delays, upserts.WORST_DELAYS
    )


def distinct_reports(positions: DataFrame, destination: Destination) -> LiveTable:
    """Deduplicate reports by vehicle and timestamp, keeping the lowest snapshot ID however late duplicates arrive.

    Rows with a null vehicle ID or timestamp are dropped; the count for each batch is logged and written to `left_out/`.
    """
    columns = (
        *upserts.REPORT_KEY,
        "snapshot_id",
        "trip_id",
        "route_id",
        "current_stop_sequence",
        "stop_id",
    )
    has_report_key = " AND ".join(f"{name} IS NOT NULL" for name in upserts.REPORT_KEY)
    metrics_folder = DataFolder(positions.sparkSession, f"{destination.root}/left_out")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return upserts.DISTINCT_REPORTS.combine(batch_df.filter(has_report_key))

    def record_dropped_count(batch_df: DataFrame, batch_id: int) -> None:
        metrics_folder.report(
            f"batch-{batch_id}",
            rows_without_vehicle_or_time=batch_df.filter(
                f"NOT ({has_report_key})"
            ).count(),
        )

    reports_df = positions.select(*columns, "latitude", "longitude", "speed_mph")
    return destination.merge(
        reports_df,
        deduplicate_batch,
        upserts.DISTINCT_REPORTS,
        inspect=record_dropped_count,
    )


def snapshot_reports(
    positions: DataFrame, timetable: Timetable, destination: Destination
) -> LiveTable:
    """Maintain a summary of each snapshot, whose rows may span multiple batches."""
    visits_df = _static_visits(timetable)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return delays.snapshot_tallies(
            batch_df, delays.prefilter_reported_trips(visits_df, batch_df)
        )

    return destination.merge(positions, aggregate_batch, upserts.SNAPSHOT_REPORTS)


def route_punctuality(
    positions: DataFrame, timetable: Timetable, destination: Destination
) -> LiveTable:
    """Maintain late, early and on-time counts per route and hourly event-time window."""
    visits_df = _static_visits(timetable)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        delays_df = delays.with_service_day_delay(
            delays.match_reports(
                batch_df, delays.prefilter_reported_trips(visits_df, batch_df)
            )
        )
        report_metrics_df = delays_df.filter("delay_seconds IS NOT NULL").select(
            "route_id",
            *named_columns(
                hour_start=f"unix_seconds({epoch_to_timestamp('vehicle_timestamp')}) - pmod(vehicle_timestamp, 3600)"
            ),
            *named_columns(
                **{
                    name: f"bigint({condition})"
                    for name, condition in upserts.PUNCTUALITY_COUNTS.items()
                }
            ),
            *named_columns(
                total_delay_sec="double(delay_seconds)", max_delay_sec="delay_seconds"
            ),
        )
        return upserts.ROUTE_PUNCTUALITY.combine(report_metrics_df)

    return destination.merge(positions, aggregate_batch, upserts.ROUTE_PUNCTUALITY)


def delay_risk(
    positions: DataFrame,
    timetable: Timetable,
    model_path: str,
    destination: Destination,
) -> LiveTable:
    """Score each matched report with a saved delay classifier. The timetable must include day-of-week flags."""
    classifier = Predictor.load(
        positions.sparkSession, model_path
    ).require_probability()
    visit_columns = (
        *VISIT_KEY,
        "arrival_sec",
        "route_short_name",
        "direction_id",
        "saturday",
        "sunday",
    )
    visits_df = materialize(
        features.with_trip_position(
            delays.scheduled_visits(timetable).select(*visit_columns), timetable
        )
    )
    features_df = features.with_features(
        delays.with_clock_delay(delays.match_reports(positions, visits_df))
    )
    return destination.append(
        classifier.predict(features_df).select(
            *(
                "snapshot_id",
                "vehicle_id",
                *VISIT_KEY,
                "vehicle_timestamp",
                "is_delayed",
            ),
            *named_columns(
                delay_risk="round(score, 4)", predicted_is_delayed="predicted"
            ),
        )
    )


def _static_visits(timetable: Timetable) -> DataFrame:
    """Materialize the scheduled visits that reports are joined to, to avoid recomputing them for every batch."""
    columns = (*VISIT_KEY, "stop_id", "arrival_sec", "route_id")
    return materialize(delays.scheduled_visits(timetable).select(*columns))
