"""Queries that return the tables produced by the ingestion and transformation jobs."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import ingest, preparation, stages
from stopclock.network import Network
from stopclock.plans import delays, features
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder


def timetable_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed timetable, with service-day seconds, weekday flags and calendar exception counts."""
    network = Network(spark, data_dir)
    output = DataFolder.scratch(spark)
    output.store(schemas.FLAT_TIMETABLE, network.flat_timetable)
    return stages.clean_timetable(network.folder, output).drop(
        *schemas.DURATION_COLUMNS
    )


def labelled_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled stop event with its weather, observed delay and late label."""
    network = Network(spark, data_dir)
    output = DataFolder.scratch(spark)
    timetable_df = network.clean_timetable_with_weather
    delays_df = network.stop_delays(delays.ALL_DETAILS)
    run_concurrently(
        spark,
        [
            lambda: output.store(schemas.WEATHER_TIMETABLE, timetable_df),
            lambda: output.store(schemas.STOP_DELAYS, delays_df),
        ],
    )
    return stages.label_timetable(network.folder, output).drop(
        *schemas.DURATION_COLUMNS
    )


def labelled_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the labelled timetable through a CSV-only export, returning durations as seconds."""
    output = DataFolder.scratch(spark)
    output.write_csv(
        schemas.LABELLED_TIMETABLE.name,
        Network(spark, data_dir).labelled_with_durations,
    )
    return output.read(schemas.LABELLED_TIMETABLE)


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed stop event with its time, route and trip features."""
    network = Network(spark, data_dir)
    output = DataFolder.scratch(spark)
    output.write_parquet(
        schemas.LABELLED_TIMETABLE.name, network.labelled_with_durations
    )
    return stages.prepare_modeling_dataset(network.folder, output)


def service_day_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service day's observed stop events in the modelling schema, with labels correct for that day."""
    network = Network(spark, data_dir)
    training_df = features.build_service_day_training_set(
        network.positions, network.timetable
    )
    return training_df.selectExpr(*schemas.MODELING_DATASET.columns)


def balanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric feature table with weather, oversampled with synthetic rows to equalize class sizes."""
    return preparation.balance_features(
        Network(spark, data_dir).weather_model_rows, DataFolder.scratch(spark)
    )


def trip_updates_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polled trip update messages and return the archive of stop time predictions."""
    return ingest.ingest_trip_updates(
        DataFolder(spark, data_dir), DataFolder.scratch(spark)
    )


def vehicle_positions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polled vehicle messages and return the archive of real vehicle positions."""
    return ingest.ingest_vehicle_positions(
        DataFolder(spark, data_dir), DataFolder.scratch(spark)
    )


def weather_window_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather API responses as one row per day of the delay observation period."""
    network = Network(spark, data_dir)
    observed_df = features.with_observation_date(
        network.observed(details=["snapshot_ts"])
    )
    return ingest.ingest_weather(
        network.read(schemas.WEATHER_RESPONSES), observed_df, DataFolder.scratch(spark)
    )
