"""Implementations of the CLI subcommands.

A command's parameters become its CLI options: `raw` and `output` are folders, and `cli.OPTIONS` describes the others.
"""

from pyspark.sql import DataFrame

from stopclock.jobs import (
    bottlenecks,
    current,
    ingest,
    modelling,
    overviews,
    preparation,
    rebuild,
    refresh,
    scoring,
    stages,
    studies,
)
from stopclock.ml import lateness
from stopclock.ml.learners import FOREST_DEPTH, REGRESSION_FOREST_DEPTH
from stopclock.plans import features, punctuality
from stopclock.plans.timetable import Timetable
from stopclock.queries.catalogue import QUERIES
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.streaming import live, runner

STAGES_BY_NAME = {stage.name: stage for stage in rebuild.STAGES}
_TIMETABLE_STREAMS = {
    "report_delays": live.report_delays,
    "worst_delays": live.worst_delays,
    "snapshot_reports": live.snapshot_reports,
    "route_punctuality": live.route_punctuality,
}
LIVE_TABLES = (
    "archive_positions",
    "distinct_reports",
    "delay_risk",
    *_TIMETABLE_STREAMS,
)


def run_stage(
    stage: str, raw: DataFolder, output: DataFolder, strict: bool
) -> DataFrame:
    """Run a single stage of the rebuild."""
    return STAGES_BY_NAME[stage].run(
        raw, output, **({"strict": strict} if stage == "timetable_clean" else {})
    )


def ingest_weather(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Parse weather API responses into one row per day in the modelling dataset's date range."""
    return ingest.ingest_weather(
        raw.read(schemas.WEATHER_RESPONSES), current.modeling_dataset(output), output
    )


def refresh_labels(raw: DataFolder, output: DataFolder, load_id: str) -> DataFrame:
    """Merge the raw position snapshots into the rebuilt delays and labels as one incremental load."""
    return refresh.refresh(raw.read(schemas.VEHICLE_POSITIONS), load_id, output)


def balance_features(output: DataFolder) -> DataFrame:
    """Build the numeric feature table with weather from the labelled timetable, and oversample it."""
    labelled_df = current.labelled_timetable(output)
    training_df = features.training_rows(labelled_df, Timetable.from_rows(labelled_df))
    return preparation.balance_features(
        features.weather_model_rows(training_df), output
    )


def train_classifier(
    output: DataFolder, classifier: str | None, forest_depth: int = FOREST_DEPTH
) -> DataFrame | None:
    """Compare the lateness classifiers on the modelling dataset and save the best."""
    dataset_df = current.modeling_dataset(output)
    if classifier is None:
        return modelling.train_classifier(dataset_df, output, forest_depth)
    modelling.save_classifier(
        lateness.materialize_with_keys(dataset_df), output, classifier, forest_depth
    )
    return None


def train_regressor(
    output: DataFolder,
    regressor: str | None,
    forest_depth: int = REGRESSION_FOREST_DEPTH,
) -> DataFrame | None:
    """Compare the delay regressors on the modelling dataset and save the best."""
    dataset_df = current.modeling_dataset(output)
    if regressor is None:
        return modelling.train_regressor(dataset_df, output, forest_depth)
    modelling.save_regressor(
        lateness.materialize_with_keys(dataset_df), output, regressor, forest_depth
    )
    return None


def train_corrected(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Train and save a classifier on service-day labels, and compare it with one trained on clock-time labels."""
    return studies.train_on_corrected_labels(
        current.modeling_dataset(output), _load_service_day_rows(raw, output), output
    )


def train_routes(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Train and save one classifier per route, and compare each with the network-wide model on the latest days."""
    return studies.train_route_models(_load_service_day_rows(raw, output), output)


def compare_headways(output: DataFolder) -> DataFrame:
    """Flag unusually long and short scheduled headways in the modelling dataset, and test if they improve the model."""
    timetable = Timetable.from_rows(output.read(schemas.CLEAN_TIMETABLE))
    return studies.measure_headway_gain(
        current.modeling_dataset(output), timetable, output
    )


def cluster_stops(raw: DataFolder, output: DataFolder) -> DataFrame:
    """Cluster the modelling dataset's stops by delay severity and list the worst bottlenecks."""
    stop_features_df = punctuality.by_stop(current.modeling_dataset(output))
    return bottlenecks.cluster_stops(stop_features_df, raw.read(schemas.STOPS), output)


def score_features(output: DataFolder) -> DataFrame:
    """Score the feature table's non-synthetic rows with the model saved by compare-balanced."""
    features_df = (
        output.read(schemas.BALANCED_FEATURES)
        .filter("NOT is_synthetic")
        .drop("is_synthetic")
    )
    return output.write_parquet(
        "scored_features",
        scoring.score_table(features_df, output.path(modelling.BALANCED_MODEL)),
    )


def score_requests(raw: DataFolder, output: DataFolder, corrected: bool) -> DataFrame:
    """Score the what-if requests with the saved classifier and regressor."""
    defaults_df = output.publish(
        "route_defaults", features.route_defaults(current.modeling_dataset(output))
    )
    model_paths = _classifier_path(output, corrected), output.path(
        modelling.REGRESSOR_MODEL
    )
    predictions_df = scoring.score_requests(
        raw.read(schemas.SCORING_REQUESTS), defaults_df, *model_paths
    )
    return output.write_parquet("scored_requests", predictions_df)


def keep_live_table(
    live_table: str,
    landing: str,
    output: DataFolder,
    every: str | None,
    batch_files: int,
    corrected: bool,
) -> DataFrame:
    """Stream files from a landing folder into a live table under streams/."""
    destination = runner.Destination(output.path(f"streams/{live_table}"), every)
    if live_table == "archive_positions":
        messages_df = runner.read_vehicle_message_stream(
            output.spark, landing, batch_files
        )
        return live.archive_positions(messages_df, destination).finish()
    positions_df = runner.read_position_stream(output.spark, landing, batch_files)
    if live_table == "distinct_reports":
        return live.distinct_reports(positions_df, destination).finish()
    timetable = Timetable.from_rows(output.read(schemas.CLEAN_TIMETABLE))
    if live_table == "delay_risk":
        return live.delay_risk(
            positions_df, timetable, _classifier_path(output, corrected), destination
        ).finish()
    return _TIMETABLE_STREAMS[live_table](positions_df, timetable, destination).finish()


def run_query(query: str, raw: DataFolder, output: DataFolder) -> DataFrame:
    """Run a named query directly on the raw tables and write the result under queries/."""
    return output.subfolder("queries").write_parquet(
        query, QUERIES[query](raw.spark, raw.root)
    )


def _load_service_day_rows(raw: DataFolder, output: DataFolder) -> DataFrame:
    positions_df = stages.resolve_positions_folder(raw, output).read(
        schemas.VEHICLE_POSITIONS
    )
    return features.service_day_rows(
        positions_df, Timetable.from_rows(output.read(schemas.CLEAN_TIMETABLE))
    )


def _classifier_path(output: DataFolder, corrected: bool) -> str:
    return output.path(
        studies.CORRECTED_MODEL if corrected else modelling.CLASSIFIER_MODEL
    )


COMMANDS = {
    "check-feed": ingest.check_timetable_feed,
    "import-snapshots": ingest.import_snapshot_files,
    "ingest-vehicles": ingest.ingest_vehicle_positions,
    "ingest-trip-updates": ingest.ingest_trip_updates,
    "ingest-weather": ingest_weather,
    "rebuild": rebuild.rebuild,
    "stage": run_stage,
    "refresh": refresh_labels,
    "schedule-report": overviews.report_schedule,
    "delay-report": overviews.report_delays,
    "balance": balance_features,
    "train-classifier": train_classifier,
    "train-regressor": train_regressor,
    "train-corrected": train_corrected,
    "train-routes": train_routes,
    "compare-headways": compare_headways,
    "compare-balanced": modelling.compare_balanced_models,
    "compare-strict": modelling.compare_strict_models,
    "cluster-stops": cluster_stops,
    "score-features": score_features,
    "score-requests": score_requests,
    "stream": keep_live_table,
    "query": run_query,
}
