"""Queries for model training, evaluation, explainability and scoring."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import bottlenecks, modelling, preparation, scoring
from stopclock.jobs.studies import (
    measure_headway_gain,
    train_on_corrected_labels,
    train_route_models,
)
from stopclock.ml import clustering, lateness, studies
from stopclock.network import Network
from stopclock.plans import features, punctuality, schedule, weather
from stopclock.session import run_concurrently
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize


def delay_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three class-weighted lateness classifiers using cross-validation and a holdout set."""
    return modelling.train_classifier(
        Network(spark, data_dir).modeling_dataset, DataFolder.scratch(spark)
    )


def delay_regressor_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear and random forest regressors of delay minutes using cross-validation and a holdout set."""
    return modelling.train_regressor(
        Network(spark, data_dir).modeling_dataset, DataFolder.scratch(spark)
    )


def strict_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics for four classifiers on the downsampled data, excluding columns that leak the label."""
    output = DataFolder.scratch(spark)
    output.write_parquet(
        schemas.LABELLED_TIMETABLE.name,
        Network(spark, data_dir).labelled_with_durations,
    )
    return modelling.compare_strict_models(output)


def balanced_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three classifiers on a holdout set from the oversampled feature table."""
    output = DataFolder.scratch(spark)
    preparation.balance_features(Network(spark, data_dir).weather_model_rows, output)
    return modelling.compare_balanced_models(output)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the feature table, save and reload it, then score the non-synthetic rows."""
    output = DataFolder.scratch(spark)
    balanced_df = preparation.balance_features(
        Network(spark, data_dir).weather_model_rows, output
    )
    modelling.save_balanced_model(output)
    original_df = balanced_df.filter("NOT is_synthetic").drop("is_synthetic")
    return scoring.score_table(original_df, output.path(modelling.BALANCED_MODEL))


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lateness risk and expected delay for each what-if request."""
    network = Network(spark, data_dir)
    output = DataFolder.scratch(spark)
    training_df = lateness.materialize_with_keys(network.modeling_dataset)
    defaults, *_ = run_concurrently(
        spark,
        [
            lambda: materialize(features.route_defaults(training_df)),
            lambda: modelling.save_classifier(training_df, output),
            lambda: modelling.save_regressor(training_df, output),
        ],
    )
    model_paths = output.path(modelling.CLASSIFIER_MODEL), output.path(
        modelling.REGRESSOR_MODEL
    )
    return scoring.score_requests(
        network.read(schemas.SCORING_REQUESTS), defaults, *model_paths
    )


def holdout_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout visits with linear, random forest, boosted and kernel classifiers."""
    return lateness.holdout_scores(_load_training_rows(spark, data_dir))


def delay_minutes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both regressors' predictions and residuals for every observed visit."""
    return lateness.delay_predictions(_load_training_rows(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed coefficients of the class-weighted logistic regression by feature name."""
    return lateness.logistic_coefficients(_load_training_rows(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by random forest feature importance."""
    return lateness.forest_importances(_load_training_rows(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the logistic regression's holdout ROC-AUC when each feature is permuted."""
    return lateness.permutation_importances(_load_training_rows(spark, data_dir))


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each random forest holdout prediction and rank the features."""
    return lateness.forest_attributions(Network(spark, data_dir).weather_model_rows)


def weather_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether weather on the service start date or the observation date improves the lateness model."""
    network = Network(spark, data_dir)
    weather_df = weather.parse_weather_responses(
        network.read(schemas.WEATHER_RESPONSES)
    )
    return lateness.measure_weather_gain(
        network.training_rows(network.weather_timetable), weather_df
    )


def corrected_label_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well classifiers trained on clock labels and on service-day labels predict true lateness."""
    network = Network(spark, data_dir)
    return train_on_corrected_labels(
        network.modeling_dataset, network.service_day_rows, DataFolder.scratch(spark)
    )


def headway_flag_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether flags for unusually long and short scheduled headways improve the lateness model."""
    network = Network(spark, data_dir)
    return measure_headway_gain(
        network.modeling_dataset, network.parsed_timetable, DataFolder.scratch(spark)
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the lateness classifier on four date blocks, training on all earlier dates (expanding window)."""
    return studies.backtest(
        studies.with_time_blocks(
            studies.materialize_day_rows_with_keys(
                Network(spark, data_dir).service_day_rows
            )
        )
    )


def route_specific_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-route classifiers with the network-wide classifier on the most recent dates."""
    return train_route_models(
        Network(spark, data_dir).service_day_rows, DataFolder.scratch(spark)
    )


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into three delay severity classes."""
    return bottlenecks.cluster_stops(
        *_load_stop_tables(spark, data_dir), DataFolder.scratch(spark)
    )


def bottleneck_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst stops in the highest-severity cluster, with that cluster's averages."""
    return clustering.find_bottlenecks(
        clustering.severity_clusters(*_load_stop_tables(spark, data_dir))
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into eight areas by location, mean delay and service density."""
    network = Network(spark, data_dir)
    density = schedule.trips_per_day(network.dated_timetable)
    return clustering.find_hotspots(
        network.service_day_delays, density, network.read(schemas.STOPS)
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.materialize_with_keys(Network(spark, data_dir).modeling_dataset)


def _load_stop_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    network = Network(spark, data_dir)
    return punctuality.by_stop(network.observed(details=["speed_mph"])), network.read(
        schemas.STOPS
    )
