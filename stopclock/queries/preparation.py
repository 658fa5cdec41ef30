"""Queries that prepare the labelled timetable for training: features, leakage checks, encoding, sampling and splits."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.functions.sql import column_list, named_columns
from stopclock.jobs import modelling, preparation
from stopclock.ml import lateness, oversampling
from stopclock.network import Network
from stopclock.operators import grouping, profiling, sampling
from stopclock.operators.neighbours import neighbours_by_key
from stopclock.operators.ranking import min_row_per_key
from stopclock.plans import features, labels, leakage, weather
from stopclock.plans.labels import LABEL, ROW_ID_COLUMNS
from stopclock.plans.timetable import VISIT_KEY
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize


def observation_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training row to the weather on its observation date."""
    network = Network(spark, data_dir)
    observed = features.with_observation_date(network.observed(details=["snapshot_ts"]))
    weather_df = weather.parse_weather_responses(
        network.read(schemas.WEATHER_RESPONSES)
    )
    return weather.with_observation_day_weather(observed, weather_df).select(
        *VISIT_KEY,
        *named_columns(
            route_short_name=features.fill_unknown_category("route_short_name")
        ),
        *("observation_date_local", "delay_minutes", LABEL, "has_weather"),
        *("prcp", "tmax", "tmin", "is_rainy", "temp_range"),
    )


def route_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observed route's default feature values, used to impute missing values in scoring requests."""
    network = Network(spark, data_dir)
    observed = features.with_trip_position(
        network.observed(details=["speed_mph"]), network.timetable
    )
    return features.route_defaults(observed)


def strict_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop label-leaking and trip-identifying columns from the labelled timetable; encode dates as weekday and month."""
    return preparation.write_strict_matrix(
        Network(spark, data_dir).labelled_timetable, DataFolder.scratch(spark)
    )


def leakage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column with the label, before and after dropping the label-leaking columns."""
    correlations = leakage.correlations_before_and_after(
        Network(spark, data_dir).labelled_timetable
    )
    return preparation.write_correlations(correlations, DataFolder.scratch(spark))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric model features and the label, before oversampling."""
    features_df = features.clip_features(Network(spark, data_dir).weather_model_rows)
    return profiling.correlation_matrix(
        features_df, [*schemas.WEATHER_MODEL_FEATURES, LABEL]
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded training data: standardised numeric features and each category's one-hot index."""
    training_df = materialize(Network(spark, data_dir).modeling_dataset)
    encoding = lateness.LATENESS_RECIPE.fit_encoding(training_df)
    encoding.save(DataFolder.scratch(spark).path("encoding"))
    slots = dict(
        zip(
            ("route_slot", "occupancy_slot", "status_slot"),
            features.CATEGORICAL_FEATURES,
        )
    )
    return encoding.with_parts(training_df).select(
        *VISIT_KEY,
        LABEL,
        *(f"z_{name}" for name in features.NUMERIC_FEATURES),
        *named_columns(
            **{slot: f"int({name}_slot)" for slot, name in slots.items()},
            width=str(len(encoding.input_names)),
        ),
    )


def capped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how rare values are bucketed to cap each string feature of the strict matrix at 50 one-hot categories."""
    labelled_df = Network(spark, data_dir).labelled(
        details=["current_status_name", "occupancy_label"]
    )
    matrix = leakage.strict_matrix(labelled_df)
    return grouping.bucket_frequent_values(
        matrix, profiling.text_columns(matrix), modelling.STRICT_CATEGORY_SLOTS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, class weights and the majority-class baseline, with and without unobserved visits."""
    return labels.class_balance(Network(spark, data_dir).labelled())


def majority_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all late rows and randomly downsample the rest to exactly 20 per late row."""
    labelled_df = (
        Network(spark, data_dir)
        .labelled()
        .select(*ROW_ID_COLUMNS, "route_id", "delay_minutes", LABEL)
    )
    return labels.downsample(labelled_df).drop(sampling.ROW_KEY)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train/test splits: stratified for the classifiers and unstratified for the regressors."""
    splits = {
        "stratified_split": lateness.CLASSIFIER_HOLDOUT,
        "plain_split": lateness.REGRESSOR_HOLDOUT,
    }
    split_df = sampling.with_splits(_load_observed_keys(spark, data_dir), **splits)
    return split_df.select(
        *VISIT_KEY,
        LABEL,
        *named_columns(**{name: lateness.split_name(name) for name in splits}),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cross-validation folds: four stratified for the classifiers and five unstratified for the regressors."""
    folds = {
        "stratified_fold": lateness.CLASSIFIER_FOLDS,
        "plain_fold": lateness.REGRESSOR_FOLDS,
    }
    return sampling.with_splits(_load_observed_keys(spark, data_dir), **folds).select(
        *VISIT_KEY, LABEL, *folds
    )


def late_visit_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each late visit's five nearest neighbours among late visits, as used for oversampling."""
    late_df = Network(spark, data_dir).weather_model_rows.filter(f"{LABEL} = 1")
    vector = f"array({column_list(schemas.WEATHER_MODEL_FEATURES)})"
    visits = late_df.select(
        *named_columns(
            trip_id="source_trip_id", stop_sequence="source_sequence", vector=vector
        )
    )
    return neighbours_by_key(
        min_row_per_key(visits, VISIT_KEY, []), VISIT_KEY, oversampling.NEIGHBOURS
    ).select(
        *VISIT_KEY,
        "place",
        *named_columns(
            neighbour_trip_id="neighbour.trip_id",
            neighbour_sequence="neighbour.stop_sequence",
        ),
        "distance",
    )


def _load_observed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.materialize_with_keys(
        Network(spark, data_dir).observed().select(*ROW_ID_COLUMNS, LABEL)
    )
