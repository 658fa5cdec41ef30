"""Jobs that evaluate the lateness model and save the resulting tables and models."""

import logging

from pyspark.sql import DataFrame

from stopclock.ml import lateness, learners, studies, training
from stopclock.ml.grouped import GroupedModels, fit_per_group
from stopclock.operators.sampling import class_sizes
from stopclock.plans import features, schedule
from stopclock.plans.labels import LABEL
from stopclock.plans.timetable import Timetable
from stopclock.session import run_concurrently
from stopclock.sources.folder import DataFolder

log = logging.getLogger(__name__)

# Model paths, relative to the output folder.
CORRECTED_MODEL = "corrected_classifier/model"
ROUTE_MODELS = "route_models"


def train_on_corrected_labels(
    dataset: DataFrame, service_day_df: DataFrame, output: DataFolder
) -> DataFrame:
    """Compare training on clock and service-day labels, and save a classifier fitted on all service-day rows."""
    keyed_df = studies.materialize_day_rows_with_keys(service_day_df)
    folder = output.subfolder("corrected_classifier")

    def publish_comparison() -> DataFrame:
        return folder.publish(
            "comparison",
            studies.compare_label_sources(
                lateness.materialize_with_keys(dataset), keyed_df
            ),
        )

    def refit_and_save() -> None:
        if all(class_sizes(keyed_df, LABEL).values()):
            training.fit(
                keyed_df, lateness.LATENESS_RECIPE, learners.logistic_regression
            ).save(output.path(CORRECTED_MODEL))
        else:
            log.warning("The corrected labels lack a class, so no model was saved.")

    return run_concurrently(output.spark, [publish_comparison, refit_and_save])[0]


def measure_headway_gain(
    dataset: DataFrame, timetable: Timetable, output: DataFolder
) -> DataFrame:
    """Write the modelling dataset with headways and headway flags, and evaluate the model with and without the flags."""
    folder = output.subfolder("headways")
    flagged_df = folder.write_parquet(
        "dataset",
        features.with_headway_flags(dataset, schedule.compute_headways(timetable)),
    )
    return folder.publish("gain", studies.evaluate_headway_flags(flagged_df))


def train_route_models(service_day_df: DataFrame, output: DataFolder) -> DataFrame:
    """Train and save per-route classifiers, then compare them with the network model on the held-out latest days."""
    time_blocks_df = studies.with_time_blocks(
        studies.materialize_day_rows_with_keys(service_day_df)
    )
    training_df, _ = studies.split_at_block(time_blocks_df)
    output.write_parquet(
        ROUTE_MODELS,
        fit_per_group(training_df, "route_id", lateness.LATENESS_RECIPE).table,
    )
    return output.publish(
        "route_model_gains",
        studies.compare_route_models(time_blocks_df, load_route_models(output)),
    )


def load_route_models(output: DataFolder) -> GroupedModels:
    """Load the saved classifiers, stored as one row per route_id."""
    models_df = output.spark.read.parquet(output.path(f"{ROUTE_MODELS}.parquet"))
    return GroupedModels(models_df, "route_id", lateness.LATENESS_RECIPE)
