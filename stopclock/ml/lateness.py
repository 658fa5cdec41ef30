"""Lateness classifiers and delay regressors, with experiments to compare and explain them."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stopclock.functions.sql import with_columns, literal, named_columns, explode_rows
from stopclock.functions.text import map_values
from stopclock.ml import learners, metrics, training
from stopclock.ml.importance import compute_permutation_auc
from stopclock.ml.learners import FOREST_DEPTH, REGRESSION_FOREST_DEPTH, Learner
from stopclock.ml.shapley import with_shapley_values
from stopclock.ml.training import TrainingConfig
from stopclock.operators import sampling
from stopclock.operators.joins import union_by_name
from stopclock.operators.ranking import with_rank
from stopclock.operators.sampling import Folds, Holdout
from stopclock.plans.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    clip_features,
)
from stopclock.plans.labels import LABEL, ROW_ID_COLUMNS
from stopclock.plans.timetable import VISIT_KEY
from stopclock.plans.weather import WEATHER_FEATURES, with_observation_day_weather
from stopclock.session import run_concurrently
from stopclock.sources.schemas import WEATHER_MODEL_FEATURES
from stopclock.sources.scratch import materialize

LATENESS_RECIPE = TrainingConfig(LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
DELAY_MINUTES_RECIPE = TrainingConfig(
    "delay_minutes", NUMERIC_FEATURES, CATEGORICAL_FEATURES, is_class=False
)
WEATHER_LATENESS_RECIPE = TrainingConfig(
    LABEL, WEATHER_MODEL_FEATURES, is_complete=True
)

WEATHER_CLASSIFIERS = {
    "logistic_regression": learners.logistic_regression,
    "random_forest": learners.random_forest(trees=180, depth=8, min_leaf_rows=1),
    "gradient_boosting": learners.gradient_boosting,
}

CLASSIFIER_FOLDS = Folds(4, LABEL)
CLASSIFIER_HOLDOUT = Holdout(25, LABEL)
REGRESSOR_FOLDS = Folds(5)
REGRESSOR_HOLDOUT = Holdout(25)
WEATHER_HOLDOUT = Holdout(20, LABEL)

# Model comparisons evaluate the holdout set as an extra fold with this ID.
_HOLDOUT_FOLD = 0


def build_classifiers(forest_depth: int = FOREST_DEPTH) -> dict[str, Learner]:
    """Return the candidate classifiers for predicting whether a bus is late."""
    return {
        "logistic_regression": learners.logistic_regression,
        "random_forest": learners.random_forest(trees=200, depth=forest_depth),
        "svm_rbf": learners.kernel_svm,
    }


def build_regressors(forest_depth: int = REGRESSION_FOREST_DEPTH) -> dict[str, Learner]:
    """Return the candidate regressors for predicting the delay in minutes."""
    return {
        "linear_regression": learners.linear_regression,
        "random_forest_regressor": learners.regression_forest(
            trees=300, depth=forest_depth
        ),
    }


def materialize_with_keys(df: DataFrame) -> DataFrame:
    """Materialize the modelling dataset with the row keys required by the experiments in this module."""
    return sampling.with_row_keys(df, ROW_ID_COLUMNS)


def with_weather_holdout(features_df: DataFrame) -> DataFrame:
    """Clip the numeric features, flag a stratified 20% holdout as `is_test`, and materialize the result."""
    keyed_df = sampling.with_row_keys(clip_features(features_df))
    return materialize(sampling.with_splits(keyed_df, is_test=WEATHER_HOLDOUT))


def split_name(is_test_expr: str) -> str:
    """Return a SQL expression that labels a row 'test' or 'train'."""
    return f"if({is_test_expr}, 'test', 'train')"


def compare_classifiers(df: DataFrame, forest_depth: int = FOREST_DEPTH) -> DataFrame:
    """Return each classifier's mean stratified cross-validation metrics and its metrics on a separate holdout."""
    predictions_df = _evaluate_folds_and_holdout(
        df,
        LATENESS_RECIPE,
        build_classifiers(forest_depth),
        CLASSIFIER_FOLDS,
        CLASSIFIER_HOLDOUT,
    )
    metric_names = ("precision", "recall", "f1", "roc_auc")
    agg_cols = named_columns(
        cv_accuracy_mean=metrics.mean_rate(_fold_metric("accuracy")),
        cv_accuracy_std=f"stddev_pop({_fold_metric('accuracy')})",
        **{
            f"cv_{name}_mean": metrics.mean_rate(_fold_metric(name))
            for name in metric_names
        },
        **{
            f"test_{name}": _holdout_metric(name)
            for name in ("accuracy", *metric_names)
        },
        **{name: _holdout_metric(name) for name in metrics.CONFUSION},
        test_rows=_holdout_metric(" + ".join(metrics.CONFUSION)),
    )
    fold_metrics_df = metrics.binary_metrics(predictions_df, LABEL, ["model", "fold"])
    return metrics.with_best(
        fold_metrics_df.groupBy("model").agg(*agg_cols),
        ["cv_f1_mean", "cv_recall_mean"],
    )


def compare_regressors(
    df: DataFrame, forest_depth: int = REGRESSION_FOREST_DEPTH
) -> DataFrame:
    """Return each regressor's mean metrics over random folds, its holdout metrics and the observed delay range."""
    candidates = build_regressors(forest_depth)
    predictions_df = _evaluate_folds_and_holdout(
        df, DELAY_MINUTES_RECIPE, candidates, REGRESSOR_FOLDS, REGRESSOR_HOLDOUT
    )
    row_count, min_delay, max_delay = df.selectExpr(
        "count(*)", "min(delay_minutes)", "max(delay_minutes)"
    ).first()
    metric_names = ("mae", "rmse", "r2")
    agg_cols = named_columns(
        **{f"cv_{name}_mean": f"avg({_fold_metric(name)})" for name in metric_names},
        **{f"test_{name}": _holdout_metric(name) for name in metric_names},
        test_rows=_holdout_metric("row_count"),
        observed_rows=f"bigint({row_count})",
        delay_min=literal(min_delay),
        delay_max=literal(max_delay),
    )
    fold_metrics_df = metrics.regression_metrics(
        predictions_df, "delay_minutes", ["model", "fold"]
    )
    return metrics.with_best(
        fold_metrics_df.groupBy("model").agg(*agg_cols),
        ["-cv_mae_mean", "-cv_rmse_mean"],
    )


def holdout_scores(df: DataFrame) -> DataFrame:
    """Score each holdout visit with every classifier plus gradient boosting, for row-level error analysis."""
    split_df = materialize(sampling.with_splits(df, is_test=CLASSIFIER_HOLDOUT))
    candidates = build_classifiers() | {"gradient_boosting": learners.gradient_boosting}
    predictors = training.fit_all(
        split_df.filter("NOT is_test"), LATENESS_RECIPE, candidates
    )
    return training.predict_all(
        predictors, split_df.filter("is_test"), [*VISIT_KEY, LABEL]
    )


def delay_predictions(df: DataFrame) -> DataFrame:
    """Fit both regressors on the training split and return predictions and residuals for every visit."""
    split_df = materialize(sampling.with_splits(df, is_test=REGRESSOR_HOLDOUT))
    predictors = training.fit_all(
        split_df.filter("NOT is_test"), DELAY_MINUTES_RECIPE, build_regressors()
    )
    return training.predict_all(
        predictors, split_df, [*VISIT_KEY, "delay_minutes", "is_test"]
    ).select(
        *("model", *VISIT_KEY, "delay_minutes"),
        *named_columns(
            split=split_name("is_test"),
            predicted_minutes="score",
            residual="delay_minutes - score",
        ),
    )


def logistic_coefficients(df: DataFrame) -> DataFrame:
    """Return the logistic regression's signed coefficients, ranked by magnitude, and its intercept.

    The result is empty unless both classes are present.
    """
    spark = df.sparkSession
    if not all(sampling.class_sizes(df, LABEL).values()):
        return spark.createDataFrame(
            [], "feature string, coefficient double, absolute_value double, place int"
        )
    predictor = training.fit(df, LATENESS_RECIPE, learners.logistic_regression)
    intercept_df = spark.sql(
        f"SELECT 'intercept' AS feature, {literal(predictor.model.intercept)} AS weight"
    )
    weights_df = union_by_name([predictor.input_weights(spark), intercept_df])
    return weights_df.select(
        "feature",
        *named_columns(coefficient="weight", absolute_value="abs(weight)"),
        "place",
    )


def forest_importances(df: DataFrame) -> DataFrame:
    """Return the random forest's feature importance for each encoded feature."""
    predictor = training.fit(df, LATENESS_RECIPE, build_classifiers()["random_forest"])
    return predictor.input_weights(df.sparkSession).withColumnRenamed(
        "weight", "importance"
    )


def permutation_importances(
    df: DataFrame, model_name: str = "logistic_regression"
) -> DataFrame:
    """Return the drop in a classifier's holdout ROC-AUC when each feature is permuted in turn."""
    split_df = materialize(sampling.with_splits(df, is_test=CLASSIFIER_HOLDOUT))
    predictor = training.fit(
        split_df.filter("NOT is_test"), LATENESS_RECIPE, build_classifiers()[model_name]
    )
    importances_df = compute_permutation_auc(
        predictor, split_df.filter("is_test"), LABEL
    )
    return importances_df.select(
        "feature",
        *named_columns(model=literal(model_name)),
        *importances_df.columns[1:],
    )


def forest_attributions(features_df: DataFrame) -> DataFrame:
    """Return the random forest's Shapley values on the holdout set, with one row per visit and feature.

    A visit's `shapley_value`s sum to its `delay_probability` minus the forest's `base_value`. `place` ranks the
    features by `mean_abs_shapley`, their mean absolute Shapley value over all holdout visits.
    """
    split_df = with_weather_holdout(features_df)
    forest = training.fit(
        split_df.filter("NOT is_test"),
        WEATHER_LATENESS_RECIPE,
        WEATHER_CLASSIFIERS["random_forest"],
    )
    unpivot_expr = explode_rows(
        {
            "feature": literal(name),
            "feature_value": name,
            "shapley_value": f"shapley_values[{index}]",
        }
        for index, name in enumerate(WEATHER_MODEL_FEATURES)
    )
    visit_exprs = (
        "source_trip_id AS trip_id",
        "source_sequence AS stop_sequence",
        LABEL,
        "score AS delay_probability",
    )
    shapley_df = materialize(with_shapley_values(forest, split_df.filter("is_test")))
    shapley_df = shapley_df.selectExpr(*visit_exprs, "base_value", unpivot_expr)
    importances_df = shapley_df.groupBy("feature").agg(
        *named_columns(mean_abs_shapley="avg(abs(shapley_value))")
    )
    ranks_df = with_rank(importances_df, ["mean_abs_shapley"], ["feature"])
    # Safe to broadcast: the ranking has one row for each of the twelve features.
    return shapley_df.join(ranks_df.hint("broadcast"), "feature").select(
        *shapley_df.columns, "mean_abs_shapley", "place"
    )


def measure_weather_gain(train_df: DataFrame, daily_weather_df: DataFrame) -> DataFrame:
    """Measure the logistic regression's gain from adding service-start-date or observation-day weather features.

    `train_df` includes the start date's weather; `daily_weather_df` is keyed by `observation_date_local`.
    """
    start_weather_aliases = {f"start_{name}": name for name in WEATHER_FEATURES}
    columns = dict.fromkeys(
        [
            *ROW_ID_COLUMNS,
            LABEL,
            "observation_date_local",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
        ]
    )
    enriched_df = with_observation_day_weather(
        train_df.select(*columns, *named_columns(**start_weather_aliases)),
        daily_weather_df,
    )
    split_df = materialize(
        sampling.with_splits(materialize_with_keys(enriched_df), fold=CLASSIFIER_FOLDS)
    )
    row_count, start_weather_count, observation_weather_count = split_df.selectExpr(
        "count(*)", "count(start_is_rainy)", "count(is_rainy)"
    ).first()
    feature_sets = {
        "no_weather": ((), 0),
        "start_date_weather": (tuple(start_weather_aliases), start_weather_count),
        "observation_day_weather": (WEATHER_FEATURES, observation_weather_count),
    }

    def cross_validate_feature_set(name: str) -> DataFrame:
        config = replace(
            LATENESS_RECIPE, numeric=NUMERIC_FEATURES + feature_sets[name][0]
        )
        fold_conditions = training.build_fold_conditions(CLASSIFIER_FOLDS.count)
        return training.cross_validate(
            split_df, config, {name: learners.logistic_regression}, fold_conditions
        )

    predictions_df = union_by_name(
        run_concurrently(
            split_df.sparkSession,
            [partial(cross_validate_feature_set, name) for name in feature_sets],
        )
    )
    weather_count_expr = map_values(
        "model", {name: count for name, (_, count) in feature_sets.items()}
    )
    agg_cols = named_columns(
        row_count=f"bigint({row_count})",
        rows_with_weather=f"bigint({weather_count_expr})",
        **{
            f"{name}_mean": metrics.mean_rate(name)
            for name in ("roc_auc", "average_precision", "f1")
        },
    )
    mean_metrics_df = (
        metrics.binary_metrics(predictions_df, LABEL, ["model", "fold"])
        .groupBy("model")
        .agg(*agg_cols)
    )
    return with_auc_gain(
        mean_metrics_df, "roc_auc_mean", "no_weather"
    ).withColumnRenamed("model", "feature_set")


def with_auc_gain(metrics_df: DataFrame, auc_col: str, baseline: str) -> DataFrame:
    """Add `auc_gain`: each model's `auc_col` minus the baseline model's. Expects one row per `model`."""
    return with_columns(
        metrics_df,
        auc_gain=f"{auc_col} - max(if(model = {literal(baseline)}, {auc_col}, NULL)) OVER ()",
    )


def _evaluate_folds_and_holdout(
    df: DataFrame,
    config: TrainingConfig,
    candidates: Mapping[str, Learner],
    folds: Folds,
    holdout: Holdout,
) -> DataFrame:
    split_df = materialize(sampling.with_splits(df, fold=folds, is_test=holdout))
    fold_conditions = training.build_fold_conditions(folds.count) | {
        _HOLDOUT_FOLD: "is_test"
    }
    return training.cross_validate(split_df, config, candidates, fold_conditions)


def _fold_metric(metric_expr: str) -> str:
    return f"if(fold = {_HOLDOUT_FOLD}, NULL, {metric_expr})"


def _holdout_metric(metric_expr: str) -> str:
    return f"max({metric_expr}) FILTER (WHERE fold = {_HOLDOUT_FOLD})"
