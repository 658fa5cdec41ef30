"""Experiments on the logistic lateness model: corrected labels, headway flags, backtesting and per-route models."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from stopclock.functions.sql import with_columns, literal, literal_list, named_columns
from stopclock.ml import learners, metrics, training
from stopclock.ml.grouped import GroupedModels
from stopclock.ml.lateness import (
    CLASSIFIER_FOLDS,
    LATENESS_RECIPE,
    materialize_with_keys,
    with_auc_gain,
)
from stopclock.ml.training import TrainingConfig
from stopclock.operators import sampling
from stopclock.operators.joins import attach, union_by_name
from stopclock.plans.features import HEADWAY_FLAGS, NUMERIC_FEATURES
from stopclock.plans.labels import LABEL, ROW_ID_COLUMNS
from stopclock.session import run_concurrently
from stopclock.sources.scratch import materialize, make_scratch_folder, short_lived

TRIP_FOLDS = sampling.Folds(4)
TIME_BLOCKS = 5

_METRICS = ("precision", "recall", "f1", "roc_auc", "average_precision")


def materialize_day_rows_with_keys(service_day_df: DataFrame) -> DataFrame:
    """Materialize the rows with corrected labels and add the row keys that the experiments require."""
    key_cols = ("service_date", *ROW_ID_COLUMNS)
    columns = dict.fromkeys(
        [
            *key_cols,
            "route_id",
            LABEL,
            *LATENESS_RECIPE.numeric,
            *LATENESS_RECIPE.categorical,
        ]
    )
    return sampling.with_row_keys(service_day_df.select(*columns), key_cols)


def compare_label_sources(clock_df: DataFrame, service_day_df: DataFrame) -> DataFrame:
    """Compare models trained on clock labels and on corrected labels, evaluating both against the corrected labels.

    Folds are grouped by trip and shared by both sources. Metrics are computed on the pooled out-of-fold predictions.
    """
    sources = {"clock": clock_df, "service_day": service_day_df}
    combined_df = union_by_name(
        df.select("trip_id", LABEL, *named_columns(model=literal(name)))
        for name, df in sources.items()
    )
    trip_folds_df = sampling.with_splits(
        sampling.with_row_keys(combined_df.select("trip_id").distinct()),
        fold=TRIP_FOLDS,
    )
    trip_folds_df = materialize(trip_folds_df.select("trip_id", "fold"))
    sources_with_folds = {
        name: materialize(attach(df, trip_folds_df, ["trip_id"]))
        for name, df in sources.items()
    }
    trials = {
        (name, fold): (
            LATENESS_RECIPE,
            df.filter(f"fold != {fold}"),
            sources_with_folds["service_day"].filter(f"fold = {fold}"),
        )
        for name, df in sources_with_folds.items()
        for fold in range(1, TRIP_FOLDS.count + 1)
    }
    predictions_df, skipped_trials = _fit_and_predict(trials)
    complete_df = predictions_df.filter(
        ~predictions_df.model.isin([name for name, _ in skipped_trials])
    )
    counts_df = combined_df.groupBy("model").agg(
        *named_columns(row_count="count(*)", late_rows=f"count_if({LABEL} = 1)")
    )
    metrics_df = metrics.binary_metrics(complete_df, LABEL, ["model"]).select(
        "model", *metrics.CONFUSION, *_METRICS
    )
    comparison_df = (
        _values_to_df(combined_df, "model", sources)
        .join(counts_df, "model", "left")
        .fillna(0)
        .join(metrics_df, "model", "left")
    )
    return with_auc_gain(comparison_df, "roc_auc", "clock").withColumnRenamed(
        "model", "label_source"
    )


def evaluate_headway_flags(flagged_df: DataFrame) -> DataFrame:
    """Compare the model with and without the long and short scheduled headway flags, on the same stratified folds."""
    df = materialize(
        sampling.with_splits(materialize_with_keys(flagged_df), fold=CLASSIFIER_FOLDS)
    )
    configs = {
        "no_headway": LATENESS_RECIPE,
        "headway_flags": replace(
            LATENESS_RECIPE, numeric=NUMERIC_FEATURES + HEADWAY_FLAGS
        ),
    }
    counts = df.agg(
        *named_columns(row_count="count(*)", rows_with_headway="count(headway_sec)"),
        *named_columns(
            **{f"{flag}_rows": f"count_if({flag} = 1)" for flag in HEADWAY_FLAGS}
        ),
    ).first()
    predictions_df, _ = _fit_and_predict(
        {
            (name, fold): (
                config,
                df.filter(f"fold != {fold}"),
                df.filter(f"fold = {fold}"),
            )
            for name, config in configs.items()
            for fold in range(1, CLASSIFIER_FOLDS.count + 1)
        }
    )
    if min(sampling.class_sizes(df, LABEL).values()) < CLASSIFIER_FOLDS.count:
        predictions_df = predictions_df.filter("false")
    mean_exprs = named_columns(
        **{
            f"{name}_mean": metrics.mean_rate(name)
            for name in ("roc_auc", "average_precision", "f1")
        }
    )
    mean_metrics_df = (
        metrics.binary_metrics(predictions_df, LABEL, ["model", "fold"])
        .groupBy("model")
        .agg(*mean_exprs)
    )
    feature_sets_df = with_columns(
        _values_to_df(df, "model", configs),
        **{name: f"{count}L" for name, count in counts.asDict().items()},
    )
    comparison_df = with_auc_gain(
        feature_sets_df.join(mean_metrics_df, "model", "left"),
        "roc_auc_mean",
        "no_headway",
    )
    return comparison_df.withColumnRenamed("model", "feature_set")


def with_time_blocks(service_day_df: DataFrame) -> DataFrame:
    """Add a zero-based `block` column that splits the service dates evenly into consecutive periods."""
    # The unpartitioned window is safe because it holds only one row per service date.
    block_expr = f"int({TIME_BLOCKS} * (row_number() OVER (ORDER BY service_date) - 1) DIV count(*) OVER ())"
    dates_df = with_columns(
        service_day_df.select("service_date").distinct(), block=block_expr
    )
    return materialize(attach(service_day_df, dates_df, ["service_date"], "inner"))


def backtest(blocks_df: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: test on each time block after the first, training on all earlier blocks."""
    folds = range(1, TIME_BLOCKS)
    predictions_df, _ = _fit_and_predict(
        {
            ("network", fold): (LATENESS_RECIPE, *split_at_block(blocks_df, fold))
            for fold in folds
        }
    )
    metrics_df = metrics.binary_metrics(predictions_df, LABEL, ["fold"]).select(
        "fold", *metrics.CONFUSION, *_METRICS
    )
    daily_counts_df = blocks_df.groupBy("block", "service_date", LABEL).count()
    period_exprs = {"test_start": "min(service_date)", "test_end": "max(service_date)"}
    split_sizes_df = (
        with_columns(daily_counts_df, fold=f"explode(array({literal_list(folds)}))")
        .groupBy("fold")
        .agg(
            *named_columns(
                **{
                    name: f"{expr} FILTER (WHERE block = fold)"
                    for name, expr in period_exprs.items()
                },
                **_split_size_aggregates("fold"),
            )
        )
    )
    return (
        _values_to_df(blocks_df, "fold", folds)
        .join(split_sizes_df, "fold", "left")
        .fillna(0)
        .join(metrics_df, "fold", "left")
    )


def split_at_block(
    blocks_df: DataFrame, test_block: int = TIME_BLOCKS - 1
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows before `test_block` and the test rows within it."""
    return blocks_df.filter(f"block < {test_block}"), blocks_df.filter(
        f"block = {test_block}"
    )


def compare_route_models(
    blocks_df: DataFrame, route_models: GroupedModels
) -> DataFrame:
    """Compare each route's model with the network-wide model by ROC-AUC on the last time block."""
    train_df, test_df = split_at_block(blocks_df)
    network_scores_df, _ = _fit_and_predict(
        {("network", 0): (LATENESS_RECIPE, train_df, test_df)}, ["route_id"]
    )
    route_scores_df = route_models.predict(test_df).select(
        *named_columns(model="'route'"), "route_id", LABEL, "score", "predicted"
    )
    auc_exprs = named_columns(
        **{
            f"{name}_auc": f"max(roc_auc) FILTER (WHERE model = '{name}')"
            for name in ("route", "network")
        }
    )
    metrics_df = metrics.binary_metrics(
        union_by_name([network_scores_df, route_scores_df]),
        LABEL,
        ["route_id", "model"],
    )
    counts_df = blocks_df.groupBy("route_id", "block", LABEL).count()
    split_sizes_df = counts_df.groupBy("route_id").agg(
        *named_columns(**_split_size_aggregates(TIME_BLOCKS - 1))
    )
    routes_df = with_columns(
        split_sizes_df, has_model="train_late BETWEEN 1 AND train_rows - 1"
    )
    comparison_df = routes_df.join(
        metrics_df.groupBy("route_id").agg(*auc_exprs), "route_id", "left"
    )
    return with_columns(comparison_df, auc_gain="route_auc - network_auc")


def _fit_and_predict(
    trials: Mapping[tuple[str, int], tuple[TrainingConfig, DataFrame, DataFrame]],
    passthrough_cols: Sequence[str] = (),
) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Fit each (model, fold) trial on its training rows and score its test rows.

    Return the combined predictions and the trials that were skipped because their training rows lack a class.
    """
    template_df = next(iter(trials.values()))[2]
    spark = template_df.sparkSession
    results_dir = make_scratch_folder(spark)

    def tag_predictions(scored_df: DataFrame, name: str, fold: int) -> DataFrame:
        return scored_df.select(
            *named_columns(model=literal(name), fold=str(fold)),
            *passthrough_cols,
            LABEL,
            "score",
            "predicted",
        )

    def run_trial(name: str, fold: int) -> DataFrame | None:
        config, train_df, test_df = trials[name, fold]
        if not all(sampling.class_sizes(train_df, LABEL).values()):
            return None
        with short_lived(spark):
            predictor = training.fit(train_df, config, learners.logistic_regression)
            return materialize(
                tag_predictions(predictor.predict(test_df), name, fold), results_dir
            )

    results = dict(
        zip(
            trials,
            run_concurrently(
                spark,
                [partial(run_trial, *trial) for trial in trials],
                TRIP_FOLDS.count,
            ),
        )
    )
    empty_df = tag_predictions(
        with_columns(template_df.filter("false"), score="0D", predicted="0"), "", 0
    )
    prediction_dfs = [df for df in results.values() if df is not None]
    return union_by_name([empty_df, *prediction_dfs]), [
        trial for trial, df in results.items() if df is None
    ]


def _split_size_aggregates(test_block: int | str) -> dict[str, str]:
    """Build SQL aggregates for the total and late rows in the train and test splits, from a `count` per block and label."""
    split_filters = {"train": f"block < {test_block}", "test": f"block = {test_block}"}
    label_filters = {"rows": "true", "late": f"{LABEL} = 1"}
    return {
        f"{split}_{kind}": f"sum(if({split_filters[split]} AND {label_filters[kind]}, count, 0))"
        for split in split_filters
        for kind in label_filters
    }


def _values_to_df(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT explode(array({literal_list(values)})) AS {column}"
    )
