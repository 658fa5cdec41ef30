"""Model fitting and cross-validation. To avoid leakage, models and encodings are fitted on training rows only."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.errors import ValidationError
from stopclock.functions.sql import with_columns, literal, named_columns
from stopclock.functions.text import map_values
from stopclock.ml import oversampling
from stopclock.ml.encoding import FEATURES, FeatureEncoding, fit_encoding, fit_scaling
from stopclock.ml.jvm import without_summary
from stopclock.ml.layout import repartition_by_key
from stopclock.ml.learners import Learner, TrainingSet
from stopclock.ml.predictor import Predictor
from stopclock.operators.joins import union_by_name
from stopclock.operators.sampling import ROW_KEY, class_sizes
from stopclock.session import run_concurrently
from stopclock.sources.scratch import (
    checkpoint,
    materialize,
    make_scratch_folder,
    short_lived,
)

log = logging.getLogger(__name__)

# Each running fold keeps its own copies of the training rows in executor memory.
CONCURRENT_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """The target column, feature columns and preprocessing options for a model."""

    target: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    is_class: bool = True
    """Whether the target is a 0/1 label. If so, rows are weighted so that both classes have equal total weight."""
    is_complete: bool = False
    """Whether all features are numeric and non-null, so that no imputation is needed."""
    category_slots: int | None = None
    oversampling_neighbours: int | None = None
    """If set, the minority class is oversampled after encoding, using SMOTE with this many neighbours."""

    def fit_encoding(self, df: DataFrame) -> FeatureEncoding:
        """Fit the feature encoding specified by this config."""
        if self.is_complete:
            return fit_scaling(df, self.numeric)
        return fit_encoding(df, self.numeric, self.categorical, self.category_slots)


@dataclass(frozen=True)
class FoldFailure:
    """A failure to fit or score a model on one fold."""

    model: str
    fold: int
    reason: str


def fit(keyed_df: DataFrame, config: TrainingConfig, learner: Learner) -> Predictor:
    """Fit one model on a DataFrame that has a `row_key` column."""
    return _fit_predictor(_build_training_set(keyed_df, config), learner)


def fit_all(
    keyed_df: DataFrame, config: TrainingConfig, learners: Mapping[str, Learner]
) -> dict[str, Predictor]:
    """Fit several models concurrently, sharing one encoding and one training set."""
    data = _build_training_set(keyed_df, config)
    predictors = run_concurrently(
        keyed_df.sparkSession,
        [partial(_fit_predictor, data, learner) for learner in learners.values()],
    )
    return dict(zip(learners, predictors))


def predict_all(
    predictors: Mapping[str, Predictor], df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Score every row with each model from `fit_all`, returning `model`, `passthrough_cols`, `score` and `predicted`."""
    encoded_df = next(iter(predictors.values())).encoding.transform(df)
    return union_by_name(
        _predict_encoded(name, predictor, encoded_df, passthrough_cols)
        for name, predictor in predictors.items()
    )


def cross_validate(
    keyed_df: DataFrame,
    config: TrainingConfig,
    learners: Mapping[str, Learner],
    fold_conditions: Mapping[int, str],
    on_failure: Callable[[FoldFailure], None] | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for every model and fold.

    `fold_conditions` maps each fold number to the SQL predicate that selects its rows. The result has `model`, the
    target, `score`, `predicted` and `fold`. A failed fit is reported to `on_failure` if given, and raises otherwise.
    A fold's scratch tables are released as soon as its predictions are written.
    """
    results: dict[tuple[int, str], DataFrame] = {}
    results_dir = make_scratch_folder(keyed_df.sparkSession)

    def run_model(name: str, fold: int, data: TrainingSet, test_df: DataFrame) -> None:
        with _report_failures(on_failure, [name], fold):
            scored_df = _predict_encoded(
                name, _fit_predictor(data, learners[name]), test_df, [config.target]
            )
            results[fold, name] = materialize(
                with_columns(scored_df, fold=str(fold)), results_dir
            )

    def run_fold(fold: int) -> None:
        with short_lived(keyed_df.sparkSession), _report_failures(
            on_failure, list(learners), fold
        ):
            data = _build_training_set(
                keyed_df.filter(f"NOT ({fold_conditions[fold]})"), config
            )
            test_df = data.encoding.transform(keyed_df.filter(fold_conditions[fold]))
            run_concurrently(
                keyed_df.sparkSession,
                [partial(run_model, name, fold, data, test_df) for name in learners],
            )

    run_concurrently(
        keyed_df.sparkSession,
        [partial(run_fold, fold) for fold in fold_conditions],
        CONCURRENT_FOLDS,
    )
    if not results:
        raise ValidationError("Every model failed on every fold.")
    return union_by_name(results[key] for key in sorted(results))


def build_fold_conditions(num_folds: int, fold_col: str = "fold") -> dict[int, str]:
    """Build the `fold_conditions` for `cross_validate` from a column of one-based fold numbers."""
    return {fold: f"{fold_col} = {fold}" for fold in range(1, num_folds + 1)}


@contextmanager
def _report_failures(
    on_failure: Callable[[FoldFailure], None] | None, models: Sequence[str], fold: int
) -> Iterator[None]:
    """Report a validation or Spark error to `on_failure` once per model, or re-raise it if there is no callback."""
    try:
        yield
    except (ValidationError, PySparkException, Py4JJavaError) as error:
        if on_failure is None:
            raise
        for model in models:
            log.warning("%s failed on fold %d: %s", model, fold, error)
            on_failure(FoldFailure(model, fold, " ".join(str(error).splitlines()[:2])))


def _fit_predictor(data: TrainingSet, learner: Learner) -> Predictor:
    return Predictor(
        PipelineModel([data.encoding, *map(without_summary, learner(data))])
    )


def _predict_encoded(
    name: str,
    predictor: Predictor,
    encoded_df: DataFrame,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    return predictor.predict_encoded(encoded_df).select(
        *named_columns(model=literal(name)), *passthrough_cols, "score", "predicted"
    )


def _build_training_set(keyed_df: DataFrame, config: TrainingConfig) -> TrainingSet:
    original_counts = class_sizes(keyed_df, config.target) if config.is_class else {}
    class_counts = (
        oversampling.balanced_sizes(original_counts)
        if config.oversampling_neighbours
        else original_counts
    )
    num_rows = sum(class_counts.values()) if config.is_class else keyed_df.count()
    if not num_rows:
        raise ValidationError("There are no rows to learn from.")

    encoding = config.fit_encoding(keyed_df)
    num_features = len(encoding.input_names)
    train_df = encoding.transform(keyed_df).select(
        ROW_KEY, FEATURES, *named_columns(label=f"double({config.target})")
    )
    if class_counts != original_counts:
        train_df = train_df.unionByName(
            _generate_synthetic_rows(
                train_df, original_counts, num_features, config.oversampling_neighbours
            )
        )

    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    class_weights = {
        label: num_rows / (len(nonzero_counts) * count)
        for label, count in nonzero_counts.items()
    }
    train_df = with_columns(
        train_df, weight=map_values("label", class_weights) if class_weights else "1D"
    )
    train_df = _with_vector_size(
        repartition_by_key(train_df, num_rows, ROW_KEY), FEATURES, num_features
    )
    if config.is_class:
        train_df = train_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
    return TrainingSet(checkpoint(train_df), num_rows, encoding, original_counts)


def _generate_synthetic_rows(
    encoded_df: DataFrame,
    class_counts: Mapping[int, int],
    num_features: int,
    num_neighbours: int,
) -> DataFrame:
    """Generate synthetic encoded rows, reassembling their vectors so that they are stored sparsely like the originals."""
    arrays_df = encoded_df.withColumn("vector", vector_to_array(F.col(FEATURES))).drop(
        FEATURES
    )
    synthetic_df = oversampling.generate_synthetic_rows(
        arrays_df, "label", class_counts, num_neighbours
    )
    synthetic_df = _with_vector_size(
        synthetic_df.withColumn("vector", array_to_vector(F.col("vector"))),
        "vector",
        num_features,
    )
    return (
        VectorAssembler(inputCols=["vector"], outputCol=FEATURES)
        .transform(synthetic_df)
        .drop("vector")
    )


def _with_vector_size(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Set a vector column's size in its metadata so that Spark ML does not have to infer it from the data."""
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})
