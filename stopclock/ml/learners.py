"""Model learners. Each one is a function that takes a training set and returns fitted Spark ML stages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from stopclock.ml.boosting import boost
from stopclock.ml.encoding import FeatureEncoding
from stopclock.ml.forests import grow_forest
from stopclock.ml.kernel import RadialKernel, fit_kernel_machine

# Training a forest takes one full pass over the data per tree level, so depth must be capped. Regression trees
# evaluate every feature at every split, so each level costs more but fewer levels are needed.
FOREST_DEPTH = 16
REGRESSION_FOREST_DEPTH = 10
MAX_FOREST_DEPTH = 30
MIN_LEAF_ROWS = 2

# A full one-hot encoding is collinear with the intercept. This tiny L2 penalty makes the solution unique.
TIE_BREAKING_PENALTY = 1e-7


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with `row_key`, `features`, `label` and `weight` columns. The weights sum to `size`."""

    rows: DataFrame
    size: int
    encoding: FeatureEncoding
    class_sizes: Mapping[int, int]
    """Row count per class before oversampling; empty for regression."""


Learner = Callable[[TrainingSet], list[Transformer]]


def majority_class(data: TrainingSet) -> list[Transformer]:
    """Build a baseline that always predicts the majority class, or class 0 on a tie."""
    majority_label = int(data.class_sizes[1] > data.class_sizes[0])
    return [
        SQLTransformer(
            statement=f"SELECT *, {majority_label}D AS prediction FROM __THIS__"
        )
    ]


def logistic_regression(data: TrainingSet) -> list[Transformer]:
    """Fit a weighted logistic regression with L2 regularization (C = 1)."""
    # Spark divides the loss by the sum of the weights, so scale the penalty to match.
    reg_params = {"regParam": 1 / data.size, "standardization": False}
    # Clear the label metadata: if it declares two classes, Spark mistakes all-0 labels for all-1 labels.
    train_df = data.rows.withMetadata("label", {})
    return [
        LogisticRegression(
            maxIter=1000, tol=1e-4, weightCol="weight", **reg_params
        ).fit(train_df)
    ]


def kernel_svm(data: TrainingSet) -> list[Transformer]:
    """Fit a support vector machine (C = 1) with an approximate RBF kernel."""
    return [
        fit_kernel_machine(
            data.rows,
            RadialKernel(len(data.encoding.input_names), _kernel_gamma(data.encoding)),
        )
    ]


def random_forest(
    trees: int, depth: int = FOREST_DEPTH, min_leaf_rows: int = MIN_LEAF_ROWS
) -> Learner:
    """Return a learner for a random forest classifier that considers sqrt(num_features) features per split."""

    def fit(data: TrainingSet) -> list[Transformer]:
        return [
            grow_forest(
                data.rows,
                data.size,
                len(data.encoding.input_names),
                True,
                trees,
                depth,
                min_leaf_rows,
            )
        ]

    return fit


def gradient_boosting(data: TrainingSet) -> list[Transformer]:
    """Fit 100 gradient-boosted trees of depth 3."""
    return [
        boost(
            data.rows,
            data.size,
            len(data.encoding.input_names),
            trees=100,
            depth=3,
            rate=0.1,
        )
    ]


def linear_regression(data: TrainingSet) -> list[Transformer]:
    """Fit a least-squares linear regression with an intercept."""
    return [LinearRegression(regParam=TIE_BREAKING_PENALTY).fit(data.rows)]


def regression_forest(trees: int, depth: int = REGRESSION_FOREST_DEPTH) -> Learner:
    """Return a learner for a random forest regressor that considers all features at each split."""

    def fit(data: TrainingSet) -> list[Transformer]:
        return [
            grow_forest(
                data.rows,
                data.size,
                len(data.encoding.input_names),
                False,
                trees,
                depth,
                MIN_LEAF_ROWS,
            )
        ]

    return fit


def _kernel_gamma(encoding: FeatureEncoding) -> float:
    """Return 1 / (num_features * variance of all encoded values), derived from the encoding without a data scan."""
    num_non_constant = sum(feature.deviation > 0 for feature in encoding.numbers)
    num_one_hot = sum(feature.width > 0 for feature in encoding.categories)
    return 1 / (
        num_non_constant + num_one_hot - num_one_hot**2 / len(encoding.input_names) or 1
    )
