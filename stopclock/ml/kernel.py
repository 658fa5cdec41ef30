"""A support vector machine (SVM) with an RBF kernel, which Spark ML does not provide.

An exact kernel SVM compares all pairs of rows. Random Fourier features (Rahimi and Recht, 2007) map each row
independently to a vector whose dot products approximate the kernel, reducing the problem to a linear SVM. With the
squared hinge loss, Newton's method converges in a few passes (Keerthi and DeCoste, 2005), each of which only sums a
small matrix over the rows.
"""

import logging
import math
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.ml.encoding import FEATURES
from stopclock.ml.vectors import to_feature_matrix, features_as_struct
from stopclock.operators.sampling import SEED

log = logging.getLogger(__name__)

MAX_PASSES = 40

# Maximum number of Gram matrices (about 0.5 MB each) merged at any one node of the tree reduction.
FAN_IN = 64

# Training stops once the next step's expected improvement is below this fraction of the objective.
TOLERANCE = 1e-3


class RadialKernel(NamedTuple):
    """The RBF kernel exp(-gamma |x - y|^2) in `width` dimensions, approximated with random Fourier features."""

    width: int
    gamma: float
    frequencies: int = 128
    seed: int = SEED

    def waves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Fourier features (a cosine and sine per frequency) and a final intercept column of ones."""
        # RandomState's stream is stable across NumPy versions, so a saved model needs only the seed.
        rng = np.random.RandomState(self.seed)
        projection = rng.normal(
            scale=np.sqrt(2 * self.gamma), size=(self.width, self.frequencies)
        )
        # Cast to float32 to drop the product's low-order bits, which can vary with a row's position in its batch.
        phases = np.clip(vectors @ projection, -1e30, 1e30).astype(np.float32)
        scale = 1 / np.sqrt(self.frequencies)
        return np.hstack(
            [scale * np.cos(phases), scale * np.sin(phases), np.ones((len(vectors), 1))]
        )


class KernelMachine(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted kernel SVM. Adds a signed `margin` column computed from `features`, positive for class 1."""

    fitted = Param(
        Params._dummy(), "fitted", "the kernel and the coefficients of its waves"
    )

    def __init__(
        self, kernel: RadialKernel | None = None, coefficients: tuple[float, ...] = ()
    ):
        super().__init__()
        self._set(fitted={"kernel": kernel, "coefficients": coefficients})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.getOrDefault(self.fitted)
        kernel = RadialKernel(*params["kernel"])
        coefficients = np.array(params["coefficients"])

        @F.arrow_udf("double")
        def compute_margin(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (
                    kernel.waves(to_feature_matrix(vectors, kernel.width))
                    * coefficients
                ).sum(axis=1)
            )

        return dataset.withColumn("margin", compute_margin(features_as_struct()))


def fit_kernel_machine(
    df: DataFrame, kernel: RadialKernel, max_passes: int = MAX_PASSES
) -> KernelMachine:
    """Fit an SVM to the 0/1 `label` by minimising squared hinge loss, weighted by `weight`, with L2 penalty (C = 1)."""
    train_df = df.select(features_as_struct(), "label", "weight")
    best_coefficients = np.zeros(2 * kernel.frequencies + 1)
    best_objective = np.inf
    candidate = best_coefficients
    for _ in range(max_passes):
        objective, gradient, hessian = _objective_derivatives(
            train_df, kernel, candidate
        )
        if objective > best_objective:
            candidate = (best_coefficients + candidate) / 2
            continue
        step = np.linalg.lstsq(hessian, gradient)[0]
        best_coefficients = candidate
        best_objective = objective
        candidate = candidate - step
        if gradient @ step / 2 <= TOLERANCE * max(objective, 1):
            break
    else:
        log.warning(
            "The support vector machine hasn't converged after %d passes; raise max_passes.",
            max_passes,
        )
    return KernelMachine(kernel, tuple(best_coefficients.tolist()))


def _objective_derivatives(
    df: DataFrame, kernel: RadialKernel, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the objective, gradient and Hessian in one pass over the data.

    Only rows that violate the margin contribute. All three are derived from the Gram matrix of those rows' Fourier
    features and residuals.
    """
    size = len(coefficients) + 1

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            fourier_features = kernel.waves(
                to_feature_matrix(batch[FEATURES], kernel.width)
            )
            signed_labels = 2 * batch["label"].to_numpy() - 1
            residuals = signed_labels - fourier_features @ coefficients
            terms = (
                np.column_stack([fourier_features, residuals])
                * np.sqrt(batch["weight"].to_numpy())[:, None]
            )
            active_terms = terms[signed_labels * residuals > 0]
            gram += active_terms.T @ active_terms
        yield pa.record_batch({"gram": [gram.tobytes()]})

    gram_rdd = df.mapInArrow(compute_partition_gram, "gram binary").rdd.map(
        lambda row: np.frombuffer(row.gram)
    )
    depth = math.ceil(math.log(max(2, gram_rdd.getNumPartitions()), FAN_IN))
    gram = gram_rdd.treeReduce(operator.add, depth).reshape(size, size)
    is_penalised = np.arange(len(coefficients)) < len(coefficients) - 1
    penalised = is_penalised * coefficients
    objective = gram[-1, -1] + penalised @ penalised / 2
    return (
        objective,
        penalised - 2 * gram[-1, :-1],
        np.diag(is_penalised) + 2 * gram[:-1, :-1],
    )
