"""Convert feature vectors to NumPy. Sparse vectors leave the JVM in sparse form, so their zeros are not transferred."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stopclock.ml.encoding import FEATURES
from stopclock.operators.cells import MAX_COORDINATE


def features_as_struct() -> Column:
    """Unwrap the `features` column into a struct with `values` and, for sparse vectors, `indices`."""
    return F.unwrap_udt(F.col(FEATURES)).alias(FEATURES)


def to_feature_matrix(vectors: pa.StructArray, num_features: int) -> np.ndarray:
    """Convert a batch of `features_as_struct` values to a dense matrix with one row per vector."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_indices = pc.list_parent_indices(values).to_numpy()
    is_sparse_row = indices.is_valid().to_numpy(zero_copy_only=False)
    flat_values = np.clip(values.flatten().to_numpy(), -MAX_COORDINATE, MAX_COORDINATE)
    matrix = np.zeros((len(vectors), num_features))
    is_sparse_entry = is_sparse_row[row_indices]
    matrix[row_indices[is_sparse_entry], indices.flatten().to_numpy()] = flat_values[
        is_sparse_entry
    ]
    matrix[~is_sparse_row] = flat_values[~is_sparse_entry].reshape(-1, num_features)
    return matrix


def bin_features(
    vectors: pa.StructArray, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Convert a batch of `features_as_struct` values to bin indices with shape (features, rows).

    A value's bin index is the number of its feature's `bin_edges` that are strictly below it.
    """
    matrix = to_feature_matrix(vectors, len(bin_edges))
    bin_indices = (
        matrix > [edges[0] if len(edges) else np.inf for edges in bin_edges]
    ).T.astype(np.uint8, order="C")
    for index, edges in enumerate(bin_edges):
        if len(edges) > 1:
            bin_indices[index] = np.searchsorted(edges, matrix[:, index])
    return bin_indices
