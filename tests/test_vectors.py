"""Tests for converting Spark ML feature vectors to NumPy matrices."""

from pyspark.ml.linalg import Vectors

from stopclock.ml.vectors import to_feature_matrix, features_as_struct


def test_vectors_convert_losslessly_without_serializing_implicit_zeros(spark):
    vectors = [
        Vectors.sparse(3, [1], [2.0]),
        Vectors.dense(1, 0, -3),
        Vectors.sparse(3, {}),
        Vectors.dense(4, 5, 6),
    ]
    features_df = spark.sparkContext.parallelize(
        [(vector,) for vector in vectors], 1
    ).toDF(["features"])
    arrow_features = (
        features_df.select(features_as_struct()).toArrow()["features"].combine_chunks()
    )
    assert len(arrow_features.field("values").flatten()) == 7
    assert to_feature_matrix(arrow_features, 3).tolist() == [
        vector.toArray().tolist() for vector in vectors
    ]
    assert to_feature_matrix(arrow_features[1:3], 3).tolist() == [[1, 0, -3], [0, 0, 0]]
