"""Tests for a single training pass of the kernel SVM."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from stopclock.ml import kernel
from stopclock.ml.vectors import features_as_struct


def test_objective_derivatives_are_aggregated_without_shuffle(spark):
    features = np.random.default_rng(4).normal(size=(40, 3))
    rbf_kernel = kernel.RadialKernel(3, 0.5)
    sc = spark.sparkContext
    rows = [(Vectors.dense(row), float(row[0] > 0), 1.0) for row in features]
    df = sc.parallelize(rows, 3).toDF(["features", "label", "weight"])
    sc.setLocalProperty("spark.jobGroup.id", "kernel-pass")
    try:
        result = kernel._objective_derivatives(
            df.select(features_as_struct(), "label", "weight"),
            rbf_kernel,
            np.zeros(257),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result[0] == 40 and result[1] == pytest.approx(
        -2 * np.sign(features[:, 0]) @ rbf_kernel.waves(features)
    )
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("kernel-pass")
    ] == [1]
