"""End-to-end tests for the model jobs and queries: outputs, invariants and prediction quality on unseen data."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stopclock import cli
from stopclock.network import Network
from stopclock.queries import models, sql
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from tests.support import read_report, read_table, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def tables(spark, medium_dir, tmp_path_factory):
    """Create an output folder with the labelled timetable and modeling dataset that a rebuild would write."""
    network = Network(spark, medium_dir)
    output = DataFolder(spark, str(tmp_path_factory.mktemp("tables")))
    output.write_parquet(
        schemas.LABELLED_TIMETABLE.name, network.labelled_with_durations
    )
    output.store(schemas.MODELING_DATASET, network.modeling_dataset)
    return output


@pytest.fixture(scope="module")
def dataset(medium_dir):
    return run_reference_query(medium_dir, "modeling_dataset")


def run_reference_query(data_dir, name):
    columns, rows = run_sql(data_dir, sql.load_statement(name))
    return pd.DataFrame(rows, columns=columns)


def run(command, tables, *options):
    assert cli.main([command, "--output", tables.root, "--show", "0", *options]) == 0


def read_csv_output(folder, name):
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder.path(f"{name}.csv")).glob("part-*"))),
        ignore_index=True,
    )


def count_stop_visits(pdf):
    return Counter(zip(pdf.trip_id, pdf.stop_sequence))


def assert_good_clustering(points, clusters, tolerance):
    """Assert that at least 99% of points are assigned to their nearest centroid.

    Inertia must also exceed that of the best reference k-means run by no more than the relative `tolerance`.
    """
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()

    def squared_distances(centroids):
        return np.square(points[:, None] - centroids).sum(axis=2)

    def compute_centroids(assignments):
        return pd.DataFrame(points).groupby(assignments).mean().to_numpy()

    def compute_kmeans_inertia(seed):
        rng = np.random.default_rng(seed)
        centroids = points[seed : seed + 1]
        while len(centroids) < clusters.nunique():
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(50):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        return squared_distances(centroids).min(axis=1).sum()

    assignments = pd.factorize(clusters, sort=True)[0]
    distances = squared_distances(compute_centroids(assignments))
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert distances[np.arange(len(points)), assignments].sum() <= (
        1 + tolerance
    ) * min(map(compute_kmeans_inertia, range(10)))


def test_full_buses_have_higher_delay_risk_than_empty_buses(tables, medium_dir):
    run("train-classifier", tables, "--classifier", "logistic_regression")
    run("train-regressor", tables, "--regressor", "linear_regression")
    run("score-requests", tables, "--raw", medium_dir)
    predictions = pd.read_parquet(tables.path("scored_requests.parquet"))
    scored_requests = (
        read_table(medium_dir, "scoring_requests")
        .to_pandas()
        .merge(predictions, on="request_id")
    )
    risk_by_occupancy = scored_requests.groupby("occupancy_label").delay_risk.mean()
    assert risk_by_occupancy["FULL"] > risk_by_occupancy["EMPTY"]


def test_explanations_identify_speed_and_occupancy_as_important(spark, medium_dir):
    coefficients = (
        models.logistic_coefficients(spark, medium_dir).toPandas().set_index("feature")
    )
    assert (
        coefficients.coefficient["num__speed_mph"]
        < 0
        < coefficients.coefficient["cat__occupancy_label_FULL"]
    )
    assert coefficients.index[coefficients.place.isna()].tolist() == ["intercept"]

    top_features = (
        models.forest_feature_importance(spark, medium_dir)
        .toPandas()
        .query("place <= 10")
        .feature
    )
    assert (
        "num__speed_mph" in set(top_features)
        and top_features.str.startswith("cat__occupancy_label").any()
    )

    importances = (
        models.permutation_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature")
        .importance
    )
    assert (
        len(importances) == 12
        and importances["occupancy_label"] > importances["direction_id"]
    )


def test_clustering_job_sorts_stops_by_severity_rank(tables, medium_dir):
    run("cluster-stops", tables, "--raw", medium_dir)
    stops = read_csv_output(tables, "stop_clusters/stops")
    summary = read_report(tables, "stop_clusters/summary")
    assert stops.severity_rank.is_monotonic_increasing
    assert (summary["clusters"], summary["stops"]) == (3, len(stops))
