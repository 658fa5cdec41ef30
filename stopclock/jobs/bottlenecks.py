"""Batch job that identifies network bottlenecks by clustering stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.ml import clustering
from stopclock.session import run_concurrently
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize


def cluster_stops(
    stop_features_df: DataFrame, stops_df: DataFrame, output: DataFolder
) -> DataFrame:
    """Cluster stops by severity and write the assignments, cluster summary and bottlenecks under `stop_clusters/`."""
    folder = output.subfolder("stop_clusters")
    clustered_df = materialize(clustering.severity_clusters(stop_features_df, stops_df))
    sort_keys = ["severity_rank", *map(F.desc, clustering.SEVERITY_ORDER), "stop_id"]
    clusters, *_ = run_concurrently(
        output.spark,
        [
            lambda: folder.publish(
                "clusters", clustering.cluster_summary(clustered_df)
            ).collect(),
            lambda: folder.write_csv("stops", clustered_df.orderBy(*sort_keys)),
            lambda: folder.write_csv(
                "bottleneck_stops", clustering.find_bottlenecks(clustered_df)
            ),
        ],
    )
    worst_cluster = next(
        (row.asDict() for row in clusters if row.severity_rank == 1), {}
    )
    folder.report(
        "summary",
        clusters=len(clusters),
        stops=sum(row.stops for row in clusters),
        worst_cluster_late_minutes=worst_cluster.get("mean_late_minutes"),
        worst_cluster_late_rate=worst_cluster.get("late_rate"),
    )
    return clustered_df
