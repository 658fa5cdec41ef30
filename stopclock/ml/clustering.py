"""K-means clustering of stops by delay severity and into delay hotspots."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from stopclock.functions.lateness import mean_minutes
from stopclock.functions.numbers import nan_to_null
from stopclock.functions.sql import with_columns, named_columns
from stopclock.ml.encoding import FEATURES, fit_scaling
from stopclock.ml.layout import repartition_by_key
from stopclock.operators.ranking import top_n, with_rank
from stopclock.operators.sampling import SEED
from stopclock.session import run_concurrently
from stopclock.sources.scratch import checkpoint, materialize

KMEANS_STARTS = 10
SEVERITY_CLASSES = 3
HOTSPOT_AREAS = 8

SEVERITY_FEATURES = (
    "mean_late_minutes",
    "max_late_minutes",
    "late_rate",
    "observations",
)
HOTSPOT_FEATURES = ("stop_lat", "stop_lon", "mean_delay", "trips_per_day")

# Sort keys for ranking stops and clusters, in priority order. Higher values are more severe.
SEVERITY_ORDER = ("mean_late_minutes", "late_rate", "max_late_minutes")


def with_clusters(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    num_clusters: int,
    seed: int = SEED,
) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of several k-means runs on the standardised features.

    `key` must be unique. Too few distinct points yield fewer than `num_clusters` clusters. The result is materialized.
    """
    df = materialize(df)
    row_count = df.count()
    if not row_count:
        return with_columns(df, cluster_id="0")
    scaled_df = checkpoint(
        repartition_by_key(fit_scaling(df, feature_cols).transform(df), row_count, key)
    )
    estimators = [
        KMeans(k=num_clusters, maxIter=300, seed=seed + n, predictionCol="cluster_id")
        for n in range(KMEANS_STARTS)
    ]
    models = run_concurrently(
        df.sparkSession, [partial(estimator.fit, scaled_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(scaled_df).drop(FEATURES))


def severity_clusters(stop_features_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return each stop's delay features, cluster, cluster `severity_rank` (1 is worst), name and location."""
    clustered_df = with_clusters(
        stop_features_df, "stop_id", SEVERITY_FEATURES, SEVERITY_CLASSES
    )
    ranks_df = cluster_summary(clustered_df).select("cluster_id", "severity_rank")
    ranked_df = _with_cluster_columns(clustered_df, ranks_df).select(
        *clustered_df.columns, "severity_rank"
    )
    locations_df = with_columns(
        stops_df, stop_lat=nan_to_null("stop_lat"), stop_lon=nan_to_null("stop_lon")
    )
    return ranked_df.join(locations_df, "stop_id", "left")


def cluster_summary(clustered_df: DataFrame) -> DataFrame:
    """Return the stop count, feature means and `severity_rank` of each severity cluster."""
    means_df = clustered_df.groupBy("cluster_id").agg(
        *named_columns(
            stops="count(*)", **{name: f"avg({name})" for name in SEVERITY_FEATURES}
        )
    )
    return with_rank(means_df, SEVERITY_ORDER, ["cluster_id"]).withColumnRenamed(
        "place", "severity_rank"
    )


def find_bottlenecks(clustered_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the worst stops in the most severe of the `severity_clusters`, with that cluster's size and averages."""
    worst_stops_df = top_n(
        clustered_df.filter("severity_rank = 1"), limit, SEVERITY_ORDER, ["stop_id"]
    )
    stat_cols = named_columns(
        cluster_stops="stops",
        cluster_late_minutes="mean_late_minutes",
        cluster_late_rate="late_rate",
    )
    stats_df = cluster_summary(clustered_df).select("cluster_id", *stat_cols)
    return _with_cluster_columns(worst_stops_df, stats_df).select(
        "place",
        "stop_id",
        *named_columns(label="coalesce(stop_name, stop_id)"),
        *SEVERITY_FEATURES,
        *stats_df.columns[1:],
    )


def find_hotspots(
    daily_delays_df: DataFrame, trips_per_day_df: DataFrame, stops_df: DataFrame
) -> DataFrame:
    """Cluster observed stops with finite coordinates into areas. `hotspot_rank` 1 has the highest mean delay."""
    locations_df = stops_df.filter(
        "abs(stop_lat) < double('inf') AND abs(stop_lon) < double('inf')"
    )
    delays_df = daily_delays_df.groupBy("stop_id").agg(
        *named_columns(mean_delay=mean_minutes())
    )
    features_df = (
        delays_df.join(trips_per_day_df, "stop_id")
        .join(locations_df, "stop_id")
        .select("stop_id", *HOTSPOT_FEATURES)
    )
    clustered_df = with_clusters(
        features_df, "stop_id", HOTSPOT_FEATURES, HOTSPOT_AREAS
    )
    areas_df = clustered_df.groupBy("cluster_id").agg(
        *named_columns(area_delay="avg(mean_delay)")
    )
    ranks_df = with_rank(areas_df, ["area_delay"], ["cluster_id"])
    return _with_cluster_columns(clustered_df, ranks_df).select(
        *features_df.columns, *named_columns(hotspot_rank="place")
    )


def _with_cluster_columns(df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Join `clusters_df` on `cluster_id`. It has one row per cluster, so it is always small enough to broadcast."""
    return df.join(clusters_df.hint("broadcast"), "cluster_id")
