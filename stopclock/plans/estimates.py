"""Approximate distinct counts over the full position archive, using mergeable fixed-size Theta sketches."""

from pyspark.sql import DataFrame

from stopclock.functions.clock import local_date
from stopclock.functions.sql import with_columns, named_columns
from stopclock.functions.text import normalize_trip_id

# A Theta sketch retains the 2^14 smallest hashes: it is exact up to that cardinality, with about 0.8% error above it.
SKETCH_BITS = 14


def fleet_counts(positions: DataFrame) -> DataFrame:
    """Estimate distinct vehicle, trip, route and stop counts per local date and across 'ALL' dates."""
    id_exprs = {
        "vehicles": "vehicle_id",
        "trips": normalize_trip_id("trip_id"),
        "routes": "route_id",
        "stops": "stop_id",
    }
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    sketch_aggs = {
        name: f"theta_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {SKETCH_BITS})"
        for name, expr in id_exprs.items()
    }
    daily = positions.groupBy(*named_columns(period=local_date("feed_ts"))).agg(
        *named_columns(reports="count(*)", **sketch_aggs)
    )
    daily = with_columns(daily, period="string(period)")
    union_aggs = {name: f"theta_union_agg({name}, {SKETCH_BITS})" for name in id_exprs}
    overall = daily.agg(
        *named_columns(
            period="'ALL'", reports="coalesce(sum(reports), 0)", **union_aggs
        )
    )
    estimates = named_columns(
        **{name: f"theta_sketch_estimate({name})" for name in id_exprs}
    )
    return daily.unionByName(overall).select("period", "reports", *estimates)
