"""Changes in delay on route segments between consecutive stops."""

from pyspark.sql import DataFrame

from stopclock.functions.sql import with_columns, named_columns
from stopclock.operators.joins import attach
from stopclock.operators.ranking import exact_medians, with_rank
from stopclock.plans.timetable import VISIT_KEY, Timetable
from stopclock.sources.scratch import materialize

SEGMENT_KEY = ("route_id", "from_stop_id", "to_stop_id")


def segment_traversals(
    service_day_delays: DataFrame, timetable: Timetable
) -> DataFrame:
    """Return one row per segment traversal observed at both stops, with the change in delay.

    Each partition of either window holds one trip's stop sequences, so it has at most 65,536 rows.
    """
    visit_keys = timetable.calls.select(*VISIT_KEY).dropna().distinct()
    next_stops = with_columns(
        visit_keys,
        next_sequence="lead(stop_sequence) OVER (PARTITION BY trip_id ORDER BY stop_sequence)",
    )
    visit_struct = "struct(stop_sequence, stop_id, delay_seconds, is_delayed)"
    observed = with_columns(
        attach(service_day_delays, next_stops, VISIT_KEY),
        later=f"lead({visit_struct}) OVER (PARTITION BY trip_id, service_date ORDER BY stop_sequence)",
    )
    segment_cols = named_columns(
        from_stop_id="stop_id",
        to_stop_id="later.stop_id",
        gain_sec="try_subtract(later.delay_seconds, delay_seconds)",
        turned_late="is_delayed < later.is_delayed",
    )
    traversals = observed.filter("later.stop_sequence = next_sequence").select(
        "route_id", *segment_cols
    )
    return traversals.dropna(subset=["from_stop_id", "to_stop_id"])


def delay_growth(service_day_delays: DataFrame, timetable: Timetable) -> DataFrame:
    """Aggregate delay changes per segment. `place` ranks the segments of each route by total added delay."""
    traversals = materialize(segment_traversals(service_day_delays, timetable))
    totals = traversals.groupBy(*SEGMENT_KEY).agg(
        *named_columns(passages="count(*)", turned_late="count_if(turned_late)"),
        *named_columns(
            total_gain_sec="try_sum(gain_sec)", mean_gain_sec="avg(gain_sec)"
        ),
    )
    medians = exact_medians(traversals, SEGMENT_KEY, ["gain_sec"]).withColumnRenamed(
        "gain_sec", "median_gain_sec"
    )
    return with_rank(
        totals.join(medians, list(SEGMENT_KEY)),
        ["total_gain_sec"],
        SEGMENT_KEY[1:],
        ["route_id"],
    )
