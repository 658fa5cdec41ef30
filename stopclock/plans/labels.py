"""Join the delay label to the timetable, normalise it, report class balance and downsample the negative class."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopclock.errors import ValidationError
from stopclock.functions.clock import parse_iso_date
from stopclock.functions.numbers import ratio_or_zero
from stopclock.functions.sql import (
    with_columns,
    named_columns,
    explode_rows,
    quoted,
    record,
)
from stopclock.functions.text import strip_and_lower, map_values
from stopclock.operators import sampling
from stopclock.operators.grouping import value_shares
from stopclock.operators.joins import attach, require_columns
from stopclock.operators.profiling import numeric_columns
from stopclock.plans.timetable import VISIT_KEY
from stopclock.sources.scratch import materialize

log = logging.getLogger(__name__)

LABEL = "is_delayed"
IS_OBSERVED = "delay_minutes IS NOT NULL"

# Columns that identify a labelled timetable row for random splits and sampling.
ROW_ID_COLUMNS = (*VISIT_KEY, "stop_id")

# Maps lowercase raw label values to their class.
LABEL_MAPPING = {
    "true": 1,
    "yes": 1,
    "delayed": 1,
    "1": 1,
    "false": 0,
    "no": 0,
    "not delayed": 0,
    "0": 0,
}

# Downsampling keeps this many negative rows per positive (late) row, subject to the minimum.
NEGATIVES_PER_POSITIVE = 20
MIN_NEGATIVE_ROWS = 500

_DELAY_COLUMN_MAPPING = {
    "delay_minutes": "delay_minutes",
    LABEL: LABEL,
    "speed_mph": "speed_mph",
    "occupancy_label": "occupancy_label",
    "delay_vehicle_id": "vehicle_id",
    "current_status_name": "current_status_name",
    "delay_snapshot_ts": "snapshot_ts",
    "actual_delay_seconds": "actual_delay_seconds",
}


def with_labels(stop_times: DataFrame, delays: DataFrame) -> DataFrame:
    """Left join `delays` to the stop times on the visit key. Unobserved stop times are labelled as not late."""
    delay_columns = {
        name: source
        for name, source in _DELAY_COLUMN_MAPPING.items()
        if source in delays.columns
    }
    labelled = attach(
        stop_times,
        delays.select(*VISIT_KEY, *named_columns(**delay_columns)),
        VISIT_KEY,
    )
    return with_columns(labelled, **{LABEL: f"coalesce({LABEL}, 0)"})


def with_labels_by_trip(stop_times: DataFrame, delays: DataFrame) -> DataFrame:
    """Label wide rows for storage, like `with_labels`. `delays` must have all detail columns and one row per visit.

    Joining on `trip_id` co-locates each trip's rows, so repeated values compress well in the shuffle and output files.
    """
    by_sequence = f"map_from_entries(collect_list(struct(stop_sequence, {record(_DELAY_COLUMN_MAPPING)})))"
    trip_delays = (
        delays.dropna(subset=list(VISIT_KEY))
        .groupBy("trip_id")
        .agg(*named_columns(_visits=by_sequence))
    )
    joined = with_columns(
        attach(stop_times, trip_delays, ["trip_id"]),
        _visit="try_element_at(_visits, stop_sequence)",
    )
    return with_columns(
        joined.select(*stop_times.columns, "_visit.*"),
        **{LABEL: f"coalesce({LABEL}, 0)"},
    )


def update_labels(labelled: DataFrame, delays: DataFrame) -> DataFrame:
    """Overwrite the label and delay columns for the visits in `delays`, leaving other rows unchanged."""
    updates = delays.select(
        *VISIT_KEY, *named_columns(_new=record(_DELAY_COLUMN_MAPPING))
    )
    update_exprs = {
        name: f"if(_new IS NULL, {name}, _new.{name})" for name in _DELAY_COLUMN_MAPPING
    }
    return with_columns(attach(labelled, updates, VISIT_KEY), **update_exprs).select(
        *labelled.columns
    )


def coverage(labelled: DataFrame) -> DataFrame:
    """Return a single-row summary of the labelled timetable's observation coverage and date range."""
    observed_filter = f"FILTER (WHERE {IS_OBSERVED})"
    return with_columns(labelled, seen_on=parse_iso_date("delay_snapshot_ts")).agg(
        *named_columns(
            total_rows="count(*)",
            observed_rows="count(delay_minutes)",
            late_rows=f"count_if({LABEL} = 1)",
            coverage_pct=ratio_or_zero("100 * count(delay_minutes)", "count(*)"),
            late_pct=ratio_or_zero(
                f"100 * count_if({LABEL} = 1)", "count(delay_minutes)"
            ),
            total_trips="count(DISTINCT trip_id)",
            observed_trips=f"count(DISTINCT trip_id) {observed_filter}",
            observed_routes=f"count(DISTINCT coalesce(route_short_name, 'UNKNOWN')) {observed_filter}",
            observed_stops=f"count(DISTINCT stop_id) {observed_filter}",
            first_date=f"min(seen_on) {observed_filter}",
            last_date=f"max(seen_on) {observed_filter}",
        )
    )


def clean_label(rows: DataFrame, label_column: str = LABEL) -> DataFrame:
    """Set `is_delayed` to 0 or 1 from a string, boolean or numeric column, dropping rows with a null label.

    Raises an error if the column is missing or contains an unrecognised value.
    """
    require_columns(rows, [label_column], "The labelled table")
    raw_label = quoted(label_column)
    if label_column in numeric_columns(rows):
        label_expr = map_values(raw_label, {1: 1, 0: 0})
    else:
        label_expr = map_values(strip_and_lower(f"string({raw_label})"), LABEL_MAPPING)
    non_null_rows = rows.dropna(subset=[label_column])
    invalid_values = [
        row[0]
        for row in non_null_rows.select(raw_label)
        .distinct()
        .filter(f"{label_expr} IS NULL")
        .take(3)
    ]
    if invalid_values:
        raise ValidationError(
            f"Some labels mean neither late nor on time, such as {invalid_values}."
        )
    return with_columns(non_null_rows, **{LABEL: label_expr})


def label_value_report(rows: DataFrame, label_column: str) -> DataFrame:
    """Return each distinct value of `label_column` with its class, row count and share of non-null rows."""
    require_columns(rows, [label_column], "The labelled table")
    value_counts = materialize(
        value_shares(rows, [label_column]).withColumnRenamed("value", "raw_label")
    )
    return clean_label(value_counts, "raw_label").select(
        "raw_label", LABEL, "row_count", "share"
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute each class's row count, share, balanced weight and delay range, for all rows and for observed rows."""
    class_stats = labelled.groupBy(LABEL).agg(
        *named_columns(rows="count(*)", observed="count(delay_minutes)"),
        *named_columns(min_delay="min(delay_minutes)", max_delay="max(delay_minutes)"),
    )
    populations = [
        {"population": "'all'", "row_count": "rows"},
        {"population": "'observed'", "row_count": "observed"},
    ]
    non_empty_classes = class_stats.selectExpr("*", explode_rows(populations)).filter(
        "row_count > 0"
    )
    window_spec = "PARTITION BY population"
    metrics = named_columns(
        share=f"row_count / sum(row_count) OVER ({window_spec})",
        weight=f"sum(row_count) OVER ({window_spec}) / (row_count * count(*) OVER ({window_spec}))",
        is_majority=f"row_number() OVER ({window_spec} ORDER BY row_count DESC, {LABEL}) = 1",
    )
    return non_empty_classes.select(
        "population", LABEL, "row_count", *metrics, "min_delay", "max_delay"
    )


def downsample(
    labelled: DataFrame,
    seed: int = sampling.SEED,
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Return all positive (late) rows and an exact-size random sample of negative rows, with `row_key` added."""
    keyed = sampling.with_row_keys(labelled, identity)
    class_counts = sampling.class_sizes(keyed, LABEL)
    if not class_counts[1]:
        raise ValidationError("No row is late, so there is nothing to learn from.")
    num_negatives = min(
        class_counts[0],
        max(MIN_NEGATIVE_ROWS, NEGATIVES_PER_POSITIVE * class_counts[1]),
    )
    log.info(
        "Class counts before down-sampling: %s; after: %s.",
        class_counts,
        class_counts | {0: num_negatives},
    )
    return sampling.downsample_negatives(keyed, LABEL, num_negatives, seed)
