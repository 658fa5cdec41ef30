"""Delay calculations that compare position reports with the timetable.

There are two metrics. The *clock* delay compares times of day at a fixed summer-time offset. Labels and models are built
on it, and it is known to be off by an hour in winter and by a day after midnight. The *service-day* delay compares
absolute timestamps and is correct in both cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopclock.functions import clock
from stopclock.functions.lateness import to_hundredths, is_late, to_minutes
from stopclock.functions.numbers import nan_to_null
from stopclock.functions.sql import with_columns, named_columns, nulls_last
from stopclock.functions.text import normalize_trip_id
from stopclock.operators.joins import KEY_HASH, attach, with_key_hash
from stopclock.operators.ranking import first_per_key
from stopclock.plans.timetable import VISIT_KEY, Timetable

SERVICE_DAY_KEY = ("service_date", *VISIT_KEY)
_HASHED_VISIT_KEY = [KEY_HASH, *VISIT_KEY]

# Far more buckets than concurrently active trips, but still only a few megabytes to broadcast.
TRIP_BUCKETS = 2**18

# Number of reports to probe for a match before joining all of them. Small enough to broadcast.
MATCH_PROBE_ROWS = 1000

# Columns taken from a visit's worst report: LABEL_DETAILS for the labelled timetable, ALL_DETAILS for the stored delays.
LABEL_DETAILS = ("snapshot_ts", "current_status_name", "occupancy_label", "speed_mph")
ALL_DETAILS = (*LABEL_DETAILS, "latitude", "longitude")

# When reports tie on absolute delay, the first one in this sort order is kept.
_REPORT_KEY = ("snapshot_id", "vehicle_id", "vehicle_timestamp")
_TIE_BREAKERS = (
    "snapshot_id",
    nulls_last("vehicle_id"),
    nulls_last("vehicle_timestamp"),
)


def reports(positions: DataFrame) -> DataFrame:
    """Normalize position reports to the timetable's join keys, replace NaN with null and rename the route to `reported_route`."""
    return positions.select(
        *named_columns(
            trip_id=normalize_trip_id("trip_id"), stop_sequence="current_stop_sequence"
        ),
        *named_columns(
            reported_route="route_id", stated_date=clock.compact_date("start_date")
        ),
        *(
            "snapshot_id",
            "snapshot_ts",
            "vehicle_id",
            "vehicle_timestamp",
            "current_status_name",
            "occupancy_label",
        ),
        *named_columns(
            **{
                name: nan_to_null(name)
                for name in ("latitude", "longitude", "speed_mph")
            }
        ),
    )


def scheduled_visits(timetable: Timetable) -> DataFrame:
    """Return the visits that reports can match: one row per bus trip and stop sequence, with the trip's columns."""
    return timetable.join_trips(timetable.visits())


def nullify_details(positions: DataFrame) -> DataFrame:
    """Keep the columns needed to identify a report and compute its delay, and set all detail columns to null."""
    required_cols = (
        "trip_id",
        "current_stop_sequence",
        "route_id",
        "start_date",
        *_REPORT_KEY,
    )
    return positions.select(
        *required_cols,
        *named_columns(**{name: f"if(false, {name}, NULL)" for name in ALL_DETAILS}),
    )


def prefilter_reported_trips(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter `rows` to the trips in `positions` ahead of a join. Hash collisions may let a few other trips through.

    Trip IDs are hashed into a bounded number of buckets that can be broadcast, so `rows` is never shuffled.
    """
    bucket = f"pmod(xxhash64(trip_id), {TRIP_BUCKETS})"
    reported_buckets = (
        reports(positions).select(*named_columns(_bucket=bucket)).distinct()
    )
    return (
        with_columns(rows, _bucket=bucket)
        .join(reported_buckets.hint("broadcast"), "_bucket", "left_semi")
        .drop("_bucket")
    )


def match_reports(positions: DataFrame, visits: DataFrame) -> DataFrame:
    """Inner join reports to `scheduled_visits`. Also supports streaming DataFrames."""
    return attach(reports(positions), visits, VISIT_KEY, "inner")


def has_match(positions: DataFrame, timetable: Timetable) -> bool:
    """Return whether any report matches a stop time in the timetable.

    A cheap probe with the first few reports almost always finds a match. Otherwise, this falls back to joining all reports.
    """
    keys_df = reports(positions).select(*VISIT_KEY).dropna()
    probe_df = keys_df.coalesce(1).limit(MATCH_PROBE_ROWS).hint("broadcast")
    stop_times_df = timetable.calls.select(*VISIT_KEY)
    return any(
        attach(stop_times_df, df, VISIT_KEY, "left_semi").take(1)
        for df in (probe_df, keys_df.distinct())
    )


def with_clock_delay(matched: DataFrame) -> DataFrame:
    """Add the clock delay. If either time is missing, the delay is null and the report is not flagged as late."""
    df = with_columns(
        matched, vehicle_ts_sod=clock.summer_second_of_day("vehicle_timestamp")
    )
    return _with_lateness(
        with_columns(df, actual_delay_seconds="vehicle_ts_sod - arrival_sec"),
        "actual_delay_seconds",
    )


def with_service_day_delay(
    matched: DataFrame, timezone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Add the service date and the service-day delay. The delay is null if either time is missing.

    The service date comes from the report, falling back to the date that puts the scheduled time closest to the report.
    """
    nearest_date = clock.local_date(
        f"try_add(vehicle_timestamp, {clock.HALF_DAY_SECONDS} - arrival_sec)", timezone
    )
    dated_df = with_columns(
        matched, service_date=f"coalesce(stated_date, {nearest_date})"
    )
    scheduled_df = with_columns(
        dated_df,
        scheduled_timestamp=f"{clock.service_day_start('service_date', timezone)} + arrival_sec",
    )
    delays = with_columns(
        scheduled_df,
        delay_seconds="try_subtract(vehicle_timestamp, scheduled_timestamp)",
    )
    return _with_lateness(delays, "delay_seconds")


def keep_worst_delay(
    delays: DataFrame, keys: Sequence[str], seconds_col: str
) -> DataFrame:
    """Keep the row with the largest absolute delay in `seconds_col` for each key. Null delays sort last."""
    tie_breakers = (
        "snapshot_id",
        "vehicle_id NULLS LAST",
        "vehicle_timestamp NULLS LAST",
    )
    return first_per_key(
        delays, keys, [f"{_abs_delay_sort_key(seconds_col)} NULLS LAST", *tie_breakers]
    )


def worst_delay_per_visit(clock_delays: DataFrame) -> DataFrame:
    """Keep the row with the largest absolute clock delay for each trip and stop sequence."""
    return keep_worst_delay(clock_delays, VISIT_KEY, "actual_delay_seconds")


def worst_clock_delays(
    positions: DataFrame, timetable: Timetable, details: Sequence[str] = ALL_DETAILS
) -> DataFrame:
    """Return the worst report and its `details` for each reported visit, including visits of non-bus trips.

    For any scheduled time, the worst report is the earliest or latest by time of day. Reports are pre-aggregated to
    those before the shuffle, so the join is one-to-one regardless of how often a visit was reported.
    """
    reports_df = with_columns(
        reports(positions),
        sod=clock.summer_second_of_day("vehicle_timestamp"),
        report=_report_struct(details),
    )
    candidate_aggs = named_columns(
        earliest="min(struct(sod, report)) FILTER (WHERE sod IS NOT NULL)",
        latest="min(struct(-sod AS minus_sod, report)) FILTER (WHERE sod IS NOT NULL)",
        without_delay="min(report)",
    )
    candidates_df = (
        with_key_hash(reports_df, VISIT_KEY)
        .groupBy(*_HASHED_VISIT_KEY)
        .agg(*candidate_aggs)
    )
    worst_expr = f"""least(
        struct({_abs_delay_sort_key("earliest.sod - arrival_sec")} AS rank, earliest.report AS report),
        struct({_abs_delay_sort_key("latest.minus_sod + arrival_sec")} AS rank, latest.report AS report))"""
    visits = timetable.visits()
    # Both sides are co-partitioned after aggregation, so the sort-merge join needs no extra shuffle.
    worst_df = with_columns(
        visits.join(candidates_df.hint("merge"), _HASHED_VISIT_KEY),
        report=f"if(arrival_sec IS NULL OR earliest IS NULL, without_delay, {worst_expr}.report)",
    )
    report_cols = [f"report.{name}" for name in (*_REPORT_KEY, *details)]
    return with_clock_delay(
        worst_df.select(*visits.columns, *report_cols).drop(KEY_HASH)
    )


def stop_delays(
    positions: DataFrame, timetable: Timetable, details: Sequence[str] = ALL_DETAILS
) -> DataFrame:
    """Return the worst clock delay for each bus trip and stop sequence across all days, with its route."""
    return timetable.join_trips(
        worst_clock_delays(positions, timetable, details),
        "route_id",
        "route_short_name",
    )


def worst_service_day_delays(
    positions: DataFrame,
    visits: DataFrame,
    details: Sequence[str] = (),
    timezone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Return the worst report and its `details` for each service day and reported visit in `Timetable.visits`.

    Among reports with the same stated date, only the earliest and latest can be the worst. Reports without a date are
    deduplicated to one per second. Only these candidates are shuffled and joined.
    """
    reports_df = with_columns(
        reports(positions).filter("vehicle_timestamp IS NOT NULL"),
        report=_report_struct(details),
        undated_at="if(stated_date IS NULL, vehicle_timestamp, NULL)",
    )
    # Bitwise NOT reverses the sort order like negation, but can't overflow.
    aggs = named_columns(
        earliest="min(struct(vehicle_timestamp, report))",
        latest="min(struct(~vehicle_timestamp, report))",
    )
    min_max_df = (
        with_key_hash(reports_df, VISIT_KEY)
        .groupBy(*_HASHED_VISIT_KEY, "stated_date", "undated_at")
        .agg(*aggs)
    )
    candidates_expr = "if(earliest.report = latest.report, array(earliest.report), array(earliest.report, latest.report))"
    candidates_df = min_max_df.select(
        *_HASHED_VISIT_KEY,
        "stated_date",
        *named_columns(report=f"explode({candidates_expr})"),
    )
    matched = with_columns(
        candidates_df, vehicle_timestamp="report.vehicle_timestamp"
    ).join(visits, _HASHED_VISIT_KEY)

    schedule_cols = [
        name for name in visits.columns if name not in _HASHED_VISIT_KEY
    ] + ["scheduled_timestamp"]
    worst_aggs = named_columns(
        worst=f"min(struct({nulls_last(_abs_delay_sort_key('delay_seconds'))}, report, delay_seconds))",
        **{name: f"first({name})" for name in schedule_cols},
    )
    report_cols = [f"worst.report.{name}" for name in (*_REPORT_KEY, *details)]
    worst_df = (
        with_service_day_delay(matched, timezone)
        .groupBy(KEY_HASH, *SERVICE_DAY_KEY)
        .agg(*worst_aggs)
        .select(*SERVICE_DAY_KEY, *schedule_cols, *report_cols, "worst.delay_seconds")
    )
    return _with_lateness(worst_df.filter("delay_seconds IS NOT NULL"), "delay_seconds")


def service_day_delays(
    positions: DataFrame,
    timetable: Timetable,
    details: Sequence[str] = (),
    timezone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Return the worst service-day delay for each day, bus trip and stop sequence, with the trip's columns."""
    return timetable.join_trips(
        worst_service_day_delays(positions, timetable.visits(), details, timezone)
    )


def snapshot_tallies(positions: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute partial aggregates of each snapshot's reports, which `add_snapshot_tallies` can merge."""
    visit_lookup = visits.select(
        *VISIT_KEY, "arrival_sec", *named_columns(is_matched="true")
    )
    aggs = named_columns(
        total_rows="count(*)",
        dropped="count_if(trip_id IS NULL OR stop_sequence IS NULL)",
        matched="count(is_matched)",
        delayed="count_if(is_delayed = 1)",
        measured="count(delay_minutes)",
        delay_hundredths=f"sum({to_hundredths('delay_minutes')})",
        max_delay="max(delay_minutes)",
        first_report="min(vehicle_timestamp) FILTER (WHERE is_matched)",
    )
    return (
        with_clock_delay(attach(reports(positions), visit_lookup, VISIT_KEY))
        .groupBy("snapshot_id")
        .agg(*aggs)
    )


def add_snapshot_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per snapshot."""
    sum_cols = (
        "total_rows",
        "dropped",
        "matched",
        "delayed",
        "measured",
        "delay_hundredths",
    )
    return tallies.groupBy("snapshot_id").agg(
        *named_columns(**{name: f"sum({name})" for name in sum_cols}),
        *named_columns(max_delay="max(max_delay)", first_report="min(first_report)"),
    )


def snapshot_report(tallies: DataFrame) -> DataFrame:
    """Summarize each snapshot: dropped, matched and late counts, clock delays, and the time of the first matched report."""
    return tallies.select(
        *("snapshot_id", "total_rows", "dropped", "matched", "delayed"),
        *named_columns(
            late_pct="try_divide(100 * delayed, matched)",
            avg_delay="try_divide(delay_hundredths, measured) / 100",
        ),
        "max_delay",
        *named_columns(first_report_local=clock.format_summer_time("first_report")),
    )


def audit_matches(positions: DataFrame, timetable: Timetable) -> DataFrame:
    """Count reports by reported route and outcome: either usable or the first reason a delay can't be computed."""
    group_cols = named_columns(
        route_id="coalesce(reported_route, 'UNKNOWN')",
        has_time="vehicle_timestamp IS NOT NULL",
    )
    counts_df = reports(positions).groupBy(*VISIT_KEY, *group_cols).count()
    visits = timetable.visits().select(
        *VISIT_KEY, *named_columns(has_schedule="arrival_sec IS NOT NULL")
    )
    trips = timetable.per_trip().select("trip_id", *named_columns(is_known="true"))
    outcome_expr = """CASE
        WHEN trip_id IS NULL THEN 'no_trip'
        WHEN stop_sequence IS NULL THEN 'no_sequence'
        WHEN is_known IS NULL THEN 'unknown_trip'
        WHEN has_schedule IS NULL THEN 'unknown_sequence'
        WHEN NOT has_time THEN 'no_timestamp'
        WHEN NOT has_schedule THEN 'no_scheduled_time'
        ELSE 'usable' END"""
    outcomes_df = (
        attach(attach(counts_df, visits, VISIT_KEY), trips, ["trip_id"])
        .groupBy("route_id", *named_columns(outcome=outcome_expr))
        .agg(*named_columns(reports="sum(count)"))
    )
    return with_columns(
        outcomes_df, share="reports / sum(reports) OVER (PARTITION BY route_id)"
    )


def summarize_clock_errors(matched: DataFrame) -> DataFrame:
    """Count incorrect clock delays and lateness labels per service day in the output of `match_reports`."""
    clock_delays = with_columns(
        with_clock_delay(matched), clock_says_late="is_delayed = 1"
    )
    comparison_df = with_service_day_delay(clock_delays).filter(
        "delay_seconds IS NOT NULL"
    )
    return comparison_df.groupBy("service_date").agg(
        *named_columns(
            reports="count(*)",
            wrong_delays="count_if(actual_delay_seconds != delay_seconds)",
            wrongly_late="count_if(clock_says_late AND is_delayed = 0)",
            wrongly_not_late="count_if(NOT clock_says_late AND is_delayed = 1)",
        )
    )


def _report_struct(details: Sequence[str]) -> str:
    """Build a SQL expression that packs a report into a struct that sorts in tie-breaking order."""
    return f"struct({', '.join([*_TIE_BREAKERS, *details])})"


def _with_lateness(rows: DataFrame, seconds_col: str) -> DataFrame:
    return with_columns(
        with_columns(rows, delay_minutes=to_minutes(seconds_col)),
        is_delayed=f"int({is_late()})",
    )


def _abs_delay_sort_key(seconds_expr: str) -> str:
    """Build an ascending sort key that puts the largest absolute delay first."""
    return f"if({seconds_expr} < 0, {seconds_expr}, -({seconds_expr}))"
