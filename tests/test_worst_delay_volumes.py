"""Tests for the data stored and shuffled per micro-batch of the streaming worst delays table."""

from stopclock.plans import delays
from stopclock.sources import schemas
from tests.support import create_dataframe, collect_sorted_rows


def test_prefilter_keeps_reported_trips_without_sort_merge_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    positions_df = create_dataframe(
        session,
        schemas.VEHICLE_POSITIONS.ddl,
        [{"trip_id": trip_id} for trip_id in ("3", "3", "8", None)],
    )
    filtered_df = delays.prefilter_reported_trips(
        session.range(50).selectExpr("string(id) AS trip_id"), positions_df
    )
    filtered_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [("3",), ("8",)]


def test_nullify_details_preserves_columns_required_for_delays(spark):
    required_fields = {
        "trip_id": "3",
        "current_stop_sequence": 2,
        "start_date": "20240501",
        "vehicle_timestamp": 99,
    }
    required_fields |= {"snapshot_id": 1, "vehicle_id": "v", "route_id": "r"}
    minimal_df, detailed_df = (
        create_dataframe(
            spark, schemas.VEHICLE_POSITIONS.ddl, [required_fields | extra_fields]
        )
        for extra_fields in ({}, {"latitude": 1.5})
    )
    assert collect_sorted_rows(
        delays.reports(delays.nullify_details(detailed_df))
    ) == collect_sorted_rows(delays.reports(minimal_df))
