"""Tests for the shuffle volume of the streaming distinct reports table."""

from stopclock.streaming import upserts
from tests.support import assert_rows_equal, create_dataframe


def test_deduplication_prunes_rows_before_shuffle_without_aggregating(spark, capsys):
    ddl = "vehicle_id string, vehicle_timestamp bigint, snapshot_id bigint, trip_id string, current_stop_sequence int"
    expected_rows = [("v", 1, 1, "b", 4), ("v", 2, 5, None, None)]
    duplicate_rows = [
        ("v", 1, 2, "a", 1),
        ("v", 1, 1, None, 1),
        ("v", 1, 1, "b", None),
        ("v", 1, 1, "b", 5),
        *expected_rows,
    ]
    deduplicated_df = upserts.DISTINCT_REPORTS.combine(
        create_dataframe(spark, ddl, duplicate_rows + expected_rows)
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.index("Exchange") < plan.rindex(
        "WindowGroupLimit"
    )
    assert_rows_equal(deduplicated_df, expected_rows)
