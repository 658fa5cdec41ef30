"""Tests that approximate quantiles and distinct counts stay within their documented error bounds."""

import numpy as np
import pytest

from stopclock.plans import estimates
from stopclock.queries import punctuality, quality, sql
from tests.support import assert_matches_sql, collect_sorted_rows


def test_small_fleet_counts_are_exact(spark, awkward_dir):
    counts = quality.approx_daily_fleet_counts(spark, awkward_dir)
    assert_matches_sql(counts, awkward_dir, sql.load_statement("fleet_counts"))


def test_large_fleet_counts_are_within_tolerance_and_ignore_duplicates(spark):
    columns = (
        "0L AS feed_ts",
        "string(id) AS vehicle_id",
        "string(id % 30000) AS trip_id",
        "'r' AS route_id",
    )
    positions = spark.range(200_000, numPartitions=1).selectExpr(
        *columns, "string(NULL) AS stop_id"
    )
    baseline = collect_sorted_rows(estimates.fleet_counts(positions).drop("reports"))
    assert all(
        row[1:] == pytest.approx((200_000, 30_000, 1, 0), rel=0.03) for row in baseline
    )
    assert (
        collect_sorted_rows(
            estimates.fleet_counts(positions.union(positions).repartition(7)).drop(
                "reports"
            )
        )
        == baseline
    )
