"""Tests for the delay model studies: row counts against reference SQL and metrics on holdout data."""

import numpy as np
import pandas as pd
import pytest
from stopclock.jobs import studies as jobs
from stopclock.ml import studies
from stopclock.network import Network
from stopclock.queries import sql
from tests.support import run_sql

pytestmark = pytest.mark.slow

CONFUSION = ["tp", "fp", "fn", "tn"]


def run_reference_query(data_dir, query_name):
    columns, rows = run_sql(data_dir, sql.load_statement(query_name))
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def network(spark, medium_dir):
    return Network(spark, medium_dir)


@pytest.fixture(scope="module")
def days(medium_dir):
    delays_pdf = run_reference_query(medium_dir, "service_day_delays")
    return delays_pdf.assign(
        block=5
        * pd.factorize(delays_pdf.service_date, sort=True)[0]
        // delays_pdf.service_date.nunique()
    )


@pytest.mark.parametrize("condition", ["is_delayed = 0", "false"])
def test_single_class_or_empty_input_returns_counts_and_null_metrics(
    network, output, condition
):
    modeling_df = network.modeling_dataset.where(condition)
    service_day_df = network.service_day_rows.where(condition)
    label_source_results = jobs.train_on_corrected_labels(
        modeling_df, service_day_df, output
    ).collect()
    assert [(row.late_rows, row.tp, row.auc_gain) for row in label_source_results] == [
        (0, None, None)
    ] * 2
    headway_results = jobs.measure_headway_gain(
        modeling_df, network.timetable, output
    ).collect()
    assert [(row.row_count, row.f1_mean) for row in headway_results] == [
        (modeling_df.count(), None)
    ] * 2
    fold_results = studies.backtest(
        studies.with_time_blocks(studies.materialize_day_rows_with_keys(service_day_df))
    ).collect()
    assert [(row.train_late, row.tn) for row in fold_results] == [(0, None)] * 4
    assert (
        jobs.train_route_models(service_day_df, output)
        .where("has_model OR network_auc IS NOT NULL")
        .isEmpty()
    )
