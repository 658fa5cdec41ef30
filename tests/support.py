"""Test helpers for building small tables and comparing results with expected rows or DuckDB output."""

import datetime
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.queries import sql


def create_arrow_table(ddl, rows):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark, ddl, rows):
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def build_select_sql(name, columns=("*",), where="true"):
    """Build a query that projects and filters the result of a named SQL statement."""
    return (
        f"SELECT {', '.join(columns)} FROM ({sql.load_statement(name)}) WHERE {where}"
    )


def run_sql(data_dir, statement):
    """Run a statement in DuckDB over the Parquet tables in data_dir and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], _sort_rows(
            cursor.fetchall()
        )


def assert_rows_equal(df, expected):
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def write_csv_file(table, path):
    """Write an Arrow table to CSV as an external system would, with quoted strings and empty fields for nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.csv.write_csv(table, path)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def count_parquet_rows(folder):
    """Return the total row count of all Parquet part files under a folder."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def read_report(folder, name):
    return json.loads(Path(folder.path(f"{name}.json")).read_text())


def pairwise_auc(labels, scores):
    """Compute ROC-AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sum(score_diffs > 0) + np.sum(score_diffs == 0) / 2) / score_diffs.size


def pairwise_distances(points):
    points = np.asarray(points, float)
    return np.linalg.norm(points[:, None] - points, axis=2)


def _sort_rows(rows):
    def strip_timezone(value):
        return (
            value.replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    def sort_key(row):
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            f"{round(value, 7) + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(strip_timezone, row)) for row in rows), key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted
