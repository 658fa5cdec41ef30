"""Tests for file I/O: CSV round trips, format fallback, interrupted writes and scratch storage."""

import logging
from pathlib import Path

import pytest

from stopclock.errors import MissingInputError
from stopclock.session import run_concurrently
from stopclock.sources import csv_files, files, schemas, scratch
from stopclock.sources.folder import DataFolder
from stopclock.sources.schemas import Table
from tests.support import assert_rows_equal, create_dataframe

NOTES_TABLE = Table("notes", {"id": "int", "body": "string"})
STORED_NOTES_TABLE = Table("notes", NOTES_TABLE.columns, written_as=("parquet", "csv"))


@pytest.fixture
def folder(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


def test_csv_round_trip_preserves_strings(spark, folder):
    texts = [
        None,
        "",
        "NA",
        " a ",
        "a\nb",
        "a\r\nb",
        'q"x',
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        "é🚌",
        "a,b",
        "\t",
        "007",
    ]
    folder.write_csv(
        "notes", create_dataframe(spark, NOTES_TABLE.ddl, enumerate(texts))
    )
    assert_rows_equal(folder.read(NOTES_TABLE), enumerate(texts))


def test_timetable_files_are_read_by_header_with_null_markers(folder, tmp_path):
    content = '﻿exception_type,extra,date,service_id\r\n1,x,20250301,NA\r\n"",x,20250302,"a ""b"",\nc"\r\n'
    (tmp_path / "calendar_dates.txt").write_bytes(content.encode())
    assert_rows_equal(
        folder.read(schemas.CALENDAR_DATES),
        [(None, "20250301", "1"), ('a "b",\nc', "20250302", None)],
    )


def test_weather_csv_accepts_uppercase_headers_and_parses_numbers_leniently(
    folder, tmp_path
):
    (tmp_path / "weather_daily.csv").write_text(
        "STATION,DATE,PRCP,TMAX,TMIN\nz,2025-03-01,T,61.0,\n"
    )
    assert folder.read(schemas.WEATHER_DAILY).selectExpr(
        "string(obs_date)", "prcp", "tmax", "tmin"
    ).first() == (
        "2025-03-01",
        None,
        61,
        None,
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_csv_files_with_different_column_orders(spark, tmp_path, line_breaks):
    file_contents = {
        "a.csv": "id,body\n1,one\n",
        "b 2.csv": "body,id\ntwo,2\nid,3\n",
        "c.csv": "",
        "d/e.csv": "x,id,body\n",
    }
    for name, content in file_contents.items():
        path = tmp_path / "notes.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    assert_rows_equal(
        DataFolder(spark, str(tmp_path), line_breaks).read(NOTES_TABLE),
        [(1, "one"), (2, "two"), (3, "id")],
    )


def test_error_identifies_column_missing_from_later_file(folder, tmp_path):
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv" / "a.csv").write_text("id,body\n1,a long first file\n")
    (tmp_path / "notes.csv" / "b.csv").write_text("id\n2\n")
    with pytest.raises(MissingInputError, match="b.csv lacks the column.* body"):
        folder.parsed(NOTES_TABLE)


def test_header_applies_to_all_rows_of_large_file(folder, tmp_path):
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv" / "a.csv").write_text(
        "body,id\n" + "".join(f"id,{n}\n" for n in range(25_000))
    )
    (tmp_path / "notes.csv" / "b.csv").write_text(
        '\ufeff"id","body"\r\n-1,"id"\r\n', encoding="utf-8"
    )
    assert_rows_equal(folder.read(NOTES_TABLE), [(n, "id") for n in range(-1, 25_000)])


@pytest.mark.parametrize(
    ("body", "is_split"), [('say ""hi"", twice', True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, monkeypatch, body, is_split
):
    monkeypatch.setattr(csv_files, "SPLIT_FROM_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = [(n, body if n == 900 else "plain") for n in range(1000)]
    (tmp_path / "notes.txt").write_text(
        "id,body\n" + "".join(f'{n},"{text}"\n' for n, text in rows)
    )
    notes_df = DataFolder(session, str(tmp_path)).read(NOTES_TABLE)
    assert (
        notes_df.selectExpr("spark_partition_id()").distinct().count() > 1
    ) == is_split
    assert_rows_equal(notes_df, [(n, text.replace('""', '"')) for n, text in rows])


def test_reads_nested_messages_from_json_lines(folder, tmp_path):
    (tmp_path / "vehicle_feed.json").write_text(
        '{"snapshot_id": 4, "entity": [{"vehicle": {"stop_id": "s"}}]}\n'
    )
    assert folder.read(schemas.VEHICLE_FEED).selectExpr(
        "snapshot_id", "entity[0].vehicle.stop_id"
    ).first() == (4, "s")


def test_error_identifies_missing_table_or_column(folder, tmp_path):
    with pytest.raises(MissingInputError, match="notes is missing"):
        folder.read(NOTES_TABLE)
    (tmp_path / "notes.csv").write_text("id\n1\n")
    with pytest.raises(MissingInputError, match="lacks the column.* body"):
        folder.read(NOTES_TABLE)


def test_read_prefers_parquet_and_falls_back_to_csv_when_corrupt(
    spark, folder, tmp_path, caplog
):
    folder.write_parquet(
        "notes",
        create_dataframe(
            spark, NOTES_TABLE.ddl, [(1, "parquet"), (2, "parquet")]
        ).repartition(2),
    )
    folder.write_csv("notes", create_dataframe(spark, NOTES_TABLE.ddl, [(1, "csv")]))
    assert folder.read(STORED_NOTES_TABLE).first().body == "parquet"

    # Add a corrupt part file alongside the valid ones.
    (tmp_path / "notes.parquet" / "part-99999.parquet").write_text("not Parquet at all")
    with caplog.at_level(logging.WARNING):
        assert folder.read(STORED_NOTES_TABLE).first().body == "csv"
    assert "can't be read as Parquet" in caplog.text


def test_read_rejects_partially_written_table(folder, tmp_path):
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv" / "part-0.csv").write_text("id,body\n1,a\n")
    with pytest.raises(MissingInputError, match="half written"):
        folder.read(STORED_NOTES_TABLE)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch.make_scratch_folder(spark)
    second_dir = scratch.make_scratch_folder(spark)
    assert first_dir != second_dir
    assert (
        Path(first_dir).parent
        == Path(second_dir).parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )


def test_short_lived_scope_deletes_only_its_own_tables(spark):
    retained_dir = scratch.make_scratch_folder(spark)
    with scratch.short_lived(spark):
        (temp_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        retained_df = scratch.materialize(temp_df, retained_dir)
        temp_file = temp_df.inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert not files.exists(spark, temp_file)
    assert retained_df.count() == 3
