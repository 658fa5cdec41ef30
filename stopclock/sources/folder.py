"""Read and write a folder of named tables: a network's raw inputs or job outputs."""

import json
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import DataFrame, SparkSession

from stopclock.errors import MissingInputError
from stopclock.functions.sql import quoted
from stopclock.functions.text import marker_to_null
from stopclock.session import run_concurrently
from stopclock.sources import files
from stopclock.sources.csv_files import (
    READ_OPTIONS,
    get_column_indices,
    csv_writer,
    read_header,
    match_columns,
    read_csv,
)
from stopclock.sources.schemas import Table
from stopclock.sources.scratch import materialize, make_scratch_folder

log = logging.getLogger(__name__)

# Supported file extensions, in order of preference. Each copy of a table is a single file or a folder of files.
SUFFIXES = ("parquet", "csv", "txt", "json")

SMALL_TABLE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class DataFolder:
    """Tables stored as `<name>.parquet`, as CSV in `<name>.csv` or `<name>.txt`, or as JSON lines in `<name>.json`."""

    spark: SparkSession
    root: str
    line_breaks: bool = True
    """Whether CSV fields may contain line breaks. If so, large files are scanned for them before being split."""
    mixed_headers: bool = True
    """Whether column order may vary between a raw table's CSV files."""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DataFolder":
        """Create an empty temporary folder on shared storage that lasts until the application exits."""
        return cls(spark, make_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.root.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "DataFolder":
        """Return the named subfolder, with the same read settings."""
        return replace(self, root=self.path(name))

    @property
    def reports(self) -> "DataFolder":
        """The subfolder where jobs write their run metrics."""
        return self.subfolder("reports")

    def copies(self, table: Table, suffixes: tuple[str, ...] = SUFFIXES) -> list[str]:
        """Return the paths of the table's existing copies, in order of format preference."""
        paths = [self.path(f"{table.name}.{suffix}") for suffix in suffixes]
        return [path for path in paths if files.exists(self.spark, path)]

    def fingerprints(self, *tables: Table) -> dict[str, list[int]]:
        """Return a change-detection fingerprint for every copy of the tables, keyed by path."""
        return {
            path: files.fingerprint(self.spark, path)
            for table in tables
            for path in self.copies(table)
        }

    def are_small(self, *tables: Table) -> bool:
        """Check whether the tables' files are small enough to broadcast, even with some columns added."""
        return all(
            files.size(self.spark, path) <= SMALL_TABLE_BYTES
            for table in tables
            for path in self.copies(table)
        )

    def present_columns(self, table: Table) -> list[str]:
        """Return the schema columns present in a readable table. Missing optional columns are read as null."""
        path = self.copies(table)[0]
        is_csv = path.endswith((".csv", ".txt"))
        file_columns = (
            read_header(self.spark, path)
            if is_csv
            else self.spark.read.load(path, path.rpartition(".")[2]).columns
        )
        return list(get_column_indices(file_columns, table))

    def read(self, table: Table, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
        """Read the first usable copy of a table, conformed to the table's schema."""
        paths = self.copies(table, suffixes)
        if not paths:
            expected = " or ".join(f"{table.name}.{suffix}" for suffix in suffixes)
            raise MissingInputError(
                f"Table {table.name} is missing: {self.root} holds no {expected}."
            )
        *preferred_paths, fallback_path = paths
        for path in preferred_paths:
            try:
                return self._read_copy(table, path, check_every_file=True)
            except MissingInputError as error:
                log.warning("%s Trying the next copy.", error)
        log.info("Reading %s from %s.", table.name, fallback_path)
        return self._read_copy(table, fallback_path)

    def read_all(self, tables: Iterable[Table]) -> list[DataFrame]:
        """Read several tables, resolving their headers concurrently."""
        return run_concurrently(
            self.spark, [partial(self.read, table) for table in tables]
        )

    def parsed(self, table: Table) -> DataFrame:
        """Read a table that is used more than once. Text files are parsed now, into a scratch table."""
        df = self.read(table)
        if self.copies(table)[0].endswith(".parquet"):
            return df
        try:
            return materialize(df)
        except PythonException as error:
            # Headers after the first file's are only validated on the executors, so unwrap their errors.
            if error_match := re.search(
                rf"{MissingInputError.__name__}: (.*)", str(error)
            ):
                raise MissingInputError(error_match[1]) from error
            raise

    def parse_all(self, tables: Iterable[Table]) -> list[DataFrame]:
        """Parse several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.parsed, table) for table in tables]
        )

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Select a derived table's columns from `rows`, overwrite each output format, and read the result back."""
        rows = rows.selectExpr(*table.columns)
        if "parquet" not in table.written_as:
            return self.publish(table.name, rows)
        stored_df = self.write_parquet(table.name, rows)
        if "csv" in table.written_as:
            self.write_csv(table.name, stored_df, table.gzip_export)
        return stored_df

    def write_parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite `<name>.parquet` and read it back."""
        path = self.path(f"{name}.parquet")
        rows.write.parquet(path, mode="overwrite", compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_csv(self, name: str, rows: DataFrame, gzip: bool = False) -> None:
        """Overwrite `<name>.csv`. Sort order is preserved when the part files are read in name order."""
        csv_writer(rows, gzip).save(self.path(f"{name}.csv"), mode="overwrite")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite `<name>.csv` and read it back, so that downstream actions don't recompute the rows."""
        self.write_csv(name, rows)
        return self.spark.read.options(**READ_OPTIONS).csv(
            self.path(f"{name}.csv"), schema=rows.schema
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and write them to `<name>.json`."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def _read_copy(
        self, table: Table, path: str, check_every_file: bool = False
    ) -> DataFrame:
        if table.written_as and not (
            files.exists(self.spark, f"{path}/_SUCCESS")
            or files.is_file(self.spark, path)
        ):
            raise MissingInputError(
                f"{path} is only half written; run the job that makes {table.name} again."
            )
        if path.endswith(".parquet"):
            df = self._read_parquet(table, path, check_every_file)
        elif path.endswith(".json"):
            df = self.spark.read.json(path, schema=table.ddl, mode="FAILFAST")
        else:
            df = read_csv(
                self.spark,
                path,
                table,
                self.line_breaks,
                self.mixed_headers and not table.written_as,
            )
        return replace_null_markers(df, table) if table.null_markers else df

    def _read_parquet(
        self, table: Table, path: str, check_every_file: bool
    ) -> DataFrame:
        try:
            stored_df = self.spark.read.parquet(path, mergeSchema=check_every_file)
        except (PySparkException, Py4JJavaError) as error:
            raise MissingInputError(f"{path} can't be read as Parquet.") from error
        select_exprs = []
        for name, expr in match_columns(stored_df.columns, table, path).items():
            # Don't cast nested types: a cast matches struct fields by position, but they are accessed by name later.
            is_nested = "<" in table.columns[name]
            select_exprs.append(
                f"{expr if is_nested else f'try_cast({expr} AS {table.columns[name]})'} AS {name}"
            )
        return stored_df.selectExpr(*select_exprs)


def replace_null_markers(rows: DataFrame, table: Table) -> DataFrame:
    """Replace null markers such as 'NA' with null in the table's string columns."""
    cleaned_exprs = {
        name: marker_to_null(quoted(name))
        for name, sql_type in table.columns.items()
        if sql_type == "string"
    }
    return rows.selectExpr(
        *(f"{cleaned_exprs.get(name, name)} AS {name}" for name in table.columns)
    )
