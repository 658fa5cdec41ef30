"""Lossless CSV I/O: RFC 4180 quoting, nulls distinct from empty strings, and columns resolved by header name."""

import codecs
import csv
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from stopclock.errors import MissingInputError
from stopclock.functions.clock import interval_to_seconds
from stopclock.functions.sql import with_columns, literal, quoted
from stopclock.functions.text import parse_integer
from stopclock.sources import files
from stopclock.sources.schemas import DURATION, Table

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always null. Using two Unicode non-characters as nullValue keeps a quoted "" as an empty string.
# With enforceSchema off, Spark validates every file's header instead of silently reading by position.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\ufdd0\ufdd1",
    "enforceSchema": False,
}

# Files below this size are read by a single task, without checking whether they are splittable.
SPLIT_FROM_BYTES = 32 * 2**20

# Maximum number of columns a file may have beyond the table schema when headers are resolved per file.
MAX_EXTRA_COLUMNS = 16

_POSITIONAL_READ_OPTIONS = READ_OPTIONS | {"header": False, "recursiveFileLookup": True}
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def csv_writer(rows: DataFrame, gzip: bool = False) -> DataFrameWriter:
    """Return a CSV writer with a header and optional gzip compression. Durations are written as total seconds."""
    duration_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DayTimeIntervalType)
    ]
    export_df = with_columns(
        rows, **{name: interval_to_seconds(quoted(name)) for name in duration_columns}
    )
    return export_df.write.format("csv").options(
        **WRITE_OPTIONS, compression="gzip" if gzip else "none"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    line_breaks: bool = True,
    mixed_headers: bool = True,
) -> DataFrame:
    """Read a CSV file or folder with the schema of `table`. Values that can't be cast become null.

    With `mixed_headers`, column order may vary between files, and each file is read by a single task. Otherwise, a
    header that differs from the first is an error. Large files with a common header are split across tasks unless a
    field contains a line break; pass `line_breaks=False` to skip that scan when there are no multiline fields.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    header, file, file_size = _read_first_header(lines_df)
    if not header:
        return spark.createDataFrame([], table.ddl)
    source_exprs = match_columns(header, table, file)
    if mixed_headers and file_size < files.size(spark, path):
        return _apply_file_headers(
            spark.read.load(
                path, "csv", _positional_schema(table), **_POSITIONAL_READ_OPTIONS
            ),
            table,
        )
    is_splittable = file_size >= SPLIT_FROM_BYTES and not file.endswith(".gz")
    should_split = is_splittable and not (
        line_breaks and _has_unclosed_quotes(lines_df)
    )
    options = READ_OPTIONS | {
        "multiLine": not should_split,
        "recursiveFileLookup": True,
    }
    return _cast_columns(
        spark.read.load(path, "csv", _string_schema(header), **options),
        source_exprs,
        table,
    )


def read_numbered_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read only the files named `<table>_<number>.csv` under a folder, resolving headers per file."""
    glob_options = {
        "pathGlobFilter": f"{table.name}_*.csv",
        "recursiveFileLookup": True,
    }
    is_numbered = F.col("_metadata.file_name").rlike(rf"\A{table.name}_-?\d+\.csv\z")
    records = spark.read.load(
        folder,
        "csv",
        _positional_schema(table),
        **(_POSITIONAL_READ_OPTIONS | glob_options),
    ).filter(is_numbered)
    if (
        not _has_non_empty_file(records)
        and spark.read.text(folder, **glob_options).filter(is_numbered).isEmpty()
    ):
        raise MissingInputError(
            f"{folder} holds no file {table.name}_<number>.csv; nothing was written."
        )
    return _apply_file_headers(records, table)


def stream_csv(
    spark: SparkSession, path: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream CSV files as they arrive in a folder, resolving headers per file."""
    records = spark.readStream.load(
        path,
        "csv",
        _positional_schema(table),
        maxFilesPerTrigger=files_per_batch,
        **_POSITIONAL_READ_OPTIONS,
    )
    return _apply_file_headers(records, table)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first non-empty file in a folder."""
    return _read_first_header(spark.read.text(path, recursiveFileLookup=True))[0]


def get_column_indices(file_columns: Sequence[str], table: Table) -> dict[str, int]:
    """Map each column of `table` present in `file_columns`, by name or alias, to its index in the file."""
    indices = {name.strip().lower(): index for index, name in enumerate(file_columns)}
    indices = {
        column: indices[alias]
        for alias, column in table.aliases.items()
        if alias in indices
    } | indices
    return {name: indices[name] for name in table.columns if name in indices}


def match_columns(
    file_columns: Sequence[str], table: Table, file: str
) -> dict[str, str]:
    """Map each column of `table` to the SQL expression that reads it from a file with `file_columns`."""
    indices = get_column_indices(file_columns, table)
    source_exprs = {
        name: quoted(file_columns[index]) for name, index in indices.items()
    }
    source_exprs |= {
        name: literal(value)
        for name, value in _missing_column_fallbacks(indices, table, file).items()
    }
    return {name: source_exprs.get(name, "string(NULL)") for name in table.columns}


def _missing_column_fallbacks(
    places: dict[str, int], table: Table, file: str
) -> dict[str, str]:
    """Derive a missing `numbered_by` column from the file name. Raise if a required column is still missing."""
    number_match = re.search(r"(?:(?<=_)-)?\d+(?=\.\w+$)", file)
    fallbacks = (
        {table.numbered_by: number_match[0]}
        if number_match and table.numbered_by not in (None, *places)
        else {}
    )
    if missing := [
        name
        for name in table.columns
        if name not in (*places, *fallbacks, *table.optional)
    ]:
        raise MissingInputError(
            f"{file} lacks the column(s) {', '.join(missing)} of table {table.name}."
        )
    return fallbacks


def _read_first_header(lines_df: DataFrame) -> tuple[list[str], str, int]:
    """Return the column names, path and size of the first non-empty file."""
    first_block_df = lines_df.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    line, file, size = first_block_df.select(
        "value", "_metadata.file_path", "_metadata.file_size"
    ).first() or ("", "", 0)
    return next(csv.reader([line])), file, size


def _has_non_empty_file(records: DataFrame) -> bool:
    """Check whether any file is larger than a byte order mark. Uses only the file listing; no files are opened."""
    return (
        records.filter(
            f"_metadata.file_size > {len(codecs.BOM_UTF8)}"
        ).rdd.getNumPartitions()
        > 0
    )


def _has_unclosed_quotes(lines_df: DataFrame) -> bool:
    """Check whether any line is not a complete CSV record. Tasks scan in parallel and stop at the first match."""
    return not lines_df.filter(
        F.col("value").contains('"') & ~F.col("value").rlike(_RECORD_PATTERN)
    ).isEmpty()


def _apply_file_headers(records: DataFrame, table: Table) -> DataFrame:
    """Map positional fields to columns using each file's header, without an extra scan. Files must not be split."""
    names = list(table.columns)

    def align_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file = None
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file_path"])
            run_ends = file_runs.run_ends.to_pylist()
            for file, start, end in zip(
                file_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                if file != current_file:
                    header = [
                        (column[start].as_py() or "").strip('\ufeff"')
                        for column in batch.columns[:-1]
                    ]
                    if header[-1]:
                        raise MissingInputError(
                            f"{file} has over {MAX_EXTRA_COLUMNS} columns more than {table.name}."
                        )
                    indices = get_column_indices(header, table)
                    current_file, fallbacks, start = (
                        file,
                        _missing_column_fallbacks(indices, table, file),
                        start + 1,
                    )
                rows = batch[start:end]
                columns = [
                    (
                        rows[indices[name]]
                        if name in indices
                        else pa.repeat(pa.scalar(fallbacks.get(name), "str"), len(rows))
                    )
                    for name in names
                ]
                yield pa.record_batch(columns, names)

    # As long as one schema column is pruned, Spark pads short records instead of treating each as malformed.
    fields_df = records.select(*records.columns[:-1], "_metadata.file_path")
    return _cast_columns(
        fields_df.mapInArrow(align_columns, _string_schema(names)),
        {name: quoted(name) for name in names},
        table,
    )


def _positional_schema(table: Table) -> str:
    return _string_schema(
        [
            f"field_{index}"
            for index in range(len(table.columns) + MAX_EXTRA_COLUMNS + 2)
        ]
    )


def _string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _cast_columns(
    text: DataFrame, source_exprs: dict[str, str], table: Table
) -> DataFrame:
    select_exprs = []
    for name, expr in source_exprs.items():
        sql_type = "double" if table.columns[name] == DURATION else table.columns[name]
        cast_expr = (
            parse_integer(expr, sql_type)
            if sql_type in ("int", "bigint")
            else f"try_cast({expr} AS {sql_type})"
        )
        select_exprs.append(f"{cast_expr} AS {quoted(name)}")
    return text.selectExpr(*select_exprs)
