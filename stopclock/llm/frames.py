"""DataFrame helpers for adding columns without name collisions and running Python over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 256


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_spare_{i}") not in existing_names)


def extend(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute `value` once per row, and add or replace the columns that `derive_columns` builds from it."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add each row's unique match in `lookup_df` as the struct column `output_col`, or null if there is no match.

    `join_keys` maps lookup columns to expressions over `df`. The join condition also compares a hash of the keys. This
    forces a dedicated shuffle on both sides, which lets Spark split skewed partitions.
    """
    match = F.col(output_col)
    key_conditions = [value == match[key] for key, value in join_keys.items()]
    hash_condition = F.xxhash64(*join_keys.values()) == F.xxhash64(
        *(match[key] for key in join_keys)
    )
    return df.join(
        lookup_df.select(F.struct("*").alias(output_col)),
        [hash_condition, *key_conditions],
        "left",
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as it finishes, instead of deferring cleanup."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows in order through `transform`, which maps dicts to tuples with the schema `ddl`."""
    schema = StructType.fromDDL(ddl)
    record_type = pa.struct(to_arrow_schema(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(iter_rows(batches)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))

    return df.mapInArrow(process_partition, schema)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each with a total size of at most `limit` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
