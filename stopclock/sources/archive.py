"""An append-only archive of feed snapshots, partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.clock import parse_iso_date
from stopclock.functions.sql import with_columns
from stopclock.sources import files
from stopclock.sources.csv_files import READ_OPTIONS, csv_writer
from stopclock.sources.schemas import Table

PARTITION_COLUMN = "snapshot_date"


@dataclass(frozen=True)
class SnapshotArchive:
    """Flattened snapshots stored as CSV or Parquet, partitioned by UTC snapshot date.

    The archive itself tracks which snapshots have been ingested. All rows of a snapshot go into one file, and each
    file is committed atomically, so re-ingesting the same messages after an interruption leaves no gaps or duplicates.
    """

    spark: SparkSession
    path: str
    table: Table
    file_format: str = "csv"

    def read(self) -> DataFrame:
        """Read all archived rows, including the `snapshot_date` partition column."""
        schema = f"{self.table.ddl}, {PARTITION_COLUMN} date"
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        options = READ_OPTIONS if self.file_format == "csv" else {}
        return self.spark.read.load(self.path, self.file_format, schema, **options)

    def unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages whose snapshot isn't archived yet, scanning only the partitions for their dates."""
        if not files.exists(self.spark, self.path):
            return messages_df
        archived_ids_df = (
            self.read()
            .filter(_partition_filter(_with_snapshot_date(messages_df)))
            .select("snapshot_id")
            .distinct()
        )
        return messages_df.join(archived_ids_df, "snapshot_id", "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append snapshots. Each snapshot's rows must be in one Spark partition, as they are right after flattening."""
        dated_df = _with_snapshot_date(df)
        writer = (
            csv_writer(dated_df)
            if self.file_format == "csv"
            else dated_df.write.format(self.file_format)
        )
        writer.save(
            self.path, mode="append", partitionBy=PARTITION_COLUMN, maxRecordsPerFile=0
        )


def _with_snapshot_date(df: DataFrame) -> DataFrame:
    return with_columns(df, **{PARTITION_COLUMN: parse_iso_date("snapshot_ts", "UTC")})


def _partition_filter(dated_df: DataFrame) -> Column:
    """Build a partition pruning predicate for the dates in `dated_df`. Collects one value per date to the driver."""
    date_col = F.col(PARTITION_COLUMN).cast("string")
    partition_values = [
        row[0]
        for row in dated_df.select(PARTITION_COLUMN)
        .distinct()
        .select(date_col)
        .collect()
    ]
    predicate = date_col.isin(
        [value for value in partition_values if value is not None]
    )
    return predicate | date_col.isNull() if None in partition_values else predicate
