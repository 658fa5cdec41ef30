"""Streaming sources for landing folders, and table sinks with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopclock.sources import schemas
from stopclock.sources.csv_files import stream_csv
from stopclock.sources.merged import MergedTable
from stopclock.sources.scratch import materialize, short_lived

FILES_PER_BATCH = 1000

Transformation = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]


def read_position_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV position snapshots from a landing folder."""
    return stream_csv(spark, landing_dir, schemas.VEHICLE_POSITIONS, files_per_batch)


def read_vehicle_message_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream nested vehicle messages from a landing folder of Parquet or JSON Lines files."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }
    return spark.readStream.load(
        landing_dir, file_format, schemas.VEHICLE_FEED.ddl, **options
    )


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for its target table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class UpsertSpec:
    """Defines how a keyed live table merges rows from multiple batches into one per key and formats them on read."""

    combine: Transformation
    show: Transformation = lambda df: df

    def read(self, spark: SparkSession, destination: "Destination") -> DataFrame:
        """Read the table as of its last committed batch. Safe from any application, even while the stream runs."""
        return self.show(
            MergedTable(spark, destination.table_path, self.combine).read()
        )


@dataclass(frozen=True)
class Destination:
    """The location of a stream's `table` and `checkpoint` folders. Restarting with the same root resumes the stream."""

    root: str
    interval: str | None = None
    """Trigger interval, such as '30 seconds'. If unset, the stream processes all available files and stops."""

    @property
    def table_path(self) -> str:
        """The path of the target table."""
        return f"{self.root}/table"

    def each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` with each batch and its ID. It must be idempotent, as the last batch may be replayed."""
        return self._started(stream_df.writeStream.foreachBatch(handler))

    def append(self, stream_df: DataFrame) -> LiveTable:
        """Append each batch to a Parquet table. The sink's metadata log hides uncommitted files from readers."""
        query = self._started(
            stream_df.writeStream.format("parquet").option("path", self.table_path)
        )
        return LiveTable(
            query,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
                self.table_path
            ),
        )

    def merge(
        self,
        stream_df: DataFrame,
        reduce_batch: Transformation,
        spec: UpsertSpec,
        inspect: BatchHandler | None = None,
    ) -> LiveTable:
        """Upsert each batch into a keyed table.

        `reduce_batch` reduces a batch to one row per key. If given, `inspect` is called on each raw batch first.
        Batches are materialized so that their source files are parsed only once.
        """
        spark = stream_df.sparkSession
        table = MergedTable(spark, self.table_path, spec.combine)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived(spark):
                materialized_df = materialize(batch_df)
                if inspect:
                    inspect(materialized_df, batch_id)
                table.merge(reduce_batch(materialized_df), batch_id)

        def read_table() -> DataFrame:
            return spec.show(
                table.read()
                if table.load_count()
                else reduce_batch(spark.createDataFrame([], stream_df.schema))
            )

        return LiveTable(self.each_batch(stream_df, upsert_batch), read_table)

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )
