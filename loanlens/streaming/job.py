"""File sources, checkpointing and triggers shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loanlens.schemas import INPUT_SCHEMAS
from loanlens.sources.csv_files import with_file_position
from loanlens.sources.tables import CSV_FOLDER, delivery_path
from loanlens.storage import exists, find, is_file, new_scratch_path, scratch

FILES_PER_BATCH = 10_000


def _file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one, which would skip moved-in backfills.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        _file_stream(spark, files_per_batch).schema(INPUT_SCHEMAS[name]).parquet(path)
    )


def read_landing(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the landing zone as a stream of either raw CSV files or Parquet files of numbered CSV lines."""
    path = delivery_path(spark, data_dir)
    if path.endswith(CSV_FOLDER):
        return with_file_position(
            _file_stream(spark, files_per_batch).text(path, recursiveFileLookup=True),
            path,
        )
    return read_feed(spark, data_dir, "loan_csv_lines", files_per_batch)


class StreamJob(ABC):
    """Applies a stream to state tables. The tables share a folder with the checkpoint and are unusable without it."""

    NAME: str

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, self.NAME)

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only this step can be pushed down to the source scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the state tables. Must be idempotent, as a partially applied batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def checkpoint(self) -> str:
        """Return the checkpoint location, where Spark tracks the files the job has processed."""
        checkpoint_dir = f"{self.folder}/{self.NAME}_checkpoint"
        if not exists(self.spark, checkpoint_dir) and find(
            self.spark, f"{self.folder}/*"
        ):
            raise FileExistsError(
                f"{self.folder} has contents but no checkpoint of this job; use an empty folder"
            )
        return checkpoint_dir

    def _apply_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark):
            self.apply(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.select(stream_df)
            .writeStream.foreachBatch(self._apply_and_release)
            .option("checkpointLocation", self.checkpoint())
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
