"""Streaming ingestion that stages each incoming CSV file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.money import amount_of, sum_money
from loanlens.sources.csv_files import with_line_numbers
from loanlens.sources.staging import (
    LINE_COUNTS_SCHEMA,
    read_line_counts,
    read_quarantine,
    read_staging,
    stage_lines,
)
from loanlens.sources.versions import VersionStore
from loanlens.storage import is_complete
from loanlens.streaming.job import StreamJob, read_landing
from loanlens.streaming.state import BatchLog


class CsvIngest(StreamJob):
    """Writes one staging folder per micro-batch. A batch is committed once its line counts are in the batch log."""

    NAME = "csv_ingest"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.batches = VersionStore(spark, f"{self.folder}/batches")
        self.line_counts = BatchLog(
            spark,
            f"{self.folder}/line_counts",
            LINE_COUNTS_SCHEMA,
            sorted_by="file_name",
        )

    def _folders(self) -> list[str]:
        return [
            self.batches.folder(batch_id)
            for batch_id in range(self.line_counts.batches.count())
        ]

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = self.batches.folder(batch_id)
        if not is_complete(self.spark, folder):
            stage_lines(
                (
                    batch_df
                    if "line_no" in batch_df.columns
                    else with_line_numbers(batch_df)
                ),
                folder,
            )
            self.batches.publish(folder)
        self.line_counts.append(read_line_counts(self.spark, folder), batch_id)

    def staging(self) -> DataFrame:
        """Return the staged rows from all committed batches."""
        return read_staging(self.spark, *self._folders())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all committed batches."""
        return read_quarantine(self.spark, *self._folders())

    def result(self) -> DataFrame:
        return (
            self.line_counts.rows()
            .groupBy("file_name")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("skipped_lines", "staged_lines", "rejected_lines")
                ),
                amount_of(sum_money("staged_exposure")).alias("staged_exposure"),
            )
        )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the files that arrived since the last run and return line counts for every file ingested so far."""
    return CsvIngest(spark, out_dir).catch_up(read_landing(spark, data_dir))
