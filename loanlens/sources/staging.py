"""Read and write staging folders, which record the parsing outcome of every line in a delivery.

``lines/outcome=staged`` is the typed staging table, ``quarantine`` holds malformed lines with their rejection reasons,
and ``line_counts`` reconciles the line counts of each file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.operators.intake.csv_lines import (
    STAGED,
    count_lines_by_file,
    parse_lines,
    get_quarantined_lines,
    get_staged_rows,
)
from loanlens.schemas import CSV_LINES_SCHEMA, EXTRACT_SCHEMA
from loanlens.storage import write_partitioned, write_tables

STAGING_SCHEMA = StructType(
    [CSV_LINES_SCHEMA["file_name"], CSV_LINES_SCHEMA["line_no"], *EXTRACT_SCHEMA]
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string, reason string"
LINE_COUNTS_SCHEMA = "file_name string, skipped_lines bigint, staged_lines bigint, rejected_lines bigint, staged_exposure double"


def stage_lines(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Parse the lines once into a staging folder; return its ``staging``, ``quarantine`` and ``line_counts``."""
    parsed = write_partitioned(
        parse_lines(lines), f"{folder}/lines", "outcome", [STAGED]
    )
    reports = write_tables(
        {
            "quarantine": get_quarantined_lines(parsed),
            "line_counts": count_lines_by_file(parsed),
        },
        folder,
    )
    return {"staging": get_staged_rows(parsed), **reports}


def read_staging(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the staged rows from the given staging folders."""
    return spark.read.schema(STAGING_SCHEMA).parquet(
        *(f"{folder}/lines/outcome={STAGED}" for folder in folders)
    )


def read_quarantine(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the quarantined lines from the given staging folders."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        *(f"{folder}/quarantine" for folder in folders)
    )


def read_line_counts(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the per-file line counts from the given staging folders."""
    return spark.read.schema(LINE_COUNTS_SCHEMA).parquet(
        *(f"{folder}/line_counts" for folder in folders)
    )
