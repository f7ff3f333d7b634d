"""CSV ingestion, validation and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.operators.intake import named_columns, quality
from loanlens.operators.intake.csv_lines import (
    STAGED,
    infer_column_types,
    parse_lines,
    get_staged_rows,
    line_counts_from_metrics,
)
from loanlens.sources.csv_files import read_loans_csv, write_loans_csv
from loanlens.sources.staging import stage_lines
from loanlens.sources.tables import read_delivery, read_table
from loanlens.storage import (
    materialize,
    new_scratch_path,
    scratch,
    write_table,
    write_tables,
)


def stage_loan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the input files into a typed staging table, quarantine malformed lines and reconcile line counts."""
    with scratch(spark):
        return stage_lines(
            read_delivery(spark, data_dir),
            out_dir or new_scratch_path(spark, "staging"),
        )["staging"]


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all its values to detect schema drift."""
    return infer_column_types(read_delivery(spark, data_dir))


def validate_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each input file independently; write ``rule_results`` and ``verdicts``, and return ``verdicts``."""
    folder = out_dir or new_scratch_path(spark, "file_quality")
    parsed = parse_lines(read_delivery(spark, data_dir))
    products = read_table(spark, data_dir, "loan_products")
    with scratch(spark):
        metrics = materialize(
            quality.compute_quality_metrics(parsed, products, ["file_name", "outcome"]),
            "tallies",
        )
        line_counts = line_counts_from_metrics(metrics)
        staged_metrics = metrics.filter(col("outcome") == STAGED)
        results = quality.build_file_rule_report(
            staged_metrics, get_staged_rows(parsed), line_counts, products
        )
        report = write_table(results, f"{folder}/rule_results")
        return write_table(
            quality.build_file_verdicts(line_counts, report), f"{folder}/verdicts"
        )


def validate_csv_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each input file by header name, handling reordered, extra and missing columns.

    Writes ``columns``, ``bucket_mix``, ``disbursement_dates``, ``summary`` and ``rule_results``, and returns the last.
    """
    folder = out_dir or new_scratch_path(spark, "header_quality")
    group_cols = ["file_name"]
    lines = read_delivery(spark, data_dir)
    products = read_table(spark, data_dir, "loan_products")
    with scratch(spark):
        headers = materialize(named_columns.parse_file_headers(lines), "headers")
        parsed = named_columns.parse_rows_by_header(lines, headers)
        metrics = materialize(
            quality.compute_quality_metrics(
                parsed, products, group_cols, named_columns.header_row_rules()
            ),
            "tallies",
        )
        outputs = {
            "rule_results": named_columns.build_header_rule_report(
                lines, headers, metrics, products
            ),
            "columns": named_columns.classify_header_columns(headers),
            "bucket_mix": quality.bucket_mix(
                quality.fill_missing_files(metrics, headers), group_cols
            ),
            "disbursement_dates": quality.disbursement_dates(
                quality.fill_missing_files(metrics, headers), group_cols
            ),
        }
        report = write_tables(outputs, folder)["rule_results"]
    write_table(named_columns.summarise_file_quality(report), f"{folder}/summary")
    return report


def export_loans_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the extract to ``exported_csv``, overwriting any previous export, and return the rows read back."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/exported_csv"
    write_loans_csv(read_table(spark, data_dir, "loan_staging"), path, mode="overwrite")
    return read_loans_csv(spark, path, quoted_line_breaks=True)
