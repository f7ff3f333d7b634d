"""Quality checks for input CSV files that resolve columns by header name, regardless of column order or count.

A line is valid if it is well-formed and has as many fields as its file's header. For duplicate column names, only the
first occurrence is used. An unparseable number or date does not count as missing, but it satisfies no comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from loanlens.functions.columns import any_of, holds, record
from loanlens.functions.csv_fields import parse_value, split_fields, unescape
from loanlens.operators.frames import union_all
from loanlens.operators.intake import quality, rules
from loanlens.operators.intake.csv_lines import MISSING_MARKERS, with_fields
from loanlens.operators.joins import lookup_join
from loanlens.schemas import EXTRACT_SCHEMA

PARSE_CHECK_ID = 0
RULE_COLUMN_TYPES = {
    "dpd": "double",
    "loan_amount": "double",
    "amount_paid": "double",
    "disbursement_date": "date",
}


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("raw_line") != "")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``data_lines`` count and header ``names`` (empty if the header is blank or malformed)."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("data_lines")
    )
    headers = lines.filter((col("line_no") == 1) & (col("raw_line") != ""))
    column_names = coalesce(transform(split_fields("raw_line"), unescape), array())
    return line_counts.join(headers, "file_name", "left").select(
        "file_name", "data_lines", column_names.alias("names")
    )


def classify_header_columns(headers: DataFrame) -> DataFrame:
    """Classify each file's columns against the schema as ``expected``, ``extra``, ``repeated`` or ``absent``."""
    exploded = headers.select(
        "*",
        posexplode(concat("names", array_except(lit(EXTRACT_SCHEMA.names), "names"))),
    )
    position = col("pos") + 1
    first_position = array_position("names", col("col"))
    schema_status = when(col("col").isin(EXTRACT_SCHEMA.names), "expected").otherwise(
        "extra"
    )
    return exploded.select(
        "file_name",
        when(first_position > 0, position).alias("column_no"),
        col("col").alias("column_name"),
        when(first_position == 0, "absent")
        .when(first_position < position, "repeated")
        .otherwise(schema_status)
        .alias("status"),
    )


def _split_valid_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    split_lines = with_fields(
        lookup_join(lines.filter(_is_data_line()), layouts, "file_name")
    )
    return split_lines.filter(array_size("fields") == col("width"))


def _field_value(position: Column) -> Column:
    raw_value = get("fields", position.cast("int") - 1)
    return when(~raw_value.isin(*MISSING_MARKERS), raw_value)


def parse_rows_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse valid lines into the extract's columns, matching them by header name.

    Columns that rules compare are typed, and ``has_<column>`` distinguishes unparseable values from missing ones.
    """
    positions = (
        array_position("names", name).alias(f"place_of_{name}")
        for name in EXTRACT_SCHEMA.names
    )
    valid_lines = _split_valid_lines(
        lines, headers.select("file_name", size("names").alias("width"), *positions)
    )
    raw_rows = valid_lines.select(
        "file_name",
        *(
            _field_value(col(f"place_of_{name}")).alias(name)
            for name in EXTRACT_SCHEMA.names
        ),
    )
    typed_cols = {
        name: parse_value(col(name), type_name)
        for name, type_name in (RULE_COLUMN_TYPES | {"product_type": "string"}).items()
    }
    return raw_rows.withColumns(
        typed_cols | {f"has_{name}": isnotnull(name) for name in RULE_COLUMN_TYPES}
    )


def header_row_rules() -> list[rules.Rule]:
    """Return the row-level rules for the output of ``parse_rows_by_header``."""
    missing_conditions = {name: ~col(f"has_{name}") for name in RULE_COLUMN_TYPES}
    has_parse_error = any_of(
        col(f"has_{name}") & isnull(name) for name in RULE_COLUMN_TYPES
    )
    return [
        rules.Rule(PARSE_CHECK_ID, "unreadable_values", (), has_parse_error),
        *rules.row_rules(missing_conditions),
    ]


def _check_extra_column_nulls(
    lines: DataFrame, headers: DataFrame, line_counts: DataFrame
) -> DataFrame:
    """Run the null check on columns outside the extract schema. Only files with extra columns are split again."""
    extra_names = array_except("names", lit(EXTRACT_SCHEMA.names))
    extra_fields = transform(
        extra_names, lambda name: record(name=name, place=array_position("names", name))
    )
    layouts = headers.select(
        "file_name", size("names").alias("width"), extra_fields.alias("extras")
    )
    layouts = layouts.filter(size("extras") > 0)
    exploded = _split_valid_lines(lines, layouts).select(
        "file_name", "fields", inline("extras")
    )
    null_counts = (
        exploded.filter(_field_value(col("place")).isNull())
        .groupBy("file_name", "name")
        .count()
    )
    extra_columns = layouts.select(
        "file_name", explode("extras.name").alias("name")
    ).join(line_counts, "file_name")
    return extra_columns.join(null_counts, ["file_name", "name"], "left").select(
        "file_name",
        lit(rules.NULLS_CHECK).alias("check_id"),
        concat(lit("null_"), "name").alias("rule"),
        col("kept_lines").alias("rows_checked"),
        coalesce("count", lit(0)).alias("violations"),
    )


def build_header_rule_report(
    lines: DataFrame, headers: DataFrame, metrics: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the per-file rule report, given the ``compute_quality_metrics`` output for the rows parsed by header.

    A rule that requires an absent column fails with null counts. Check 0 counts malformed lines and unparseable values.
    """
    row_rules = header_row_rules()
    report = quality.build_file_rule_report(
        metrics, parse_rows_by_header(lines, headers), headers, products, row_rules
    )
    absent_columns = array_except(lit(EXTRACT_SCHEMA.names), "names")
    can_run = ~arrays_overlap(
        absent_columns, rules.required_columns(col("check_id"), col("rule"), row_rules)
    )
    count_cols = {
        name: when(can_run, col(name)) for name in ("rows_checked", "violations")
    }
    expected_column_results = (
        report.join(headers, "file_name")
        .withColumns(count_cols)
        .select(*report.columns)
        .drop("passed")
    )

    valid_counts = metrics.groupBy("file_name").agg(F.sum("rows").alias("kept_lines"))
    line_counts = headers.join(valid_counts, "file_name", "left").fillna(
        0, ["kept_lines"]
    )
    malformed_line_results = line_counts.select(
        "file_name",
        lit(PARSE_CHECK_ID).alias("check_id"),
        lit("unreadable_lines").alias("rule"),
        col("data_lines").alias("rows_checked"),
        (col("data_lines") - col("kept_lines")).alias("violations"),
    )
    results = union_all(
        [
            expected_column_results,
            malformed_line_results,
            _check_extra_column_nulls(lines, headers, line_counts),
        ]
    )
    return results.withColumn("passed", holds(col("violations") == 0))


def summarise_file_quality(report: DataFrame) -> DataFrame:
    """Summarise the output of ``build_header_rule_report`` as one validation result per file."""
    issue_count = count_if(~col("passed"))
    return report.groupBy("file_name").agg(
        F.max(when(col("rule") == "unreadable_values", col("rows_checked"))).alias(
            "rows_validated"
        ),
        lit(rules.NUM_CHECKS).alias("checks_run"),
        issue_count.cast("int").alias("issues_found"),
        (issue_count == 0).alias("ready_to_load"),
    )
