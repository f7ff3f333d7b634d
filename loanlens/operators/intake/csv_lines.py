"""Parsing of input CSV files, represented as rows of ``file_name``, ``line_no`` and ``raw_line``.

Each line is processed independently, so one large file parallelizes as well as many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from loanlens.functions.columns import first_match
from loanlens.functions.csv_fields import parse_value, split_fields, unescape
from loanlens.functions.money import amount_of, sum_money
from loanlens.schemas import EXTRACT_SCHEMA

SKIPPED = "skipped"
STAGED = "staged"
REJECTED = "rejected"

# Null markers written by export tools. Type inference treats them as missing; staging treats them as literal text.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Candidate column types, narrowest first, each mapped to its compatible value types.
INFERRED_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "date": ("date",),
}


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, which is null if the line is malformed."""
    # The generator ensures each line is split once; a plain column would be inlined into every filter on a field.
    return lines.withColumn("fields", explode(array(split_fields("raw_line"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line against the extract schema and assign its ``outcome``.

    Headers and empty lines are skipped. A staged line has the extract's typed columns; a rejected one keeps its
    ``raw_line`` and has a ``reason``.
    """
    num_fields = len(EXTRACT_SCHEMA)
    is_data_line = (col("line_no") != 1) & (col("raw_line") != "")
    fields = col("fields")
    raw_values = {
        name: get(fields, index) for index, name in enumerate(EXTRACT_SCHEMA.names)
    }
    column_types = {
        field.name: field.dataType.simpleString() for field in EXTRACT_SCHEMA
    }
    type_errors = (
        when(
            (raw_values[name] != "") & isnull(name),
            f"{name} is not a valid {type_name}",
        )
        for name, type_name in column_types.items()
        if type_name != "string"
    )
    # array_compact keeps this out of the parser's generated method, which would otherwise be too large to JIT-compile.
    reason = (
        when(fields.isNull(), "misplaced quote")
        .when(
            size(fields) != num_fields,
            concat(size(fields), lit(f" fields instead of {num_fields}")),
        )
        .otherwise(get(array_compact(array(*type_errors)), 0))
    )
    is_rejected = col("reason").isNotNull()
    return (
        with_fields(lines)
        .withColumns(
            {
                name: parse_value(raw_values[name], type_name)
                for name, type_name in column_types.items()
            }
        )
        .withColumn("reason", when(is_data_line, reason))
        .select(
            "file_name",
            "line_no",
            *EXTRACT_SCHEMA.names,
            when(is_rejected, col("raw_line")).alias("raw_line"),
            "reason",
            when(is_rejected, REJECTED)
            .when(is_data_line, STAGED)
            .otherwise(SKIPPED)
            .alias("outcome"),
        )
    )


def get_staged_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the staged rows with their source file, line number and typed values."""
    return parsed_lines.filter(col("outcome") == STAGED).select(
        "file_name", "line_no", *EXTRACT_SCHEMA.names
    )


def get_quarantined_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number, raw text and rejection reason."""
    return parsed_lines.filter(col("outcome") == REJECTED).select(
        "file_name", "line_no", "raw_line", "reason"
    )


def count_lines_by_file(parsed_lines: DataFrame) -> DataFrame:
    """Count every line of each file as skipped, staged or rejected, and sum the staged principal."""
    outcome = col("outcome")
    return parsed_lines.groupBy("file_name").agg(
        *(
            count_if(outcome == name).alias(f"{name}_lines")
            for name in (SKIPPED, STAGED, REJECTED)
        ),
        amount_of(sum_money("loan_amount", outcome == STAGED)).alias("staged_exposure"),
    )


def line_counts_from_metrics(metrics: DataFrame) -> DataFrame:
    """Return staged and rejected line counts per file from ``rows`` counts pre-aggregated by file and outcome."""
    counts = {
        name: when(col("outcome") == name, col("rows")).otherwise(0)
        for name in (STAGED, REJECTED)
    }
    return metrics.groupBy("file_name").agg(
        *(F.sum(count).alias(f"{name}_lines") for name, count in counts.items())
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the missing values for each column of each file.

    Lines that are malformed or whose field count differs from the header's are ignored. Values are aggregated by field
    count before being joined to the header, which avoids joining every line to its file.
    """
    join_keys = ["file_name", "width", "index"]

    def explode_fields(selected_lines):
        split_lines = with_fields(selected_lines.filter(col("raw_line") != ""))
        with_field_count = split_lines.select(
            "file_name", "fields", size("fields").alias("width")
        )
        return with_field_count.select(
            "file_name", "width", posexplode("fields").alias("index", "text")
        )

    is_header = col("line_no") == 1
    raw_value = col("text")
    # Numbers and dates start with a minus sign or a digit, so the range check skips pattern matching for most strings.
    narrowest_type = first_match(
        [
            (raw_value.isin(*MISSING_MARKERS), "missing"),
            (~raw_value.between("-", ":"), "string"),
            *(
                (parse_value(raw_value, name).isNotNull(), name)
                for name in INFERRED_TYPES
            ),
        ]
    ).otherwise("string")

    def count_values(*types):
        return F.sum(when(col("type").isin(*types), col("count")).otherwise(0))

    value_count = count_values("string", *INFERRED_TYPES)
    inferred_type = first_match(
        (count_values(*value_types) == value_count, name)
        for name, value_types in INFERRED_TYPES.items()
    )
    type_counts = (
        explode_fields(lines.filter(~is_header))
        .groupBy(*join_keys, narrowest_type.alias("type"))
        .count()
    )
    return (
        explode_fields(lines.filter(is_header))
        .join(type_counts, join_keys, "left")
        .groupBy(
            "file_name",
            (col("index") + 1).alias("column_no"),
            unescape(raw_value).alias("column_name"),
        )
        .agg(
            coalesce(when(value_count > 0, inferred_type), lit("string")).alias(
                "inferred_type"
            ),
            value_count.alias("value_count"),
            count_values("missing").alias("missing_count"),
        )
    )
