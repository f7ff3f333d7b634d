"""Read and write loan CSV files: UTF-8, header row, comma-delimited, ISO dates, nulls empty, inner quotes doubled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    locate,
    monotonically_increasing_id,
    raise_error,
    replace,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanlens.functions.csv_fields import format_plain_decimal
from loanlens.schemas import EXTRACT_SCHEMA
from loanlens.storage import absolute_path, materialize

MAX_BROADCAST_BLOCKS = 4_000_000

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_loans_csv(loans: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write loans to a folder of CSV files, each with a header. Empty strings and nulls are written identically."""
    formatted = {
        name: format_plain_decimal(name)
        for name, type_name in loans.dtypes
        if type_name == "double"
    }
    loans.withColumns(formatted).write.mode(mode).options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue=""
    ).csv(path)


def read_loans_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = EXTRACT_SCHEMA,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read trusted CSV files, applying the schema by column position and failing fast on malformed values.

    ``quoted_line_breaks`` allows multiline fields, but prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST")
    return (
        reader.options(multiLine=True, lineSep="\n") if quoted_line_breaks else reader
    ).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of unknown schema, taking column names from the header and inferring types from all values."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)


def with_file_position(text_df: DataFrame, folder: str) -> DataFrame:
    """Return batch or streaming text lines with their file path relative to ``folder`` and block start offset."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    prefix = f"{absolute_path(text_df.sparkSession, folder)}/"
    relative_path = substr(path, locate(prefix, path) + len(prefix))
    return text_df.select(
        when(path.contains(prefix), relative_path).otherwise(path).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("raw_line"),
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, without copying or shuffling their text.

    A scan assigns consecutive IDs to a block's lines in file order. The first scan counts the lines per block, and the
    second offsets the IDs by the line count of the file's preceding blocks. The offset table holds four numbers per
    block and is broadcast for up to ``MAX_BROADCAST_BLOCKS`` blocks. Both scans must use the same file splits;
    otherwise the second raises an error.
    """
    spark = df.sparkSession
    # Pin this setting: its default depends on the executor count, which can change between the scans.
    if not spark.conf.get(_MIN_PARTITIONS_CONF, None):
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    block_key = xxhash64("file_name", "block")
    lines = df.withColumn("id", monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    last_line = F.sum(col("last_id") - col("first_id") + 1).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = (last_line - col("last_id")).alias("shift")
    offsets = materialize(
        blocks.select(block_key.alias("place"), "first_id", "last_id", offset), "shifts"
    )
    if offsets.count() <= MAX_BROADCAST_BLOCKS:
        offsets = broadcast(offsets)
    id_in_range = col("id").between(col("first_id"), col("last_id"))
    mismatch_error = raise_error(
        concat("file_name", lit(" was cut or changed after its lines were counted"))
    )
    line_no = (
        when(id_in_range, col("id") + col("shift"))
        .otherwise(mismatch_error)
        .alias("line_no")
    )
    return (
        lines.withColumn("place", block_key)
        .join(offsets, "place", "left")
        .select("file_name", line_no, "raw_line")
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files, including malformed ones, as rows of ``file_name``, ``line_no`` and ``raw_line``."""
    return with_line_numbers(
        with_file_position(spark.read.text(folder, recursiveFileLookup=True), folder)
    )
