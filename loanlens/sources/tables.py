"""Locate and read the input tables in a data folder. Each is a Parquet file or folder named ``<name>.parquet``.

A loaded warehouse or a merge output can also be used as a data folder, provided it contains the tables a job reads.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from loanlens.operators.star import Star
from loanlens.schemas import INPUT_SCHEMAS
from loanlens.sources.csv_files import read_csv_lines
from loanlens.sources.merged_table import MergedTable
from loanlens.sources.monthly_history import read_reports
from loanlens.sources.versions import VersionStore
from loanlens.storage import exists

CSV_FOLDER = "loan_csv"
MERGED_TABLES = ("loan_book", "borrowers", "loan_history")
WAREHOUSE_TABLE_NAMES = {
    "loan_book": "fact_loan_payments",
    "borrowers": "dim_customer",
    "loan_products": "dim_product",
    "branches": "dim_branch",
}


def find_merged_versions(
    spark: SparkSession, data_dir: str, name: str
) -> VersionStore | None:
    """Find a merged table's version store in ``data_dir`` or ``data_dir/name``. Return None if there is none."""
    candidates = (
        VersionStore(spark, root)
        for root in (data_dir, f"{data_dir}/{name}")
        if name in MERGED_TABLES
    )
    declared = (store for store in candidates if store.is_declared(name))
    # The history table starts out empty; the other tables require an initial snapshot.
    return next(
        (store for store in declared if name == "loan_history" or store.complete()),
        None,
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of an input table."""
    if store := find_merged_versions(spark, data_dir, name):
        return store.root
    if name in WAREHOUSE_TABLE_NAMES and exists(
        spark, warehouse_path := f"{data_dir}/{WAREHOUSE_TABLE_NAMES[name]}"
    ):
        return warehouse_path
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema, avoiding a schema inference job."""
    if store := find_merged_versions(spark, data_dir, name):
        return (
            read_reports(store)
            if name == "loan_history"
            else MergedTable(spark, store.root, name).rows()
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        table_path(spark, data_dir, name)
    )


def _lazy_table(name: str) -> cached_property:
    return cached_property(lambda star: read_table(star.spark, star.data_dir, name))


class _StoredStar(Star):
    fact = _lazy_table("loan_book")
    customers = _lazy_table("borrowers")
    products = _lazy_table("loan_products")
    branches = _lazy_table("branches")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Lazily read the loan book and its customer, product and branch dimensions. Only accessed tables must exist."""
    return _StoredStar(spark, data_dir)


def delivery_path(spark: SparkSession, data_dir: str) -> str:
    """Return the CSV delivery's path: the ``loan_csv_lines`` table if it exists, otherwise ``loan_csv/``."""
    lines_path = table_path(spark, data_dir, "loan_csv_lines")
    return lines_path if exists(spark, lines_path) else f"{data_dir}/{CSV_FOLDER}"


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the delivered CSV files."""
    path = delivery_path(spark, data_dir)
    return (
        read_csv_lines(spark, path)
        if path.endswith(CSV_FOLDER)
        else read_table(spark, data_dir, "loan_csv_lines")
    )


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """Hash file metadata to detect added, removed or modified files under the paths. No file is opened."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
