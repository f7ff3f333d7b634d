"""Sharding by extendible hashing.

A shard holds the rows whose key hash starts with the shard's prefix. Starting from a single bucket, each bucket is split
on the next bit until it fits the size limit. Shard assignment is therefore independent of row order and partitioning,
and when the corpus grows, only the shards that exceed the limit get new ids.

Rows with the same key have the same hash, so splitting cannot separate them. A hot key that exceeds the limit on its own
is written to overflow shards, which are split the same way on a hash whose low bits are salted with the row id.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    conv,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from loanlens.llm.staging import store
from loanlens.operators.frames import union_all
from loanlens.storage import scratch, write_table

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 60
ROW_NUMBER_BITS = 36
BITS_PER_PASS = 12
MAX_BROADCAST_SHARDS = 2_000_000


def row_bytes(rows: DataFrame) -> Column:
    """Estimate uncompressed row size: byte length of strings, binaries and nested values as JSON, 8 per other scalar."""

    def estimate_field_bytes(field) -> Column:
        column = rows[f"`{field.name}`"]
        if isinstance(field.dataType, StringType | BinaryType):
            return octet_length(column)
        return (
            lit(8)
            if isinstance(field.dataType, AtomicType)
            else octet_length(to_json(array(column)))
        )

    return reduce(
        add,
        (
            coalesce(estimate_field_bytes(field), lit(0)).cast("long")
            for field in rows.schema
        ),
    )


def _key_hash(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - HASH_BITS)


def _hash_prefix(hashes: Column, depth: Column | int) -> Column:
    return call_function("shiftright", hashes, HASH_BITS - lit(depth))


def _split_buckets(hashed_df: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return the buckets that splitting produces at the given depths. ``splits`` flags those that need another split."""
    deepest_buckets_df = hashed_df.groupBy(_hash_prefix(col("hash"), depths[-1])).agg(
        F.count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    aggregations = {
        "rows": F.sum("rows"),
        "bytes": F.sum("bytes"),
        "low": F.min("low"),
        "high": F.max("high"),
    }
    buckets_df = (
        deepest_buckets_df.withColumn("depth", explode(lit(list(depths))))
        .groupBy("depth", _hash_prefix(col("low"), col("depth")).alias("prefix"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )

    def needs_split(bucket) -> Column:
        return (bucket["bytes"] > max_bytes) & (bucket["low"] < bucket["high"])

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_stats = {
        name: agg_expr.over(sibling_window) for name, agg_expr in aggregations.items()
    }
    flagged_df = buckets_df.withColumns(
        {
            "splits": needs_split(buckets_df),
            "reached": (col("depth") == 0) | needs_split(parent_stats),
        }
    )
    return flagged_df.filter("reached").select(
        "depth", "prefix", "rows", "bytes", "splits"
    )


def _build_directory_from_hashes(hashed_df: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard directory twelve ``hash`` bits per pass, rereading only the buckets that still exceed ``max_bytes``."""
    with scratch(hashed_df.sparkSession) as persist_result:
        hashed_df = store(hashed_df, "hashes")
        shard_dfs, first_depth = [], 0
        for depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
            buckets_df = store(
                _split_buckets(hashed_df, range(first_depth, depth + 1), max_bytes),
                "buckets",
            )
            shard_dfs.append(buckets_df.filter(~col("splits")))
            pending_df = buckets_df.filter(
                col("splits") & (col("depth") == depth)
            ).select("prefix")
            if pending_df.isEmpty():
                break
            hashed_df = store(
                hashed_df.join(
                    pending_df,
                    _hash_prefix(col("hash"), depth) == col("prefix"),
                    "semi",
                ),
                "hashes",
            )
            first_depth = depth + 1
        directory_df = union_all(shard_dfs).select(
            expr("shiftleft(1L, depth) + prefix").alias("shard_id"),
            *("depth", "prefix", "rows", "bytes"),
            (col("bytes") > max_bytes).alias("oversized"),
        )
        return persist_result(directory_df, "directory")


def _broadcast_if_small(entries_df: DataFrame, count: int) -> DataFrame:
    return broadcast(entries_df) if count <= MAX_BROADCAST_SHARDS else entries_df


def build_directory(
    rows: DataFrame, key: str = "doc_id", max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return one row per shard: ``shard_id``, ``depth``, ``prefix``, ``rows``, ``bytes`` and ``oversized``.

    The id is a leading 1 bit followed by the ``depth`` prefix bits. Empty buckets are omitted, so an empty table has no
    shards. Rows with the same key, including null, stay together; if they alone exceed ``max_bytes``, they get their own
    bucket, flagged ``oversized``, which ``write_shards`` replaces with overflow shards.
    """
    return _build_directory_from_hashes(
        rows.select(_key_hash(key).alias("hash"), row_bytes(rows).alias("bytes")),
        max_bytes,
    )


def assign_shards(
    rows: DataFrame, directory_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard_id`` column, using null for rows with no matching bucket in the directory.

    The join key is the hash prefix at the directory's minimum depth, so each row is compared only with the few shards
    that share that prefix.
    """
    shard_count, min_depth = directory_df.agg(
        F.count("*"), coalesce(F.min("depth"), lit(0))
    ).first()
    entries_df = directory_df.select(
        expr(f"shiftright(prefix, depth - {min_depth})").alias("page"),
        "depth",
        "prefix",
        "shard_id",
    )
    hashed_df = rows.select(_key_hash(key).alias("hash"), struct("*").alias("row"))
    matches_page = _hash_prefix(col("hash"), min_depth) == col("page")
    matches_bucket = _hash_prefix(col("hash"), col("depth")) == col("prefix")
    joined_df = hashed_df.join(
        _broadcast_if_small(entries_df, shard_count),
        matches_page & matches_bucket,
        "left",
    )
    return joined_df.select(
        *(col("row")[name].alias(name) for name in rows.drop("shard_id").columns),
        "shard_id",
    )


def _build_overflow_shards(
    rows: DataFrame, key: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hot-key rows repartitioned by their negative ``shard_id``, and the directory of those overflow shards."""
    salt = xxhash64(monotonically_increasing_id()).bitwiseAND(
        (1 << ROW_NUMBER_BITS) - 1
    )
    salted_hash = _key_hash(key).bitwiseXOR(salt).alias("hash")
    # Materialise the salted rows so that their hashes stay stable if a downstream task is retried.
    hashed_df = store(
        rows.select(
            salted_hash, row_bytes(rows).alias("bytes"), struct("*").alias("row")
        ),
        "overflow",
    )
    directory_df = _build_directory_from_hashes(
        hashed_df.drop("row"), max_bytes
    ).withColumn("shard_id", -col("shard_id"))
    shard_count, depths = directory_df.agg(F.count("*"), collect_set("depth")).first()
    candidate_ids = array(
        *(-(_hash_prefix(col("hash"), depth) + (1 << depth)) for depth in depths)
    )
    candidates_df = hashed_df.select("row", explode(candidate_ids).alias("shard_id"))
    matched_df = candidates_df.join(
        _broadcast_if_small(directory_df.select("shard_id"), shard_count),
        "shard_id",
        "semi",
    )
    return (
        matched_df.select("row.*", "shard_id").repartition(shard_count, "shard_id"),
        directory_df,
    )


def write_shards(
    rows: DataFrame, path: str, key: str = "doc_id", max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``path/shards``, then ``path/directory``, and return the written rows.

    Any key, including null, whose rows exceed ``max_bytes`` is salted across overflow shards, even if the rows are exact
    duplicates. Overflow shards have negative ids and prefixes that start with the first 24 bits of the key hash. A shard
    is therefore ``oversized`` only if a single row exceeds the limit. Any existing ``shard_id`` column is replaced, and
    an empty table has no shards.
    """
    rows = rows.drop("shard_id")
    with scratch(rows.sparkSession):
        directory_df, is_hot_key = build_directory(rows, key, max_bytes), expr(
            "oversized AND rows > 1"
        )
        shard_count, hot_key_count = directory_df.agg(
            F.count("*"), count_if(is_hot_key)
        ).first()
        assigned_df, overflow_dfs = assign_shards(rows, directory_df, key), []
        if hot_key_count:
            hot_shards_df = _broadcast_if_small(
                directory_df.filter(is_hot_key).select("shard_id"), hot_key_count
            )
            salted_df, overflow_directory_df = _build_overflow_shards(
                assigned_df.join(hot_shards_df, "shard_id", "semi").drop("shard_id"),
                key,
                max_bytes,
            )
            assigned_df, overflow_dfs = assigned_df.join(
                hot_shards_df, "shard_id", "anti"
            ), [salted_df]
            directory_df = directory_df.filter(~is_hot_key).union(overflow_directory_df)
        # Use each shard's leading prefix bits as its partition id, so that only unusually deep shards share a task.
        partition_bits = shard_count.bit_length()
        partition_prefix = rpad(substr(F.bin("shard_id"), lit(2)), partition_bits, "0")
        partitioned_df = assigned_df.repartitionById(
            1 << partition_bits, conv(partition_prefix, 2, 10).cast("int")
        )
        written_df = write_table(
            union_all([*overflow_dfs, partitioned_df]),
            f"{path}/shards",
            partition_by="shard_id",
        )
        write_table(directory_df, f"{path}/directory")
    return written_df
