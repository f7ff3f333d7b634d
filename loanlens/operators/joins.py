"""A skew-resistant many-to-one join for when one key, such as a corporate customer, dominates the portfolio."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from loanlens.operators.skew import find_hot_keys
from loanlens.storage import materialize

BLOOM_FILTER_MAX_WORDS = 1 << 21
BLOOM_FILTER_NUM_HASHES = 3


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame. For a full table scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame if needed to get a reliable broadcast size check.

    Spark estimates a filter or an aggregate at about the size of its input. If that estimate exceeds the broadcast
    threshold, the DataFrame is materialized so that its actual size decides whether it is broadcast.
    """
    return df if can_broadcast(df) else materialize(df, "lookup")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    origin: DataFrame,
    spread_by: str,
    sample: DataFrame | None,
    tasks: int | None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) and replicating their lookup rows for each salt value."""
    key_hash = F.hash(*(col(key).cast(df.schema[key].dataType) for key in join_keys))
    hot_keys = find_hot_keys(origin, key_hash, sample)
    num_salts = lit(1) if hot_keys is None else coalesce("_salts", lit(1))
    if hot_keys is not None:
        df, lookup_df = (
            side.join(hot_keys, key_hash == col("_hot_hash"), "left")
            for side in (df, lookup_df)
        )
    # The spread_by column distinguishes rows within an input partition, and the partition ID distinguishes identical
    # rows across partitions. Unlike a random number or a row counter, both are deterministic on task retry.
    row_hash = xxhash64(
        spark_partition_id(), *([spread_by] if spread_by in df.columns else [])
    )
    salted = df.withColumn("_salt", pmod(row_hash, num_salts).cast("int"))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    # XOR with the key hash makes the salt a high-cardinality leading sort key.
    salted_hash = key_hash.bitwiseXOR(col("_salt"))
    left, right = (
        side.withColumn("_salt", salted_hash).drop("_hot_hash", "_salts")
        for side in (salted, replicated)
    )
    if tasks:
        left, right = (
            side.repartition(tasks, "_salt", *join_keys) for side in (left, right)
        )
    return left.join(right, ["_salt", *join_keys], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    spread_by: str = "loan_id",
    sample: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key; ``how`` is ``inner`` or ``left``.

    A lookup table within the broadcast threshold is broadcast. A larger one is shuffled, with hot keys salted; if
    ``df`` is within the threshold instead, only the matching lookup rows are shuffled.

    If ``df`` is expensive to compute, pass the source of all its keys as ``origin`` to size and sample that instead.
    ``spread_by`` is the column hashed to salt rows that share a key. Passing ``sample_rows`` of the origin as
    ``sample`` saves a scan. ``tasks`` sets the number of shuffle partitions for both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    origin = df if origin is None else origin
    if can_broadcast(origin):
        lookup_df = lookup_df.join(
            broadcast(origin.select(*join_keys).distinct()), join_keys, "left_semi"
        )
    return _salted_join(df, lookup_df, join_keys, how, origin, spread_by, sample, tasks)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    The keys are broadcast as a Bloom filter of at most ``BLOOM_FILTER_MAX_WORDS`` words, regardless of key count. The
    false positive rate stays within 1% up to about ten million keys. Both sides must have the same key types.
    """
    key_hash = xxhash64(*on)

    def bit_mask(index: int) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, 32 + 6 * index).cast("int"),
        )

    word_index = key_hash.bitwiseAND(BLOOM_FILTER_MAX_WORDS - 1)
    key_mask = reduce(
        lambda a, b: a.bitwiseOR(b), map(bit_mask, range(BLOOM_FILTER_NUM_HASHES))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    has_all_bits = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return tuple(
        df.join(broadcast(bloom_filter), has_all_bits, how)
        for how in ("left_semi", "left_anti")
    )
