"""Change detection and upserts from a source into a target table. Both must have one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from loanlens.functions.ageing import bucket_label, bucket_rank
from loanlens.functions.columns import record
from loanlens.functions.money import amount_of, pooled
from loanlens.operators.frames import union_all
from loanlens.operators.joins import can_broadcast, split_by_bloom_filter
from loanlens.operators.star import Star
from loanlens.policy import UNKNOWN_BUCKET

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def detect_changes(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows with their ``change_type`` and, for updates, the target values as ``previous``.

    Only the target rows that may match a source key are shuffled.
    """
    values = struct(*(name for name in source.columns if name != key))
    candidates, _ = split_by_bloom_filter(target, source, [key])
    previous = col("previous")
    change_type = (
        when(previous.isNull(), INSERTED)
        .when(previous == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = source.join(candidates.select(key, values.alias("previous")), key, "left")
    return joined.withColumns(
        {"change_type": change_type, "previous": when(previous != values, previous)}
    )


def upsert_rows(
    target: DataFrame, source: DataFrame, key: str, source_keys: DataFrame | None = None
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key. Most unmatched target rows pass through without a shuffle.

    If ``source`` is expensive to compute, pass a materialized table with the same keys as ``source_keys``. It may omit
    keys that are not in ``target``.
    """
    keys = (source if source_keys is None else source_keys).select(key)
    if can_broadcast(keys):
        return target.join(broadcast(keys), key, "left_anti").unionByName(source)
    candidates, unmatched = split_by_bloom_filter(target, keys, [key])
    return union_all([unmatched, candidates.join(keys, key, "left_anti"), source])


def bucket_changes(opening: Star, closing: Star, changes: DataFrame) -> DataFrame:
    """Return each bucket's loan count and exposure before and after a merge, with its inserts and moves in and out."""

    def build_entry(counter_name: str, dpd_col: str = "dpd") -> Column:
        return record(
            bucket_rank=bucket_rank(dpd_col),
            loans=1,
            exposure_total=None,
            counts_in=counter_name,
        )

    is_inserted = col("change_type") == INSERTED
    bucket_changed = (col("change_type") == UPDATED) & ~equal_null(
        bucket_rank(), bucket_rank("previous.dpd")
    )
    insert_entries = array(build_entry("inserted_loans"))
    move_entries = array(
        build_entry("moved_in"), build_entry("moved_out", "previous.dpd")
    )
    movements = changes.filter(is_inserted | bucket_changed).select(
        inline(when(is_inserted, insert_entries).otherwise(move_entries))
    )
    balances = (
        star.totals(["bucket_rank"], ["loans", "exposure_total"]).withColumn(
            "counts_in", lit(name)
        )
        for name, star in (("opening_loans", opening), ("closing_loans", closing))
    )
    entries = union_all([*balances, movements])
    counts_in = col("counts_in")
    counter_names = (
        "opening_loans",
        "inserted_loans",
        "moved_in",
        "moved_out",
        "closing_loans",
    )
    return entries.groupBy(
        coalesce(bucket_label("bucket_rank"), lit(UNKNOWN_BUCKET)).alias("dpd_bucket")
    ).agg(
        *(
            coalesce(F.sum(when(counts_in == name, col("loans"))), lit(0)).alias(name)
            for name in counter_names
        ),
        amount_of(pooled("exposure_total", counts_in == "opening_loans")).alias(
            "opening_exposure"
        ),
        amount_of(pooled("exposure_total", counts_in == "closing_loans")).alias(
            "closing_exposure"
        ),
    )
