"""Best-fit bin packing of pieces into sequences, in bulk-synchronous rounds.

Each round sorts the pending pieces and the gaps (remaining capacity) of all sequences together by descending size. A
sweep over that order matches each piece to the smallest gap that fits it and is not already assigned to a longer piece.
This is bracket matching with gaps as opening brackets, so a distributed prefix sum gives each entry its nesting level,
and matching entries are adjacent within a level. Pieces that compete for a gap are therefore assigned in rank order.
The gaps are then updated for the next round.

New sequences are opened only when a lower bound proves them necessary. A gap that fits several of the longest pending
pieces is split into that many slots, so the number of rounds depends on the spread of the lengths, not the number of
pieces.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    array_sort,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from loanlens.llm.staging import store
from loanlens.operators.frames import union_all
from loanlens.operators.skew import get_shuffle_partitions
from loanlens.storage import scratch

RANGES_PER_PARTITION = 2

# A round's state has one row per pending piece (null sequence_id), gap (null item) and newly placed piece (both set).
_WAITING = "sequence_id IS NULL"
_GAP = "item IS NULL"
_PLACED = "item IS NOT NULL AND sequence_id IS NOT NULL"


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    return counts[::-1].cumsum()[::-1]


@dataclass
class _Census:
    """Histograms of pending piece sizes and gap sizes, indexed from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        size = when(col("size").between(1, capacity), col("size"))
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, length, count in (
            state.filter(f"NOT ({_PLACED})").groupBy(expr(_GAP), size).count().collect()
        ):
            if length is None:
                raise ValueError(
                    f"a piece is longer than the capacity of {capacity}; cut it first"
                )
            counts[int(is_gap), length] = count
        return cls(*counts)

    @property
    def lengths(self) -> list[int]:
        return np.flatnonzero(self.pieces).tolist()

    def sequences_missing(self) -> int:
        """Return a lower bound on the new sequences needed, based on the token and piece counts above each size."""
        capacity = len(self.gaps) - 1
        sizes = np.arange(len(self.gaps))
        pieces = _suffix_sums(self.pieces)
        gaps = _suffix_sums(self.gaps)
        token_bound = -(
            -_suffix_sums((self.pieces - self.gaps) * sizes).max() // capacity
        )
        count_bound = max(
            -((gaps[size::size].sum() - pieces[size]) // (capacity // size))
            for size in self.lengths
        )
        return int(max(0, token_bound, count_bound))

    def slots_per_gap(self) -> int:
        """Return the maximum number of slots needed per gap to give every pending piece a slot."""
        longest = self.lengths[-1]
        return (
            int(
                np.searchsorted(
                    _suffix_sums(self.gaps)[longest::longest].cumsum(),
                    self.pieces.sum(),
                )
            )
            + 1
        )

    def stripes(self, num_partitions: int) -> dict[int, int]:
        """Return the number of salt buckets for each frequent size, so that no size overloads a single task."""
        longest = self.lengths[-1]
        sizes = np.arange(len(self.gaps))
        extra_slots = np.clip(sizes // longest, 1, self.slots_per_gap()) - 1
        counts = self.pieces + np.bincount(
            sizes - extra_slots * longest, self.gaps, len(sizes)
        )
        counts[longest] += extra_slots @ self.gaps
        num_buckets = (
            (counts / counts.sum() * RANGES_PER_PARTITION * num_partitions + 1)
            .astype(int)
            .tolist()
        )
        return {size: count for size, count in enumerate(num_buckets) if count > 1}


def _split_gaps_into_slots(gaps: DataFrame, histogram: _Census) -> DataFrame:
    """Split each usable gap into slots sized for the longest pending piece; the first slot also gets the remainder."""
    shortest = histogram.lengths[0]
    longest = histogram.lengths[-1]
    num_extra = expr(
        f"int(least(greatest(size div {longest}, 1), {histogram.slots_per_gap()})) - 1"
    )
    sizes = array_prepend(
        array_repeat(lit(longest).cast("long"), num_extra),
        col("size") - num_extra * longest,
    )
    usable_gaps = gaps.filter(col("size") >= shortest)
    return usable_gaps.select(
        "sequence_id", col("size").alias("gap"), posexplode(sizes).alias("slot", "size")
    )


def _with_nesting_levels(entries: DataFrame, salt_buckets: dict[int, int]) -> DataFrame:
    """Add each entry's sweep ``range`` and nesting ``level``. Slots sort before pieces of the same size."""
    is_piece = col("item").isNotNull().cast("long")
    step = 1 - 2 * is_piece
    # List only the frequent sizes: Spark duplicates this expression throughout the plan and retains the plan string.
    map_args = ", ".join(f"{size}L, {count}" for size, count in salt_buckets.items())
    num_buckets = (
        expr(f"coalesce(map({map_args})[size], 1)") if salt_buckets else lit(1)
    )
    salt = pmod(xxhash64("item", "sequence_id", "slot"), num_buckets)
    salted = entries.withColumn(
        "range",
        (is_piece - 2 * col("size")) * max(salt_buckets.values(), default=1) + salt,
    )
    # There are two ranges per size and a few per shuffle partition, so this global window and its broadcast stay small.
    totals = salted.groupBy("range").agg(F.sum(step).alias("total")).coalesce(1)
    prefix_sums = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("carry"),
    )
    rank = row_number().over(
        Window.partitionBy("range").orderBy("item", "sequence_id", "slot")
    )
    return salted.join(broadcast(prefix_sums), "range").withColumn(
        "level", col("carry") + step * rank + is_piece
    )


def _match_pieces_to_slots(entries: DataFrame) -> DataFrame:
    """Assign each piece the sequence and gap of the preceding slot on its level. A level has two entries per size."""

    def fill_from_previous(name: str) -> Column:
        return coalesce(
            name, lag(name).over(Window.partitionBy("level").orderBy("range"))
        ).alias(name)

    matched = entries.select(
        "item",
        "size",
        "slot",
        fill_from_previous("sequence_id"),
        fill_from_previous("gap"),
    )
    return matched.filter("item IS NOT NULL OR slot = 0")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Append newly matched pieces to their sequences and subtract their sizes from the gaps."""
    window = Window.partitionBy("sequence_id", when(expr(_WAITING), col("item")))
    allocated = F.sum(when(expr(_GAP), 0).otherwise(col("size"))).over(
        window.orderBy(asc_nulls_last("item"))
    )
    return (
        matched.withColumn("left", col("gap") - allocated)
        .select(
            "item",
            when(expr(_GAP), col("left")).otherwise(col("size")).alias("size"),
            "sequence_id",
            when(expr(_PLACED), capacity - col("left") - col("size")).alias("offset"),
        )
        .filter("size > 0")
    )


def _compute_placements(sizes: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``item``."""
    null_long = lit(None).cast("long")
    rounds = [sizes.withColumns({"sequence_id": null_long, "offset": null_long})]
    opened = 0
    while (histogram := _Census.of(state := rounds[-1], capacity)).lengths:
        to_open = histogram.sequences_missing()
        new = sizes.sparkSession.range(opened, opened + to_open).selectExpr(
            "id AS sequence_id", f"{capacity}L AS size"
        )
        opened += to_open
        histogram.gaps[capacity] += to_open
        slots = _split_gaps_into_slots(
            state.filter(_GAP).select(*new.columns).union(new), histogram
        )
        entries = (
            state.filter(_WAITING)
            .select("item", "size")
            .unionByName(slots, allowMissingColumns=True)
        )
        with_levels = _with_nesting_levels(
            entries, histogram.stripes(get_shuffle_partitions(sizes))
        )
        rounds.append(
            store(_update_gaps(_match_pieces_to_slots(with_levels), capacity), "round")
        )
    return union_all(rounds).filter(_PLACED).drop("size")


def pack_best_fit(
    pieces: DataFrame, capacity: int, length: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that each sequence's pieces are contiguous from 0 and fit the capacity.

    Existing columns with those names are overwritten; all others are preserved and shuffled only once. Duplicate rows
    are placed separately. Rows with a null or non-positive length use no capacity and get nulls; a length above the
    capacity raises ``ValueError``. Empty input returns no rows. Ties between equal-length pieces follow input order.
    """
    indexed = pieces.select(
        monotonically_increasing_id().alias("item"),
        col(length).cast("long").alias("size"),
        struct("*").alias("row"),
    )
    items = store(indexed, "pieces")
    with scratch(pieces.sparkSession) as persist:
        placements = persist(
            _compute_placements(
                items.select("item", "size").filter("size > 0"), capacity
            ),
            "places",
        )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    )
    return items.join(placements, "item", "left").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def concat_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """Return one row per sequence with its pieces' concatenated binary ``ids`` and their start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", col(ids).alias("ids"))))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return sequences.select(
        "sequence_id", concatenated.alias("ids"), col("pieces.offset").alias("offsets")
    )
