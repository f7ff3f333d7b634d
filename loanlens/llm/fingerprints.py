"""Locality-sensitive document digests, based on the TLSH quartile scheme of Oliver, Cheng and Chen (2013).

A five-byte window slides over the text. Its last byte forms a triplet with each pair of the others, and the triplets
are counted in hash buckets. The digest stores the quartile of each bucket's count in two bits, so an edit changes only
the buckets whose counts cross a quartile boundary.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    conv,
    isnotnull,
    least,
    lit,
    shiftright,
    substring,
    when,
    zip_with,
)

from loanlens.functions.columns import ColumnOrName
from loanlens.llm.texts import map_texts, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
WINDOW = 5
CHUNK_BYTES = 8192
LENGTH_STEPS_PER_DOUBLING = 4
RATIO_STEPS = 32

# (cost per unit of difference, maximum cost) for each header field: the length and the two quartile ratios.
HEADER_COSTS = ((8, 96), (2, 16), (2, 16))
# Uncorrelated buckets cost 13/8 on average, so a higher cost carries no extra information.
MAX_BODY_COST = BUCKETS * 13 // 8
MAX_DIFFERENCE = MAX_BODY_COST + sum(max_cost for _, max_cost in HEADER_COSTS)

_TRIPLETS = [(*offsets, WINDOW - 1) for offsets in combinations(range(WINDOW - 1), 2)]
_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in triplet)] for triplet in _TRIPLETS],
    np.uint64,
)
_MULTIPLIERS = mix64(_MASKS) | 1
_LOW_BITS = 0x55555555


def _bucket_counts(text: bytes) -> np.ndarray:
    padded = bytes(WINDOW - 1) + text + bytes(8)
    windows = np.ndarray(len(text), "<u8", padded, strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), CHUNK_BYTES):
        triplets = windows[start : start + CHUNK_BYTES].copy() & _MASKS
        triplets *= _MULTIPLIERS
        triplets >>= 64 - BUCKET_BITS
        counts += np.bincount(triplets.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _compute_digests(texts: pa.StringArray) -> pa.StringArray:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    counts = np.array([_bucket_counts(text) for text in encoded_texts]).reshape(
        -1, BUCKETS
    )
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_codes = (counts[:, None, :] > quartiles[:, :, None]).sum(
        axis=1, dtype=np.uint8
    )
    log_lengths = (
        np.log2([len(text) + 1 for text in encoded_texts]) * LENGTH_STEPS_PER_DOUBLING
    )
    ratios = quartiles[:, :2] * RATIO_STEPS // np.maximum(quartiles[:, 2:], 1)
    body = quartile_codes.reshape(-1, BUCKETS // 4, 4) @ np.array(
        [64, 16, 4, 1], np.uint8
    )
    digests = np.column_stack([log_lengths, ratios, body]).astype(np.uint8)
    return pa.array([digest.tobytes().hex() for digest in digests], pa.string())


def fingerprint(text_col: str = "text") -> Column:
    """Compute the digest of a whole text as 134 hex digits: log-scaled length, two quartile ratios and bucket quartiles.

    Equal texts have equal digests, and any length is supported. Null is treated as empty text, whose digest is all zeros.
    """
    return map_texts(_compute_digests, "string", text_col)


def with_fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint(text_col))


def _read_digest_field(digest: ColumnOrName, offset: int, num_bytes: int) -> Column:
    return conv(substring(digest, 2 * offset + 1, 2 * num_bytes), 16, 10).cast("long")


def _packed_bucket_distance(first: Column, second: Column) -> Column:
    """Sum the costs between packed quartile codes: 1 if adjacent, 2 if two apart and 6 if three apart."""

    def mask_low_bits(bits: Column) -> Column:
        return bits.bitwiseAND(_LOW_BITS)

    diff_bits = first.bitwiseXOR(second)
    low_diff = mask_low_bits(diff_bits)
    high_diff = mask_low_bits(shiftright(diff_bits, 1))
    outer_quartile = bitwise_not(first.bitwiseXOR(shiftright(first, 1)))
    two_apart = high_diff.bitwiseAND(bitwise_not(low_diff))
    three_apart = high_diff.bitwiseAND(low_diff).bitwiseAND(outer_quartile)
    return bit_count(low_diff) + 2 * bit_count(two_apart) + 5 * bit_count(three_apart)


def fingerprint_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIFFERENCE``; null if either is null."""

    def cap_cost(cost: Column, max_cost: int) -> Column:
        return least(cost, lit(max_cost))

    def read_body(digest: ColumnOrName) -> Column:
        return array(
            *(
                _read_digest_field(digest, len(HEADER_COSTS) + offset, 4)
                for offset in range(0, BUCKETS // 4, 4)
            )
        )

    body_costs = zip_with(read_body(first), read_body(second), _packed_bucket_distance)
    total = cap_cost(
        aggregate(body_costs, lit(0), lambda acc, cost: acc + cost), MAX_BODY_COST
    )
    for offset, (unit_cost, max_cost) in enumerate(HEADER_COSTS):
        total += cap_cost(
            unit_cost
            * F.abs(
                _read_digest_field(first, offset, 1)
                - _read_digest_field(second, offset, 1)
            ),
            max_cost,
        )
    return when(isnotnull(first) & isnotnull(second), total.cast("int"))


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (equal)."""
    return 1 - fingerprint_distance(first, second) / MAX_DIFFERENCE
