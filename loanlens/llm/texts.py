"""Arrow text utilities for Spark tasks: size-bounded slicing, dictionary encoding of words, and n-gram hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

ARROW_BATCH_BYTES = 8 << 20
SLICE_BYTES = 2 << 20

# SplitMix64 constants: the two finaliser multipliers and the increment.
_MIX_FIRST, _MIX_SECOND, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.conf.get(config_key, None):
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each holding at most ``limit`` bytes plus one text that may be longer."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // limit)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterator[pa.RecordBatch], text_col: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``iter_slices`` to ``text_col``, releasing memory after each input batch."""
    for batch in batches:
        for row_slice in iter_slices(batch[text_col], limit):
            yield batch[row_slice]
        release_memory()


def map_texts(
    func: Callable[[pa.StringArray], pa.Array], result_type: str, text_col: str
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, one slice at a time. Nulls are treated as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice].cast(pa.string())) for row_slice in iter_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, result_type)(sanitise_text(text_col))


def compress_text(text_col: str) -> Column:
    """Compress a text column with Zstandard, which gives smaller shuffles for prose than Spark's default codec."""

    def compress(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            map(
                zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()
            ),
            pa.binary(),
        )

    return map_texts(compress, "binary", text_col)


def decompress(compressed: pa.Array) -> pa.Array:
    """Decompress the output of ``compress_text`` back to strings."""
    return pa.array(
        map(
            zstandard.ZstdDecompressor().decompress,
            (value.as_py() for value in compressed),
        ),
        pa.string(),
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, values.offset * 4
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the numbers between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def spell(self, vocab_token_ids: pa.BinaryArray) -> pa.ListArray:
        """Return each text's token ids, given each vocabulary word's token ids as packed 32-bit integers."""
        data, byte_offsets = get_bytes_and_offsets(vocab_token_ids.take(self.codes))
        return pa.ListArray.from_arrays(
            byte_offsets[self.offsets] // 4, data.view("<i4")
        )


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(non_empty),
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def hash_ngrams(
    token_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    count = max(len(token_hashes) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for position in range(n):
        hashes *= _GOLDEN
        hashes += token_hashes[position : position + count]
    in_same_text = text_indices[:count] == text_indices[n - 1 :]
    return mix64(hashes[in_same_text]), text_indices[:count][in_same_text]
