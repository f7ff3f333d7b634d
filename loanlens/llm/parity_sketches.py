"""Parity sketches of word shingles, computed on executors for the Jaccard similarity join.

Each shingle is hashed and XORed into one position of a sketch. Shared shingles cancel out between two sketches, so
their Hamming distance is at most the size of the sets' symmetric difference. The join sketch uses 64-bit cells, which
make selective join keys; the filter sketch uses single bits, which are cheap to compare.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanlens.llm.texts import hash_ngrams, hash_strings, mix64, split_words

BAND_BITS = 5
SMALLEST_BAND = 7
FILTER_BITS_PER_SHINGLE = 8


def _size_band(size: int) -> int:
    """Return the lowest band b, at least ``SMALLEST_BAND``, such that ``size < 2**b``."""
    return max(size.bit_length(), SMALLEST_BAND)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their sets of ``words``-word shingles is at least ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether the exact Jaccard similarity, computed without hashing, meets the threshold."""

        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[start:] for start in range(min(self.words, len(words)))))
            )

        left = get_shingles(left_text)
        right = get_shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        # Zero-pad non-empty texts that are shorter than one shingle.
        padding = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        tokens = np.insert(
            hash_strings(words.vocabulary)[words.codes],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        hashes, text_indices = hash_ngrams(
            tokens, np.repeat(np.arange(len(texts)), counts + padding), self.words
        )
        for start, stop in pairwise(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
        ):
            sorted_hashes = np.sort(hashes[start:stop])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )

    def _max_difference(self, smaller_size: int) -> int:
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def cell_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, join keys, spare key count) for each band that may hold a similar set of equal or smaller size.

        A key is the hash of a non-zero cell, with the band in its low bits. Similar sets differ in at most d cells, so
        by the pigeonhole principle they still share a key if each keeps only its first d + 1 in any global order
        (prefix filtering). Sets with fewer non-zero cells may share none, so they also get the band as a fallback key.
        """
        size = len(shingles)
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        for band in (
            range(_size_band(min_match_size), _size_band(size) + 1) if size else ()
        ):
            cells = np.zeros(max(2 * self._max_difference(1 << band), 1), np.uint64)
            np.bitwise_xor.at(
                cells, ((shingles >> 32) * len(cells) >> 32).view(np.int64), shingles
            )
            keys = (mix64(cells[cells != 0]) << BAND_BITS | band).view(np.int64)
            num_spare = len(keys) - self._max_difference(min(size, (1 << band) - 1)) - 1
            yield band, (keys if num_spare >= 0 else np.append(keys, band)), max(
                num_spare, 0
            )

    def describe(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the ``size``, 128-bit ``digest`` and per-band ``spare`` key count of each text's shingle set."""
        fields = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "spare": pa.map_(pa.int32(), pa.int32()),
        }
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                [(band, spare) for band, _, spare in self.cell_keys(hashes)],
            )
            for hashes in self.sets(texts)
        ]
        return pa.array(rows, pa.struct(fields))

    def filter_sketches(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return each text's bit sketch. XOR-folding a sketch in half gives the sketch for the next lower band."""

        def build_sketch(shingles: np.ndarray) -> bytes:
            bits = np.zeros(
                FILTER_BITS_PER_SHINGLE << _size_band(len(shingles)), np.uint8
            )
            np.bitwise_xor.at(bits, (shingles % len(bits)).view(np.int64), 1)
            return np.packbits(bits).tobytes()

        return pa.array(
            [build_sketch(hashes) for hashes in self.sets(texts)], pa.binary()
        )

    def slack(
        self, sketches: np.ndarray, sizes: np.ndarray, probe_index: int
    ) -> np.ndarray:
        """Return the threshold margin of each sketch's Hamming distance from the probe. Negative means dissimilar."""
        distance = np.bitwise_count(sketches ^ sketches[probe_index]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(distance, np.abs(sizes - sizes[probe_index]))
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator - numerator) * (sizes + sizes[probe_index]) - (
            denominator + numerator
        ) * min_difference


def fold_to_common_width(sketches: list[bytes]) -> np.ndarray:
    """XOR-fold filter sketches to the width of the narrowest and stack them as matrix rows."""
    width = min(map(len, sketches)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )
