"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Features are n-grams of words and of word shapes. A shape encodes a word's character classes, its approximate length and
whether it repeats the previous word, so it generalises to words not seen in training. Tasks run FTRL-Proximal
(McMahan et al., 2013) over shards of the training examples, and their states are averaged after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from loanlens.llm.staging import materialise_and_count
from loanlens.llm.texts import (
    Words,
    hash_ngrams,
    hash_strings,
    map_texts,
    mix64,
    get_bytes_and_offsets,
    release_memory,
    slice_batches,
    split_words,
    sanitise_text,
)
from loanlens.storage import scratch

MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 2_500


def _build_character_classes() -> np.ndarray:
    """Map each byte to a class bit: one for uppercase, one for digits, one per punctuation mark, one for the rest."""
    punctuation = [byte for byte in range(33, 127) if not chr(byte).isalnum()]
    classes = np.zeros(256, np.uint64)
    (
        classes[ord("A") : ord("Z") + 1],
        classes[ord("0") : ord("9") + 1],
        classes[punctuation],
    ) = (1, 2, 3 + np.arange(len(punctuation)))
    return np.uint64(1) << classes


_CHARACTER_CLASSES = _build_character_classes()


def _hash_word_shapes(words: Words) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    shapes = (
        np.bitwise_or.reduceat(_CHARACTER_CLASSES[data], offsets[:-1]) << 8
        | np.log2(np.diff(offsets)).astype(np.uint64) << 1
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners(), prepend=-1) == 0
    )
    return mix64(shapes[words.codes] | is_repeat)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word and shape n-grams of up to ``longest`` words to feature indices of ``bits`` bits."""

    bits: int = 20
    longest: int = 2

    def of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (row, index, value) features sorted by row: sqrt of relative n-gram frequency, plus an intercept."""
        words = split_words(texts)
        intercept_index = 1 << self.bits
        word_rows = words.owners()
        row_ids = np.arange(len(texts))
        packed_keys = [row_ids << self.bits + 1 | intercept_index]
        for tokens in (
            hash_strings(words.vocabulary)[words.codes],
            _hash_word_shapes(words),
        ):
            for n in range(1, self.longest + 1):
                hashes, row = hash_ngrams(tokens, word_rows, n)
                packed_keys.append(
                    row << self.bits + 1 | (hashes >> 64 - self.bits).view(np.int64)
                )
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        row = packed_keys >> self.bits + 1
        index = packed_keys & 2 * intercept_index - 1
        values = np.sqrt(counts / np.bincount(row, counts)[row])
        values[index == intercept_index] = 1
        return row, index, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.002
    l2: float = 0.001
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, index: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place with one training example."""
        z, n = state[:, index]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        updated_n = n + gradient**2
        state[:, index] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, stored as its non-zero weights and their feature indices."""

    features: FeatureHasher
    index: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.StringArray) -> pa.Array:
        """Return the probability of label 1 for each text."""
        dense_weights = np.bincount(
            self.index, self.weights, (1 << self.features.bits) + 1
        )
        row, index, values = self.features.of(texts)
        return pa.array(_sigmoid(np.bincount(row, dense_weights[index] * values)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _sample_examples(
    docs_df: DataFrame,
    labels: DataFrame,
    max_examples: int,
    key: str,
    text: str,
    label: str,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, selecting by key hash to avoid shuffling the corpus."""
    valid_labels_df = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    texts_df = docs_df.select(col(key).alias("key"), sanitise_text(text).alias("text"))
    matched_df = (
        valid_labels_df.groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts_df.select("key").distinct(), "key")
    )
    sampled_df = matched_df.orderBy(xxhash64("key"), "key").limit(max_examples)
    examples_df = (
        texts_df.join(broadcast(sampled_df), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text"))
    )
    return examples_df.select(xxhash64("text", "key").alias("order"), "label", "text")


def _train_epoch(
    shards_df: DataFrame, state: np.ndarray, hasher: FeatureHasher, ftrl: Ftrl
) -> pa.Table:
    """Train for one epoch on each shard and return the state deltas, summed by feature index."""
    broadcast_state = shards_df.sparkSession.sparkContext.broadcast(state)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            row, index, values = hasher.of(batch["text"].cast(pa.string()))
            row_bounds = pairwise(np.searchsorted(row, np.arange(len(batch) + 1)))
            for shard, label, (start, end) in zip(
                batch["shard"].to_pylist(), batch["label"].to_pylist(), row_bounds
            ):
                yield shard, index[start:end], values[start:end], label

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, examples in groupby(extract_features(batches), key=itemgetter(0)):
            local_state = broadcast_state.value.copy()
            for _, index, values, label in examples:
                ftrl.learn(local_state, index, values, label)
            # Round to multiples of 2**-30 so that sums are exact and the model does not depend on aggregation order.
            delta = np.ldexp(
                np.rint(np.ldexp(local_state - broadcast_state.value, 30)), -30
            )
            updated_indices = np.flatnonzero(delta.any(axis=0))
            yield pa.record_batch(
                {
                    "index": updated_indices,
                    "z": delta[0, updated_indices],
                    "n": delta[1, updated_indices],
                }
            )

    deltas_df = shards_df.mapInArrow(train_partition, "index long, z double, n double")
    total_delta = (
        deltas_df.groupBy("index")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    return total_delta


def train_quality_model(
    docs_df: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hasher: FeatureHasher = FeatureHasher(),
    ftrl: Ftrl = Ftrl(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a classifier on a sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Other labels, null keys and labels with no matching document are ignored. Duplicate keys are reduced to their minimum
    label and their maximum text in code point order. With no training examples, the model scores every text 0.5.
    """
    state = np.zeros((2, (1 << hasher.bits) + 1))
    with scratch(docs_df.sparkSession):
        examples_df, example_count = materialise_and_count(
            _sample_examples(docs_df, labels, max_examples, key, text, label),
            "examples",
        )
        shard_count = max(1, -(-example_count // EXAMPLES_PER_SHARD))
        assigned_df = examples_df.withColumn(
            "shard", pmod("order", lit(shard_count)).cast("int")
        )
        shards_df = assigned_df.repartitionById(
            shard_count, "shard"
        ).sortWithinPartitions("shard", "order")
        for _ in range(ftrl.epochs if example_count else 0):
            delta = _train_epoch(shards_df, state, hasher, ftrl)
            state[:, delta["index"].to_numpy()] += (
                np.array([delta["z"], delta["n"]]) / shard_count
            )
    release_memory()
    weights = ftrl.weights(*state)
    return QualityModel(hasher, np.flatnonzero(weights), weights[weights != 0])


def with_quality_score(
    docs_df: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, computed on the full text) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Existing columns with those names are replaced. A null text, or one with no words, is scored by the intercept alone.
    Preserves all rows and does not shuffle.
    """
    scored_df = docs_df.withColumn("score", map_texts(model.score, "double", text))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs_df.filter(map_texts(model.score, "double", text) >= min_score)
