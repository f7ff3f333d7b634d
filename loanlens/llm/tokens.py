"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from loanlens.llm.texts import (
    pack_runs,
    slice_batches,
    iter_slices,
    split_words,
    sanitise_text,
)

CACHE_BYTES = 48 << 20
WORD_SLICE_BYTES = 4 << 20
PLAIN_SLICE_BYTES = 256 << 10


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between consecutive offsets into binary values of little-endian 32-bit integers."""
    return pack_runs(np.ascontiguousarray(ids, "<i4"), offsets)


class _Encoder:
    """Per-worker tokenizer that caches token ids by word."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.spellings = pa.array([], pa.binary())

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        ids = []
        for row_slice in iter_slices(texts, PLAIN_SLICE_BYTES):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(ids)

    def encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        while self.words.nbytes + self.spellings.nbytes > CACHE_BYTES:
            half = len(self.words) // 2
            self.words, self.spellings = self.words[:half], self.spellings[:half]
        words = split_words(texts)
        # Hash the small batch vocabulary and probe it with the large cache, which is cheaper than the reverse.
        codes = pc.index_in(self.words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        ids = self.encode(uncached_words)
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.spellings = pa.concat_arrays(
            [self.spellings, pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())]
        )
        return words.spell(self.spellings.take(cache_indices))


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, eos_token_id: int, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    ids_with_eos = np.insert(
        ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_token_id
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * max_tokens,
        "length": piece_lengths,
        "ids": pack_ids(ids_with_eos, np.append(0, np.cumsum(piece_lengths))),
    }
    return pa.record_batch(columns)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Null
    or empty text yields only the EOS token. All rows are processed, including duplicates and rows with a null key;
    other columns are ignored. ``by_word`` caches each word's token ids per worker, which is several times faster and
    produces the same ids provided the tokenizer discards whitespace.
    """
    # Workers keep their copy of a broadcast variable across tasks, so an encoder cached in that copy is reused too.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in state.value:
            state.value["encoder"] = _Encoder(state.value["definition"])
        encoder = state.value["encoder"]
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in slice_batches(batches, limit=WORD_SLICE_BYTES):
            yield _split_into_pieces(
                batch["doc_id"],
                encode(batch["text"].cast(pa.string())),
                eos_token_id,
                max_tokens,
            )

    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitise_text(text).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
