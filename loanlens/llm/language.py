"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of concatenated training passages. A text is compressed with every
dictionary and assigned the language with the smallest compressed size. Texts are compressed in short blocks, because
back-references within a long text would otherwise outweigh dictionary matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    sequence,
    substring,
    xxhash64,
)

from loanlens.llm.texts import map_texts, sanitise_text

UNDETERMINED = "und"
DICTIONARY_BYTES = 128 << 10
MAX_LANGUAGES = 512
MIN_MARGIN = 0.01
PASSAGE_CHARS = 256
BLOCK_BYTES = 2048
COMPRESSION_LEVEL = 4

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Zstandard leaves a block uncompressed unless it saves enough. This padding forces compression even for short texts.
_COMPRESSIBLE_TAIL = bytes(64)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def _normalise_texts(texts: pa.StringArray) -> list[bytes]:
    """Lowercase each text, remove ASCII digits and punctuation, and surround its words with single spaces."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_ASCII_NON_LETTERS_TO_SPACE).split(), b""])
        for text in lowered
    ]


def _compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return [
        sum(
            len(compress(text[i : i + BLOCK_BYTES] + _COMPRESSIBLE_TAIL))
            for i in range(0, len(text), BLOCK_BYTES)
        )
        for text in texts
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def classify(self, texts: pa.StringArray, min_margin: float) -> pa.StructArray:
        """Return each text's predicted language, its margin over the runner-up, and a rejection flag."""
        languages = sorted(self.dictionaries)
        normalised = _normalise_texts(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scorable = has_letter & bool(languages)
        sizes = [
            _compressed_sizes(normalised, self.dictionaries[language])
            for language in languages
        ]
        sizes = np.array(
            [*(sizes or [np.ones(len(normalised))]), np.full(len(normalised), np.inf)]
        )
        smallest, runner_up = np.sort(sizes, axis=0)[:2]
        margin = np.where(scorable, 1 - smallest / runner_up, 0.0)
        predicted = pa.array([*languages, UNDETERMINED]).take(
            np.where(scorable, sizes.argmin(axis=0), len(languages))
        )
        rejected = ~has_letter | (scorable & (margin < min_margin))
        return pa.StructArray.from_arrays(
            [predicted, margin, rejected], ["lang_pred", "score", "rejected"]
        )


def train_language_model(
    docs: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Build each language's dictionary from a uniform sample of its passages, capped at ``dictionary_bytes``.

    Rows with a null language or no letters are ignored, and passages are deduplicated. Sampling is deterministic and
    depends only on the texts. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col(language_col).cast("string").alias("lang"),
        sanitise_text(text_col).alias("text"),
    )
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    num_passages = ceil(length("text") / PASSAGE_CHARS).cast("int")
    passage_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.sum(num_passages))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"column {language_col!r} has more than {MAX_LANGUAGES} languages"
        )
    if not passage_counts:
        return LanguageModel({})

    # Oversample by 2x to compensate for short and duplicate passages.
    sample_size = 2 * dictionary_bytes // PASSAGE_CHARS + 1
    lang_total = map_from_arrays(
        lit(list(passage_counts)), lit(list(passage_counts.values()))
    )[col("lang")]
    sampled_passages = (
        valid_docs.withColumn("seed", xxhash64("text"))
        .withColumn("number", explode(sequence(lit(0), num_passages - 1)))
        .withColumn("turn", (xxhash64("seed", "number") / 2.0**64 + 0.5) * lang_total)
        .filter(col("turn") <= sample_size)
        .groupBy(
            "lang",
            substring("text", col("number") * PASSAGE_CHARS + 1, PASSAGE_CHARS).alias(
                "passage"
            ),
        )
        .agg(F.min("turn").alias("turn"))
    )
    samples = {lang: [] for lang in passage_counts}
    for row in sampled_passages.orderBy("turn", "passage").take(
        2 * sample_size * len(passage_counts)
    ):
        samples[row.lang].append(row.passage)
    contents = {
        lang: b"".join(_normalise_texts(pa.array(sample, pa.string())))
        for lang, sample in samples.items()
    }
    return LanguageModel(
        {
            lang: content[:dictionary_bytes].ljust(8)
            for lang, content in contents.items()
        }
    )


def _predict_language(model: LanguageModel, min_margin: float, text_col: str) -> Column:
    return map_texts(
        lambda texts: model.classify(texts, min_margin), _PREDICTION_SCHEMA, text_col
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    text_col: str = "text",
) -> DataFrame:
    """Classify each full text and add or overwrite the ``lang_pred``, ``score`` and ``rejected`` columns.

    The score, from 0 to 1, is the fraction of bytes that the best dictionary saves over the second best; texts scoring
    below ``min_margin`` are rejected. Ties are broken alphabetically by language. Null texts and texts without letters
    are labelled ``und``, score 0 and are rejected. An empty model labels all other texts ``und`` too, but does not
    reject them. Preserves all rows and requires no shuffle.
    """
    prediction = _predict_language(model, min_margin, text_col)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def filter_identified_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_language`` does not reject, with their columns unchanged."""
    return docs.filter(~_predict_language(model, min_margin, text_col)["rejected"])
