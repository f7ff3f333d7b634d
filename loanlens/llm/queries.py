"""Corpus jobs. Each applies one operator to a full table in a data directory, using production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    substr,
    transform,
)

from loanlens.llm import (
    jaccard,
    knn,
    language,
    packing,
    pii,
    quality,
    secret_scan,
    sentence_pieces,
    sharding,
)
from loanlens.llm.piece_model import load_piece_model
from loanlens.llm.texts import limit_arrow_batches
from loanlens.llm.tokens import tokenize_into_pieces, tokenizer_file
from loanlens.storage import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_SECRET_SETTING = "spark.loanlens.surrogates.secret"

log = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(3) == 1


def _is_language_holdout() -> Column:
    return _fold_id(4) == 2


def fit_quality_model(docs_df: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on the documents using the labels in ``data_dir``, holding out a third of them."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return quality.train_quality_model(
        docs_df, labels_df.filter(~_is_quality_holdout())
    )


def fit_language_model(docs_df: DataFrame) -> language.LanguageModel:
    """Build language dictionaries using the documents' language tags, holding out a quarter of the documents."""
    return language.train_language_model(docs_df.filter(~_is_language_holdout()))


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. Without one, surrogates are vulnerable to dictionary attacks."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, "")
    if not secret:
        log.warning(
            "%s is not set, so surrogates are drawn without a secret",
            SURROGATE_SECRET_SETTING,
        )
    return secret


def build_packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks_df = tokenize_into_pieces(
        docs_df,
        tokenizer_file(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        by_word=True,
    )
    return packing.pack_best_fit(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB, and return each written document's shard and size."""
    sharded_df = sharding.write_shards(
        read_corpus_table(spark, data_dir), out_dir or new_scratch_path(spark, "shards")
    )
    hash_prefix = substr(F.bin(F.abs("shard_id")), lit(2))
    size_bytes = sharding.row_bytes(sharded_df.drop("shard_id"))
    return sharded_df.select(
        "doc_id",
        "shard_id",
        hash_prefix.alias("hash_prefix"),
        size_bytes.alias("n_bytes"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences by best-fit bin packing, splitting only those that are longer."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those in the holdout set."""
    docs_df = read_corpus_table(spark, data_dir)
    scored_df = quality.with_quality_score(
        docs_df, fit_quality_model(docs_df, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by inner product, after quantising to steps of 1/256."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", knn.quantize("embedding", 256)
    )
    return knn.top_k_join(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5, skip_own=True
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.jaccard_components(read_corpus_table(spark, data_dir))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return pii.with_surrogates(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        get_surrogate_secret(spark),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, and flag holdout documents and ambiguous predictions."""
    docs_df = read_corpus_table(spark, data_dir)
    predictions_df = language.with_language(docs_df, fit_language_model(docs_df))
    return predictions_df.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document as ``kind:start:end``, with counts and a digest for the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.with_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and report whether they decode back to the original text."""
    limit_arrow_batches(spark)
    model = load_piece_model(tokenizer_file(PIECE_MODEL))
    encoded_df = sentence_pieces.encode_pieces(
        read_corpus_table(spark, data_dir), model
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_ids"), "round_trip"
    )
