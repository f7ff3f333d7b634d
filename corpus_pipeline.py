"""Training corpus pipeline: filter, deduplicate, replace PII, and build a sequence packing plan.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loanlens.llm import jaccard, language, pii, quality, queries
from loanlens.llm.texts import limit_arrow_batches
from loanlens.sources.tables import fingerprint_paths
from loanlens.sources.versions import VersionStore
from loanlens.storage import is_complete, new_scratch_path, scratch, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents scoring below 0.5. No-op without labels."""
    limit_arrow_batches(spark)
    return quality.filter_by_quality(docs, queries.fit_quality_model(docs, sf_dir))


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no clearly identifiable language."""
    limit_arrow_batches(spark)
    return language.filter_identified_language(docs, queries.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each cluster. Rows with a null ID are dropped."""
    limit_arrow_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. No rows are dropped."""
    pseudonymised_df = pii.with_surrogates(
        docs, queries.get_surrogate_secret(spark), count=None
    )
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence. Null text is treated as empty."""
    limit_arrow_batches(spark)
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_identified_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output to a new version under ``out_dir``, and return the last.

    Rerunning an interrupted pipeline with the same inputs and ``out_dir`` resumes after the last completed stage.
    """
    version_store = VersionStore(spark, out_dir or new_scratch_path(spark, "corpus"))
    draft_dir = version_store.draft(
        fingerprint_paths(
            spark, [f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet"]
        )
    )
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not is_complete(spark, f"{draft_dir}/{name}"):
            with scratch(spark):
                write_table(stage(spark, docs, sf_dir), f"{draft_dir}/{name}")
        docs = spark.read.parquet(f"{draft_dir}/{name}")
    version_store.publish(draft_dir)
    return docs
